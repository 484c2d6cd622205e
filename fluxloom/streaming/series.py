"""Streaming jobs that compute minute means, cleaned series, features and forecasts from samples."""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.functions.times import as_timedelta
from fluxloom.incremental.periods import Period
from fluxloom.incremental.series import MinuteStore, SeriesStore
from fluxloom.incremental.tables import PeriodTable
from fluxloom.models.classifier import Classifier
from fluxloom.models.flare_forecasts import with_major_probability
from fluxloom.plans.series import (
    MERGED_AXIS,
    PER_SENSOR_AXIS,
    is_late,
    observed_log_flux,
)
from fluxloom.plans.training import HOUR_AHEAD, with_features
from fluxloom.schemas import DOUBLE, LONG, TIME
from fluxloom.streaming.job import StreamJob, append_batch, read_batches


class MinuteMeans(StreamJob):
    """Maintain the minute means of the merged series. Late samples are always included."""

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._minutes = MinuteStore(spark, root, MERGED_AXIS, period)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._minutes.merge(batch_df)

    def read(self) -> DataFrame:
        return self._minutes.table.read()


class OnTimeSamplesJob(StreamJob):
    """A job that routes late samples to a separate table, so batches update only the last day.

    Lateness is determined by each row's arrival time, so it is independent of batch boundaries.
    """

    @abstractmethod
    def merge(self, samples_df: DataFrame) -> None:
        """Merge on-time samples into the job's tables."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.where(is_late()), f"{self.root}/late_samples", batch_id)
        self.merge(batch_df.where(~is_late()))

    def late_samples(self) -> DataFrame:
        """Return the samples that were excluded for arriving late."""
        return read_batches(self.spark, f"{self.root}/late_samples", schemas.SAMPLES)


class SensorSeries(OnTimeSamplesJob):
    """Maintain each sensor's gap-filled log flux series."""

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._series = SeriesStore(spark, root, PER_SENSOR_AXIS, period)

    def merge(self, samples_df: DataFrame) -> None:
        self._series.merge(samples_df)

    def read(self) -> DataFrame:
        return self._series.table.read()


class SensorFeatures(OnTimeSamplesJob):
    """Maintain trailing-window statistics for each sensor's observed minutes."""

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._period = period
        self._minutes = MinuteStore(spark, root, PER_SENSOR_AXIS, period)
        fields = {"sensor_id": LONG, "time": TIME} | dict.fromkeys(
            HOUR_AHEAD.features, DOUBLE
        )
        self.features = PeriodTable(
            spark,
            f"{root}/features",
            schemas.build_schema(fields),
            period,
            "time",
            rebalance=False,
        )

    def merge(self, samples_df: DataFrame) -> None:
        self.refresh_features(samples_df)

    def refresh_features(self, samples_df: DataFrame) -> set[date]:
        """Recompute and return the periods whose feature windows overlap the samples."""
        max_window = max(map(as_timedelta, HOUR_AHEAD.windows))
        period = self._period
        changes = self._minutes.merge(samples_df)
        affected_periods = period.covering(
            span.widened(after=max_window) for span in changes.spans
        )
        input_periods = period.covering(
            period.span(start).widened(before=max_window) for start in affected_periods
        )
        minutes_df = observed_log_flux(self._minutes.table.read(input_periods))
        # When a batch affects few periods, also partition by sensor to maintain parallelism.
        n_shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_sensor_buckets = max(n_shuffle_partitions // max(len(affected_periods), 1), 1)
        features_df = with_features(
            minutes_df, PER_SENSOR_AXIS, n_lanes=n_sensor_buckets
        )
        self.features.replace(features_df, affected_periods)
        return affected_periods

    def read(self) -> DataFrame:
        return self.features.read()


class SensorForecasts(SensorFeatures):
    """Predict the probability of a major flare in the next hour with the model at ``model_path``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        period: Period = Period.DAY,
    ):
        super().__init__(spark, root, period)
        self._model = Classifier.load(model_path)
        fields = {
            "sensor_id": LONG,
            "time": TIME,
            "flux_log": DOUBLE,
            "probability": DOUBLE,
        }
        self.table = PeriodTable(
            spark, f"{root}/forecasts", schemas.build_schema(fields), period, "time"
        )

    def merge(self, samples_df: DataFrame) -> None:
        affected_periods = self.refresh_features(samples_df)
        complete_features_df = self.features.read(affected_periods).dropna()
        self.table.replace(
            with_major_probability(complete_features_df, self._model), affected_periods
        )

    def read(self) -> DataFrame:
        return self.table.read()
