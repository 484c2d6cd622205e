"""Streaming jobs that derive outages and labels from each sensor's observed minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from fluxloom import schemas
from fluxloom.functions.flux import is_finite
from fluxloom.incremental.changes import Changes, BoundaryIndex
from fluxloom.incremental.periods import Period, collect_daily_spans
from fluxloom.incremental.tables import PeriodTable
from fluxloom.operators.gaps import find_gaps
from fluxloom.plans.records import flare_severities
from fluxloom.plans.series import FILL_LIMIT, PER_SENSOR_AXIS, sampled_minutes
from fluxloom.plans.training import HOUR_AHEAD, strict_labels
from fluxloom.schemas import LONG, TIME
from fluxloom.streaming.job import StreamJob
from fluxloom.workspace import materialize

_MINUTES_SCHEMA = schemas.build_schema({"sensor_id": LONG, "time": TIME})
_OUTAGES_SCHEMA = schemas.build_schema(
    {"sensor_id": LONG, "start_time": TIME, "end_time": TIME, "n_minutes": LONG}
)
_FLARES_SCHEMA = schemas.build_schema({"event_time": TIME, "severity": IntegerType()})
_LABELS_SCHEMA = schemas.build_schema({"sensor_id": LONG, "time": TIME, "label": LONG})


class _ObservedMinutes:
    """Track the minutes in which a sensor has at least one finite flux value.

    The table is append-only because later samples cannot invalidate an observed minute.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period):
        self.table = PeriodTable(
            spark, f"{root}/observed_minutes", _MINUTES_SCHEMA, period, "time"
        )

    def merge(self, samples_df: DataFrame) -> Changes:
        minutes_df = materialize(sampled_minutes(samples_df.where(is_finite("flux"))))
        changes = Changes(minutes_df, PER_SENSOR_AXIS.keys, "time")
        existing_df = changes.stored_rows(self.table, "time")
        self.table.append(minutes_df.join(existing_df, _MINUTES_SCHEMA.names, "anti"))
        return changes


class SensorOutages(StreamJob):
    """Track the gaps in each sensor's data that are too long to fill by interpolation.

    Late samples are always included and can shorten, split or remove outages.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._minutes = _ObservedMinutes(spark, root, period)
        self._edges = BoundaryIndex(self._minutes.table, PER_SENSOR_AXIS, "time")
        self.table = PeriodTable(
            spark, f"{root}/outages", _OUTAGES_SCHEMA, period, "start_time"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_spans = self._edges.refresh(
            self._minutes.merge(batch_df), reach=PER_SENSOR_AXIS.step
        )
        periods = self.table.period.covering(affected_spans)
        gaps_df = find_gaps(
            self._edges.context(periods), PER_SENSOR_AXIS, "time", FILL_LIMIT
        )
        outages_df = gaps_df.where("n_steps > n_filled").withColumnRenamed(
            "n_steps", "n_minutes"
        )
        self.table.replace(outages_df, periods)

    def read(self) -> DataFrame:
        return self.table.read()


class LiveLabels(StreamJob):
    """Label each observed minute with the strongest flare in the following hour.

    The input streams are samples and event records. Late rows from either are always included, so
    a label can increase after it is written; both sides of the join are therefore stored in tables.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._minutes = _ObservedMinutes(spark, root, period)
        self._flares = PeriodTable(
            spark, f"{root}/flares", _FLARES_SCHEMA, period.coarser, "event_time"
        )
        self.table = PeriodTable(
            spark, f"{root}/labels", _LABELS_SCHEMA, period, "time"
        )

    def transform(self, *streams: DataFrame) -> DataFrame:
        samples_df, records_df = streams
        return samples_df.select("sensor_id", "sample_time", "flux").unionByName(
            flare_severities(records_df).where("severity > 0"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        horizon = HOUR_AHEAD.horizon
        # Labels take the maximum, so duplicate flares from a retried batch do not affect them.
        flares_df = materialize(
            batch_df.select(*_FLARES_SCHEMA.names).where("event_time IS NOT NULL")
        )
        self._flares.append(flares_df)
        lookback_spans = [
            span.widened(before=horizon)
            for span in collect_daily_spans(flares_df, "event_time")
        ]
        minute_spans = self._minutes.merge(batch_df).spans

        periods = self._minutes.table.periods_within(lookback_spans + minute_spans)
        lookahead_spans = [
            self.table.period.span(period).widened(after=horizon) for period in periods
        ]
        events_df = self._flares.read(self._flares.periods_within(lookahead_spans))
        minutes_df = self._minutes.table.read(periods)
        self.table.replace(
            strict_labels(minutes_df, events_df, PER_SENSOR_AXIS, horizon), periods
        )

    def read(self) -> DataFrame:
        return self.table.read()
