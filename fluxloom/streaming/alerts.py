"""Streaming alerts for intervals of high flux."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from fluxloom import schemas
from fluxloom.functions.classes import letter_to_flux, flux_to_letter
from fluxloom.functions.times import interval
from fluxloom.incremental.periods import Period
from fluxloom.incremental.series import MinuteStore
from fluxloom.incremental.tables import PeriodTable
from fluxloom.operators.axis import Axis
from fluxloom.operators.runs import merge_runs
from fluxloom.plans.series import PER_SENSOR_AXIS
from fluxloom.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIME
from fluxloom.streaming.series import OnTimeSamplesJob

ALERT_FLUX_THRESHOLD = letter_to_flux("M")

_INTERVAL_FIELDS = {
    "sensor_id": LONG,
    "start_time": TIME,
    "end_time": TIME,
    "peak_flux": DOUBLE,
}
_PARTIAL_INTERVALS_SCHEMA = schemas.build_schema(
    _INTERVAL_FIELDS | {"at_border": BOOLEAN}
)
_ALERTS_SCHEMA = schemas.build_schema(_INTERVAL_FIELDS | {"level": TEXT})
_MINUTE = PER_SENSOR_AXIS.step


class FluxAlerts(OnTimeSamplesJob):
    """Maintain one alert per interval of consecutive minutes with sensor flux at M level or above.

    An alert is created on its first minute and is extended, split or deleted as the means change.
    Intervals are stored as partial intervals split at period boundaries, so a micro-batch reads
    minutes only from the periods it affects, regardless of interval length.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period = Period.DAY):
        super().__init__(spark, root)
        self._period = period
        self._minutes = MinuteStore(spark, root, PER_SENSOR_AXIS, period)
        partials_path = f"{root}/alert_pieces"
        self._pieces = PeriodTable(
            spark, partials_path, _PARTIAL_INTERVALS_SCHEMA, Period.YEAR, "start_time"
        )
        self.table = PeriodTable(
            spark, f"{root}/alerts", _ALERTS_SCHEMA, period, "start_time"
        )

    def merge(self, samples_df: DataFrame) -> None:
        spans = self._minutes.merge(samples_df).spans
        changed_periods = self._period.covering(spans)
        new_partials_df = self._pieces_of(self._minutes.table.read(changed_periods))
        self._pieces.rewrite(
            self._pieces.period.covering(spans),
            lambda existing_df: existing_df.where(
                ~self.table.holds(changed_periods)
            ).unionByName(new_partials_df),
        )

        partials_df = self._pieces.read()
        nearby_periods = self._period.covering(
            span.widened(_MINUTE, _MINUTE) for span in spans
        )
        affected_periods = nearby_periods | self._where_runs_begin(
            partials_df, nearby_periods
        )
        intervals_df = _merge_intervals(
            partials_df.where(col("at_border") | self.table.holds(affected_periods))
        )
        self.table.replace(
            intervals_df.withColumn("level", flux_to_letter(col("peak_flux"))),
            affected_periods,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _pieces_of(self, minutes_df: DataFrame) -> DataFrame:
        high_flux_df = minutes_df.where(col("flux") >= ALERT_FLUX_THRESHOLD).select(
            "sensor_id",
            self._period.of("time").alias("period"),
            col("time").alias("start_time"),
            col("time").alias("end_time"),
            col("flux").alias("peak_flux"),
        )
        partials_df = _merge_intervals(
            high_flux_df, Axis(keys=("sensor_id", "period"))
        ).withColumns(
            {
                "before": col("start_time") - interval(_MINUTE),
                "after": col("end_time") + interval(_MINUTE),
            }
        )
        at_boundary = self._period.of("before") != self._period.of("after")
        return partials_df.select(*_INTERVAL_FIELDS, at_boundary.alias("at_border"))

    def _where_runs_begin(
        self, partials_df: DataFrame, periods: set[date]
    ) -> set[date]:
        """Return the start periods of intervals that extend into ``periods`` from earlier ones."""
        first_period = self._period.of("start_time")
        last_period = self._period.of("end_time")
        interval_days_df = _merge_intervals(partials_df.where("at_border")).select(
            first_period.alias("first_period"),
            explode(sequence(first_period, last_period)).alias("start_time"),
        )
        start_periods_df = interval_days_df.where(self.table.holds(periods)).select(
            "first_period"
        )
        return {period for (period,) in start_periods_df.distinct().collect()}


def _merge_intervals(
    intervals_df: DataFrame, axis: Axis = PER_SENSOR_AXIS
) -> DataFrame:
    return merge_runs(intervals_df, axis, _MINUTE, {"peak_flux": F.max})
