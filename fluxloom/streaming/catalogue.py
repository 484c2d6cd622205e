"""Streaming flare catalogue built from the event service's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from fluxloom import schemas
from fluxloom.functions.classes import severity
from fluxloom.incremental.periods import Period, collect_daily_spans
from fluxloom.incremental.tables import PeriodTable
from fluxloom.plans.records import select_flare_records
from fluxloom.schemas import LONG, TEXT, TIME
from fluxloom.streaming.job import StreamJob
from fluxloom.workspace import materialize

_ENTRY_SCHEMA = schemas.build_schema(
    {"datetime": TIME, "class": TEXT, "record_id": LONG, "n_records": LONG}
)
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class LiveCatalogue(StreamJob):
    """Maintain the most severe flare record and the record count for each peak time.

    Ties are broken by earliest archive time. Late records are always included, so the aggregation
    has no watermark. Its state is one small row per entry, stored off-heap. The number of state
    partitions defaults to the core count and cannot change after the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: Period = Period.MONTH,
        n_state_partitions: int | None = None,
    ):
        super().__init__(spark, root)
        self._n_state_partitions = (
            n_state_partitions or spark.sparkContext.defaultParallelism
        )
        self.table = PeriodTable(
            spark, f"{root}/flare_catalogue", _ENTRY_SCHEMA, period, "datetime"
        )

    def settings(self) -> dict[str, str]:
        return {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(self._n_state_partitions),
        }

    def transform(self, *streams: DataFrame) -> DataFrame:
        (records_df,) = streams
        negated_severity = (-severity(col("fl_goescls"))).alias("mildness")
        most_severe = F.min(
            struct(negated_severity, "archived_at", "record_id", "fl_goescls")
        )
        return (
            select_flare_records(records_df)
            .where("fl_goescls != ''")
            .groupBy(col("event_peaktime").alias("datetime"))
            .agg(most_severe.alias("best"), count("*").alias("n_records"))
            .selectExpr(
                "datetime", "best.fl_goescls AS class", "best.record_id", "n_records"
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        periods = self.table.period.covering(
            collect_daily_spans(updates_df, "datetime")
        )
        self.table.upsert(updates_df, ["datetime"], periods)

    def read(self) -> DataFrame:
        return self.table.read()
