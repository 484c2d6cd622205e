"""Incrementally maintained table of the latest revision of each event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fluxloom.incremental.periods import Period, collect_daily_spans
from fluxloom.incremental.tables import PartitionedTable, PeriodTable
from fluxloom.operators.joins import lookup_join
from fluxloom.plans.records import REVISION_ORDER, latest_revisions
from fluxloom.schemas import EVENT_RECORDS_SCHEMA
from fluxloom.workspace import materialize


class RevisionStore:
    """Store for the latest record per event id. Records with a null id go to ``quarantine``.

    Revisions are spread across all ids, so rewriting in place would touch every file on every
    batch. The table uses merge-on-read instead: ``merge`` appends only newer records, ``read``
    filters out the superseded ones, and ``compact`` removes them on demand.

    A revision can change an event's time, so the table is partitioned by a hash of the id.
    ``n_buckets`` must stay the same for the life of the table.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 16):
        self._bucket = f"pmod(xxhash64(event_id), {n_buckets})"
        partition_col = f"bucket_of_{n_buckets}"
        self.table = PartitionedTable(
            spark,
            f"{root}/current_events",
            EVENT_RECORDS_SCHEMA,
            partition_col,
            self._bucket,
            ["event_id"],
        )
        self.quarantine = PeriodTable(
            spark,
            f"{root}/records_without_id",
            EVENT_RECORDS_SCHEMA,
            Period.YEAR,
            "archived_at",
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert records that arrive in any order; an older one never replaces a newer one."""
        self.table.finish_rewrite()
        records = records.select(*EVENT_RECORDS_SCHEMA.names)
        self.table.append(self._winners(records.where("event_id IS NOT NULL")))

        null_id_df = records.where("event_id IS NULL")
        years = self.quarantine.period.covering(
            collect_daily_spans(null_id_df, "archived_at")
        )
        if years:
            quarantined_df = self.quarantine.read(years)
            self.quarantine.append(
                null_id_df.join(quarantined_df, "record_id", "left_anti")
            )

    def read(self) -> DataFrame:
        """Return the latest revision of each event."""
        self.table.finish_rewrite()
        return latest_revisions(self.table.read())

    def compact(self) -> None:
        """Rewrite the table to remove superseded records."""
        self.table.finish_rewrite()
        self.table.rewrite(self.table.partitions(), latest_revisions)

    def _winners(self, records: DataFrame) -> DataFrame:
        """Return each event's latest incoming record, unless an equal or newer one is stored."""
        incoming_df = materialize(latest_revisions(records))
        buckets = [
            row[0] for row in incoming_df.selectExpr(self._bucket).distinct().collect()
        ]
        version = struct(*REVISION_ORDER)
        incoming_versions = incoming_df.select("event_id", version.alias("_offered"))
        matched_df = lookup_join(
            self.table.read(buckets), incoming_versions, ["event_id"], "inner"
        )
        up_to_date_ids = matched_df.where(version >= col("_offered")).select("event_id")
        return incoming_df.join(up_to_date_ids, "event_id", "left_anti")
