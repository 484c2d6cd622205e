"""Partitioned Parquet tables that support partition-level reads and overwrites."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit
from pyspark.sql.types import StructType

from fluxloom import schemas
from fluxloom.incremental.periods import Period, Span, merge_overlapping_spans
from fluxloom.operators.dedup import deduplicate_keep_last
from fluxloom.session import small_file_settings, temporarily
from fluxloom.sources import filesystem

COMPRESSION = "zstd"
# Tables are read concurrently, and each read must restore the session's original config.
_LISTING_LOCK = Lock()


class PartitionedTable:
    """A Parquet table with Hive-style partitions derived from the SQL ``partition_expr``.

    Rows are shuffled by partition value before writing. Disable ``rebalance`` if the rows for
    each value are already concentrated in a few tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        partition_expr: str,
        order: Sequence[str],
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._column = partition_col
        self._partition_of = partition_expr
        self._order = order
        self._rebalance = rebalance
        for name in filesystem.list_names(spark, path):
            if "=" in name and not name.startswith(f"{partition_col}="):
                raise ValueError(
                    f"{path} holds {name}, so it is not partitioned by {partition_col}"
                )

    def partitions(self) -> set[str]:
        """Return the values of the existing partition directories."""
        names = filesystem.list_names(self.spark, self.path)
        return {name.partition("=")[2] for name in names if "=" in name}

    def holds(self, partitions: Collection) -> Column:
        """Return a predicate matching rows that belong to the given partitions."""
        values = ", ".join(f"'{value}'" for value in partitions)
        return expr(f"{self._partition_of} IN ({values})" if values else "false")

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        existing = self.partitions()
        selected = (
            existing
            if partitions is None
            else existing.intersection(map(str, partitions))
        )
        if not selected:
            return schemas.empty(self.spark, self.schema)
        with _LISTING_LOCK, temporarily(self.spark, small_file_settings(self.spark)):
            return self.spark.read.schema(self.schema).parquet(
                *map(self._folder, sorted(selected))
            )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._write(self._arrange(df), "append")

    def replace(self, df: DataFrame, partitions: Collection) -> None:
        """Overwrite the given partitions with the rows of ``df`` that belong to them.

        ``df`` must not be derived from this table; use ``rewrite`` for that.
        """
        if not partitions:
            return
        observation = Observation()
        values = collect_set(self._column).cast("array<string>").alias("values")
        partitioned_df = self._arrange(df.where(self.holds(partitions)))
        self._write(partitioned_df.observe(observation, values), "overwrite")

        # Dynamic partition overwrite skips partitions with no new rows, so truncate those here.
        empty_partitions = set(map(str, partitions)) - set(
            observation.get.get("values", ())
        )
        for folder in map(self._folder, empty_partitions & self.partitions()):
            schemas.empty(self.spark, self.schema).write.parquet(folder, "overwrite")

    def rewrite(
        self, partitions: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to them.

        Overwriting a directory is not atomic, so a failure mid-write would lose the only copy of
        the data. The new rows are staged first, and the next call completes an interrupted rewrite.
        """
        self.finish_rewrite()
        if partitions:
            updated_df = transform(self.read(partitions))
            updated_df.write.parquet(
                f"{self.path}/_staged/rows", "overwrite", compression=COMPRESSION
            )
            filesystem.write_json(
                self.spark, self._pending, sorted(map(str, partitions))
            )
            self.finish_rewrite()

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Collection
    ) -> None:
        """Upsert ``df`` on ``key_cols``. Its rows must belong to the given partitions."""

        def merge_updates(existing_df: DataFrame) -> DataFrame:
            old_df = existing_df.withColumn("_is_new", lit(False))
            new_df = df.select(*existing_df.columns).withColumn("_is_new", lit(True))
            return deduplicate_keep_last(
                old_df.unionByName(new_df), key_cols, ["_is_new"]
            ).drop("_is_new")

        self.rewrite(partitions, merge_updates)

    def finish_rewrite(self) -> None:
        """Commit any pending rows staged by ``rewrite``."""
        partitions = filesystem.read_json(self.spark, self._pending)
        if partitions:
            staged_df = self.spark.read.schema(self.schema).parquet(
                f"{self.path}/_staged/rows"
            )
            self.replace(staged_df, partitions)
            filesystem.write_json(self.spark, self._pending, [])

    @property
    def _pending(self) -> str:
        return f"{self.path}/_staged/pending.json"

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self._column}={value}"

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column; optionally rebalance to avoid small files and skewed tasks."""
        partition_expr = f"{self._partition_of} AS {self._column}"
        partitioned_df = df.select(*self.schema.names).selectExpr("*", partition_expr)
        return (
            partitioned_df.hint("rebalance", self._column)
            if self._rebalance
            else partitioned_df
        )

    def _write(self, partitioned_df: DataFrame, mode: str) -> None:
        writer = partitioned_df.sortWithinPartitions(self._column, *self._order).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode, self._column, COMPRESSION)


class PeriodTable(PartitionedTable):
    """A table partitioned by the period of a time column and sorted by that column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        period: Period,
        time: str,
        rebalance: bool = True,
    ):
        super().__init__(
            spark, path, schema, period.value, period.sql(time), [time], rebalance
        )
        self.period = period

    def periods_within(self, spans: Iterable[Span]) -> set[date]:
        """Return the stored periods that overlap any of the spans, which may be of any length."""
        merged_spans = merge_overlapping_spans(spans)
        starts = map(date.fromisoformat, self.partitions())
        return {
            start
            for start in starts
            if any(map(self.period.span(start).overlaps, merged_spans))
        }
