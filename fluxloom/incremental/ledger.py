"""Track which source files have already been merged into a table."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fluxloom.operators.joins import LookupTable
from fluxloom.sources import filesystem
from fluxloom.workspace import reduce_partitions, materialize


@contextmanager
def new_files(ledger: str, **deliveries: DataFrame) -> Iterator[list[DataFrame]]:
    """Filter each input DataFrame to the rows from files that are not yet in the ledger.

    New files are recorded under their input's keyword name, only if the ``with`` block succeeds.
    Rows are anti-joined against the redelivered files, a small set regardless of input size.
    """
    incoming_files = reduce(
        DataFrame.union,
        (df.select(lit(kind).alias("kind"), "src") for kind, df in deliveries.items()),
    ).distinct()
    spark = incoming_files.sparkSession
    pending_files = materialize(
        reduce_partitions(incoming_files.where("src IS NOT NULL"))
    )
    filtered_dfs = [df.where("src IS NOT NULL") for df in deliveries.values()]
    if filesystem.exists(spark, ledger):
        merged_files = spark.read.schema(incoming_files.schema).parquet(ledger)
        redelivered_files = LookupTable(
            pending_files.join(merged_files, ["kind", "src"], "left_semi")
        ).side
        pending_files = pending_files.join(
            redelivered_files, ["kind", "src"], "left_anti"
        )
        filtered_dfs = [
            df.join(redelivered_files.where(col("kind") == kind), "src", "left_anti")
            for kind, df in zip(deliveries, filtered_dfs)
        ]

    yield filtered_dfs
    pending_files.write.parquet(ledger, "append")
