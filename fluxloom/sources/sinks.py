"""Batch sinks. Each sink overwrites its output and returns the number of rows written."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

# Use standard CSV quoting and preserve whitespace and microseconds so that values round-trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_parquet(df: DataFrame, path: str, order: Sequence[str] = ()) -> int:
    """Write Parquet, globally sorted across part files by ``order`` if given."""
    output_df = df.orderBy(*order) if order else df
    return _write_and_count(
        output_df, lambda observed_df: observed_df.write.parquet(path, "overwrite")
    )


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, order: Sequence[str]
) -> int:
    """Write Parquet partitioned by ``partition_col``, with each file sorted by ``order``.

    Rebalancing produces one file per small partition and splits skewed partitions across tasks.
    """

    def write(observed_df: DataFrame) -> None:
        writer = observed_df.sortWithinPartitions(partition_col, *order).write
        writer.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partition_col
        )

    return _write_and_count(df.hint("rebalance", partition_col), write)


def write_csv(df: DataFrame, path: str) -> int:
    """Write a directory of CSV files with headers. Empty input produces one header-only file."""
    return _write_and_count(
        df,
        lambda observed_df: observed_df.write.options(**_CSV_OPTIONS).csv(
            path, "overwrite"
        ),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, preserving embedded line breaks and empty strings."""
    # With the default nullValue, a quoted empty string would also be read as null.
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0null\0",
    }
    return spark.read.options(**options).csv(path, schema)


def _write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    observation = Observation()
    write(df.observe(observation, count("*").alias("n_rows")))
    return observation.get.get("n_rows", 0)
