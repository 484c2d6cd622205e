"""Compaction of many small, overlapping sample files into one archive partitioned by day."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.types import DateType

from fluxloom import schemas
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report
from fluxloom.plans.sample_quality import sample_date
from fluxloom.plans.series import PER_SENSOR_AXIS, deduplicate_samples
from fluxloom.session import small_file_settings, temporarily
from fluxloom.sources import filesystem
from fluxloom.sources.sinks import write_parquet, write_partitioned

ARCHIVE_SCHEMA = schemas.build_schema(
    {
        "sensor_id": schemas.LONG,
        "sample_time": schemas.TIME,
        "src": schemas.TEXT,
        "ord": schemas.LONG,
        "flux": schemas.DOUBLE,
        "sample_date": DateType(),
    }
)


def compact_samples(samples: DataFrame, root: str) -> Report:
    """Archive the first sample per sensor and timestamp; quarantine rows with null timestamps."""
    output = Dataset.SAMPLE_ARCHIVE.under(root)
    output_prefix = urlsplit(filesystem.uri(samples.sparkSession, output)).path + "/"
    if any(
        urlsplit(file).path.startswith(output_prefix) for file in samples.inputFiles()
    ):
        raise ValueError(
            f"{output} would be overwritten while it is read; use another root"
        )

    null_time_df = samples.where("sample_time IS NULL").hint("rebalance")
    n_quarantined = write_parquet(null_time_df, Dataset.UNTIMED_SAMPLES.under(root))
    deduped_df = deduplicate_samples(samples, PER_SENSOR_AXIS).select(
        "*", sample_date()
    )
    n_rows = write_partitioned(
        deduped_df, output, "sample_date", order=["sensor_id", "sample_time"]
    )
    counts = {"rows_quarantined": n_quarantined, "rows_written": n_rows}
    return Report.wrote("sample_archive", output, counts)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read the compacted samples. Filtering on ``sample_date`` enables partition pruning."""
    with temporarily(spark, small_file_settings(spark)):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(
            Dataset.SAMPLE_ARCHIVE.under(root)
        )


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Return daily summary statistics for the archive."""
    per_file = archive.groupBy("sample_date", "sensor_id", "src").agg(
        count("*").alias("n_rows"),
        count_if(col("flux").isNull()).alias("n_missing"),
        F.min("sample_time").alias("first_time"),
        F.max("sample_time").alias("last_time"),
    )
    return per_file.groupBy("sample_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing").alias("n_missing"),
        count_distinct("sensor_id").alias("n_sensors"),
        count_distinct("src").alias("n_sources"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
