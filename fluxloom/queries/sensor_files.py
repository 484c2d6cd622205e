"""Queries on the raw binary sensor files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from fluxloom import schemas
from fluxloom.jobs import audits, clean_series, fetch
from fluxloom.jobs.layout import Dataset
from fluxloom.plans.selection import FIRST_SAMPLE_DATE, select_files
from fluxloom.queries.archive import RUN_DATE, Archive
from fluxloom.sources.landing import land_payloads
from fluxloom.sources.sensor_files import explode_samples, decode_payloads
from fluxloom.workspace import new_scratch_path


def sample_file_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Land the XRS files from 2012 up to the run date in a raw directory and list them."""
    archive = Archive(spark, tables)
    selection_args = (
        archive.sensor_files(),
        archive.sensors(),
        FIRST_SAMPLE_DATE,
        RUN_DATE,
    )
    fetch.fetch_sensor_files(
        *selection_args, Dataset.SENSOR_FILES.under(new_scratch_path(spark, "project"))
    )
    n_bytes = length("payload").cast("bigint").alias("n_bytes")
    return select_files(*selection_args).select(
        "src", "sensor_id", "start_time", "end_time", n_bytes
    )


def sensor_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the decode status, failure reason and content summary for each sensor file."""
    files = Archive(spark, tables).sensor_files().select("src", "payload")
    return decode_payloads(files).drop("detail", "samples")


def sensor_file_refetch_list(spark: SparkSession, tables: str) -> DataFrame:
    """List unreadable files with their failure reason and the minutes no other file covers."""
    files = Archive(spark, tables).sensor_files()
    root = new_scratch_path(spark, "project")
    return spark.read.parquet(audits.audit_unreadable_files(files, root).output)


def ingest_sensor_files(spark: SparkSession, tables: str) -> DataFrame:
    """Land and decode all sensor files into samples, one row per file and timestamp."""
    files = Archive(spark, tables).sensor_files()
    root = new_scratch_path(spark, "project")
    landed_files = land_payloads(files, Dataset.SENSOR_FILES.under(root))
    decoded, _ = clean_series.decode_raw_files(landed_files, root)
    samples = explode_samples(
        decoded.join(files.select("src", "sensor_id"), "src", "left")
    )
    return samples.select("src", "ord", "sensor_id", "variable", "sample_time", "flux")


def clean_series_from_files(spark: SparkSession, tables: str) -> DataFrame:
    """Land all sensor files and build one gap-filled series of log flux per minute."""
    files = Archive(spark, tables).sensor_files()
    root = new_scratch_path(spark, "project")
    landed_files = land_payloads(files, Dataset.SENSOR_FILES.under(root))
    report = clean_series.build_from_files(spark, root, files=landed_files)
    return report.read(spark, schemas.CLEAN_SERIES)
