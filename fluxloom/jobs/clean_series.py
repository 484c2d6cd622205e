"""Jobs that build the clean series from raw sensor files or already decoded samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fluxloom import schemas
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.quarantine import quarantine_failed_files
from fluxloom.jobs.report import Report, log_invalid_inputs
from fluxloom.plans.series import clean_series
from fluxloom.sources import filesystem, sensor_files
from fluxloom.sources.manifests import Manifest, list_folder
from fluxloom.sources.netcdf import Decoder, read_classic
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.tables import read_parquet
from fluxloom.workspace import materialize_and_aggregate, materialize_as_table

_JOB = "clean_series"


def decode_raw_files(
    files: Manifest, root: str, decoder: Decoder = read_classic
) -> tuple[DataFrame, dict[str, int]]:
    """Decode sensor files once and list the skipped ones in the project's quarantine.

    Returns the decoded files, as produced by ``sensor_files.decode_payloads``, and counts by status.
    """
    decoded = materialize_as_table(sensor_files.read_and_decode_files(files, decoder))
    status_counts = dict(decoded.groupBy("status").count().collect())
    n_files = sum(status_counts.values())
    if n_files:
        skipped = sensor_files.skipped_files(decoded)
        write_parquet(skipped, Dataset.SKIPPED_FILES.under(root))
        log_invalid_inputs(skipped, "skipped sensor files")
    counts = {f"files_{status}": n for status, n in sorted(status_counts.items())}
    counts |= quarantine_failed_files(
        files, Dataset.INACCESSIBLE_FILES.under(root), "files_inaccessible"
    )
    return decoded, {"files_found": n_files} | counts


def build_from_files(
    spark: SparkSession,
    root: str,
    decoder: Decoder = read_classic,
    files: Manifest | None = None,
) -> Report:
    """Build the clean series from sensor ``files``, by default all those in the raw folder."""
    files = files or list_folder(spark, Dataset.SENSOR_FILES.under(root))
    decoded, counts = decode_raw_files(files, root, decoder)
    return _write_series(sensor_files.explode_samples(decoded), root, counts)


def build_from_samples(
    spark: SparkSession, root: str, samples_path: str | None = None
) -> Report:
    """Build the clean series from a samples table, by default the one in the raw folder."""
    path = samples_path or Dataset.SAMPLES.under(root)
    if not filesystem.exists(spark, path):
        return Report.wrote_nothing(_JOB, f"there are no samples at {path}", {})
    return _write_series(read_parquet(spark, path, schemas.SAMPLES), root, {})


def _write_series(samples: DataFrame, root: str, counts: dict[str, int]) -> Report:
    series = clean_series(samples).select(*schemas.CLEAN_SERIES.names)
    series, n_rows = materialize_and_aggregate(series, count("*"))
    if not n_rows:
        return Report.wrote_nothing(_JOB, "there is no usable sample", counts)
    output = Dataset.CLEAN_SERIES.under(root)
    n_rows = write_parquet(series, output, order=["time"])
    return Report.wrote(_JOB, output, counts | {"rows_written": n_rows})
