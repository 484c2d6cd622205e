"""Jobs that ingest the text reports and CSV exports in the raw folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import StructType

from fluxloom import schemas
from fluxloom.functions.text import MISSING_MARKERS
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.quarantine import quarantine_failed_files
from fluxloom.jobs.report import Report, log, log_invalid_inputs
from fluxloom.plans import catalogue, exports, reports
from fluxloom.sources import filesystem
from fluxloom.sources.csv_records import MAX_RECORD_BYTES, read_records
from fluxloom.sources.manifests import Manifest, list_folder
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.text_files import read_lines
from fluxloom.workspace import materialize, materialize_and_aggregate


def list_report_files(spark: SparkSession, root: str) -> Manifest:
    """List all files in the project's reports folder."""
    return list_folder(spark, Dataset.REPORTS.under(root))


def list_export_files(spark: SparkSession, root: str) -> Manifest:
    """List the project's exports, both single files and folders of part files."""
    return list_folder(spark, Dataset.EXPORTS.under(root), nested=True)


def read_report_lines(files: Manifest) -> DataFrame:
    """Read the lines of the accepted reports. Other files are never opened."""
    return read_lines(files.where(reports.is_accepted(col("src"))))


def read_export_lines(files: Manifest, root: str) -> tuple[DataFrame, dict[str, int]]:
    """Return the valid export records and counts of rejected files and records.

    Files missing required columns are listed in quarantine with all of their missing columns.
    Inaccessible files and corrupt records are also listed there.
    """
    records, error_counts = _read_export_records(files, root)
    lines = exports.select_valid_lines(records)
    unusable = exports.check_headers(lines).where("NOT usable").drop("usable")
    output = Dataset.UNUSABLE_EXPORTS.under(root)
    n_unusable = 0
    if filesystem.exists(lines.sparkSession, files.folder):
        n_unusable = write_parquet(unusable, output)
    if n_unusable:
        log.warning(
            "%d exports lack a required column; %s lists them", n_unusable, output
        )
    return lines, {"exports_unusable": n_unusable} | error_counts


def recover_exports(
    spark: SparkSession,
    root: str,
    schema: StructType = schemas.EVENT_EXPORT_SCHEMA,
    key_cols: Sequence[str] = ("event_starttime", "event_peaktime", "event_id"),
    missing_markers: Sequence[str] = MISSING_MARKERS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> Report:
    """Write every raw export record, cast to ``schema`` and flagged as read or corrupt.

    See ``exports.recover_records``. Corrupt records are also quarantined with their first lines.
    A lower ``max_record_bytes`` limits how many records two stray quotes can merge into one.
    """
    files = list_export_files(spark, root)
    if files.entries.isEmpty():
        reason = f"{files.folder} holds no file that can be opened"
        return Report.wrote_nothing(
            "recovered_exports", reason, _quarantine_exports(files, root)
        )
    records, error_counts = _read_export_records(files, root, max_record_bytes)
    output = Dataset.RECOVERED_EXPORTS.under(root)
    write_parquet(
        exports.recover_records(records, schema, key_cols, missing_markers), output
    )
    n_read = spark.read.parquet(output).where("status = 'read'").count()
    return Report.wrote(
        "recovered_exports", output, {"records_read": n_read} | error_counts
    )


def build_catalogue(
    spark: SparkSession,
    root: str,
    verbose: bool = False,
    date_mode: reports.DateMode = "day_of_year",
    files: tuple[Manifest, Manifest] | None = None,
) -> Report:
    """Merge reports and exports into the flare catalogue. Either source may be missing.

    ``files`` holds the report and export manifests, and defaults to all files in the raw folder.
    Malformed lines are skipped and counted. With ``verbose``, all of them are also written to
    quarantine and the first few are logged.
    """
    report_files, export_files = files or (
        list_report_files(spark, root),
        list_export_files(spark, root),
    )
    export_lines, error_counts = read_export_lines(export_files, root)
    error_counts |= _quarantine_reports(report_files, root)
    parsed = catalogue.parse_sources(
        read_report_lines(report_files), export_lines, date_mode
    )
    is_event = col("reason").isNull()
    source = col("source")
    parsed = materialize(parsed.withColumn("line", when(~is_event, col("line"))))
    counts = error_counts | (
        parsed.agg(
            count_if(is_event & (source == catalogue.REPORT)).alias("report_events"),
            count_if(is_event & (source == catalogue.CSV)).alias("csv_events"),
            count_if(~is_event).alias("lines_skipped"),
            count_if(is_event).alias("events_combined"),
        )
        .first()
        .asDict()
    )
    if verbose:
        write_parquet(
            catalogue.select_rejects(parsed), Dataset.REJECTED_LINES.under(root)
        )
        log_invalid_inputs(catalogue.select_rejects(parsed), "skipped lines")
    if not counts["events_combined"]:
        return Report.wrote_nothing(
            "catalogue", "neither source holds an event", counts
        )

    merged = catalogue.deduplicate_by_severity(catalogue.select_events(parsed)).select(
        "datetime", "class"
    )
    output = Dataset.CATALOGUE.under(root)
    n_rows = write_parquet(merged, output, order=["datetime"])
    return Report.wrote("catalogue", output, counts | {"rows_written": n_rows})


def quarantine_report_lines(lines: DataFrame, root: str) -> Report:
    """Quarantine report lines that do not parse to an event, with their rejection reasons."""
    rejects = catalogue.select_rejects(reports.parse_lines(lines))
    output = Dataset.REJECTED_REPORT_LINES.under(root)
    return Report.wrote(
        "report_rejects", output, {"rows_written": write_parquet(rejects, output)}
    )


def conform_exports(lines: DataFrame, root: str) -> Report:
    """Conform exports with differing headers to one schema and write them as a Parquet table."""
    records = exports.conform_records(lines)
    output = Dataset.CONFORMED_EXPORTS.under(root)
    n_rows = write_parquet(records, output)
    return Report.wrote("conformed_exports", output, {"rows_written": n_rows})


def _read_export_records(
    files: Manifest, root: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> tuple[DataFrame, dict[str, int]]:
    """Return all records and read error counts, overwriting the quarantine with these errors."""
    records = read_records(files, max_record_bytes=max_record_bytes)
    records, n_corrupt = materialize_and_aggregate(records, count("damage"))
    output = Dataset.DAMAGED_RECORDS.under(root)
    if n_corrupt or filesystem.exists(records.sparkSession, output):
        write_parquet(exports.damaged_records(records), output)
    if n_corrupt:
        log.warning("%d export records are damaged; %s lists them", n_corrupt, output)
    return records, {"records_damaged": n_corrupt} | _quarantine_exports(files, root)


def _quarantine_exports(files: Manifest, root: str) -> dict[str, int]:
    output = Dataset.INACCESSIBLE_EXPORTS.under(root)
    return quarantine_failed_files(files, output, "exports_inaccessible")


def _quarantine_reports(files: Manifest, root: str) -> dict[str, int]:
    accepted = files.where(reports.is_accepted(col("src")))
    output = Dataset.INACCESSIBLE_REPORTS.under(root)
    return quarantine_failed_files(accepted, output, "reports_inaccessible")
