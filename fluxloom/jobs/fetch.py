"""Idempotent jobs that populate the raw folder from the archive tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fluxloom import schemas
from fluxloom.functions.times import TimestampLike
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report
from fluxloom.plans import reports, selection
from fluxloom.plans.records import ExtractConfig
from fluxloom.sources.landing import validate_file_name, land_lines, land_payloads
from fluxloom.sources.manifests import Manifest
from fluxloom.sources.sinks import write_csv, write_parquet

EXPORT_NAME = "flare_events.csv"


def fetch_sensor_files(
    files: DataFrame,
    sensors: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    folder: str,
    manifest_path: str | None = None,
) -> Report:
    """Land the XRS files that overlap a time range in ``folder``; optionally write a manifest."""
    selected = selection.select_files(files, sensors, start, end)
    n_landed = _write_manifest(land_payloads(selected, folder), manifest_path)
    counts = {"files_found": selected.count(), "files_landed": n_landed}
    return Report.wrote("sensor_files", folder, counts)


def fetch_reports(
    lines: DataFrame, folder: str, manifest_path: str | None = None
) -> Report:
    """Land yearly reports, matched by file name, in ``folder``; optionally write a manifest."""
    selected = lines.where(reports.is_yearly_report(col("src")))
    if selected.isEmpty():
        return Report.wrote_nothing(
            "reports", "no file is named like a yearly report", {}
        )
    n_landed = _write_manifest(land_lines(selected, folder), manifest_path)
    return Report.wrote("reports", folder, {"files_landed": n_landed})


def export_events(
    records: DataFrame, config: ExtractConfig, root: str, name: str = EXPORT_NAME
) -> Report:
    """Write an extract of the flare records as a CSV export, with a header even if it is empty."""
    output = f"{Dataset.EXPORTS.under(root)}/{validate_file_name(name)}"
    n_rows = write_csv(
        schemas.conform(config.select(records), schemas.EVENT_EXPORT_SCHEMA), output
    )
    yearly_counts = sorted(config.yearly_counts(records).collect())
    counts = {f"records_in_{row.event_year}": row.n_records for row in yearly_counts}
    return Report.wrote("event_export", output, counts | {"rows_written": n_rows})


def _write_manifest(manifest: Manifest, path: str | None) -> int:
    return write_parquet(manifest.entries, path) if path else manifest.entries.count()
