"""Quarantine inaccessible entries in a raw folder so that jobs can process the rest."""

from fluxloom import schemas
from fluxloom.jobs.report import log_invalid_inputs
from fluxloom.sources import filesystem
from fluxloom.sources.manifests import ERROR_SCHEMA, Manifest
from fluxloom.sources.sinks import write_parquet


def quarantine_failed_files(
    files: Manifest, output: str, metric_name: str
) -> dict[str, int]:
    """Overwrite the quarantine table with a manifest's ``faults``; return their count if nonzero.

    The table is not created for a project that has never had such an error.
    """
    spark = files.entries.sparkSession
    if files.faults is None and not filesystem.exists(spark, output):
        return {}
    errors = (
        schemas.empty(spark, ERROR_SCHEMA) if files.faults is None else files.faults
    )
    if not (n_errors := write_parquet(errors, output)):
        return {}
    log_invalid_inputs(errors.drop("src"), f"skipped in {files.folder}")
    return {metric_name: n_errors}
