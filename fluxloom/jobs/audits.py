"""Input completeness audits: files to refetch and flares missing from the catalogue."""

from pyspark.sql import DataFrame

from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report
from fluxloom.plans.completeness import (
    measured_flares,
    with_catalogue_entry,
    with_observer_count,
)
from fluxloom.plans.flare_signals import find_rises
from fluxloom.plans.refetch import files_to_refetch
from fluxloom.plans.series import PER_SENSOR_AXIS, minute_means
from fluxloom.sources.sinks import write_parquet
from fluxloom.workspace import materialize


def audit_unreadable_files(files: DataFrame, root: str) -> Report:
    """Write each unreadable sensor file's name, error and minutes of lost data to quarantine."""
    output = Dataset.UNREADABLE_FILES.under(root)
    n_files = write_parquet(files_to_refetch(files), output)
    return Report.wrote("unreadable_files", output, {"files_unreadable": n_files})


def audit_detected_flares(
    samples: DataFrame, catalogue: DataFrame, root: str
) -> Report:
    """Write the flares detected by any sensor and count those missing from the catalogue."""
    rises = materialize(find_rises(minute_means(samples, PER_SENSOR_AXIS)))
    flares = with_catalogue_entry(
        with_observer_count(measured_flares(rises), samples), catalogue
    )
    output = Dataset.MEASURED_FLARES.under(root)
    n_flares = write_parquet(flares, output)
    n_unmatched = (
        samples.sparkSession.read.parquet(output)
        .where("catalogue_time IS NULL")
        .count()
    )
    counts = {"flares_listed": n_flares - n_unmatched, "flares_missed": n_unmatched}
    return Report.wrote("measured_flares", output, counts)
