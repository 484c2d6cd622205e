"""Dataset paths under the project's root folder."""

from enum import Enum


class Dataset(Enum):
    """A dataset and its path relative to the root."""

    SENSOR_FILES = "raw/sensor_files"
    SAMPLES = "raw/samples"
    REPORTS = "raw/reports"
    EXPORTS = "raw/exports"
    MANIFESTS = "raw/manifests"

    SAMPLE_ARCHIVE = "interim/sample_archive"
    CONFORMED_EXPORTS = "interim/conformed_exports"
    RECOVERED_EXPORTS = "interim/recovered_exports"
    CLEAN_SERIES = "interim/clean_series"
    CATALOGUE = "interim/flare_catalogue"

    TRAINING_TABLE = "processed/training_table"
    SENSOR_TRAINING_TABLE = "processed/sensor_training_table"
    MEASURED_FLARES = "processed/measured_flares"
    QUERY_RESULTS = "results"

    SKIPPED_FILES = "quarantine/sensor_files"
    UNREADABLE_FILES = "quarantine/unreadable_files"
    INACCESSIBLE_FILES = "quarantine/inaccessible/sensor_files"
    INACCESSIBLE_REPORTS = "quarantine/inaccessible/reports"
    INACCESSIBLE_EXPORTS = "quarantine/inaccessible/exports"
    UNUSABLE_EXPORTS = "quarantine/exports"
    DAMAGED_RECORDS = "quarantine/damaged_records"
    REJECTED_LINES = "quarantine/catalogue_lines"
    REJECTED_REPORT_LINES = "quarantine/report_lines"
    UNTIMED_SAMPLES = "quarantine/samples_without_time"

    PROGRESS = "progress"

    def under(self, root: str) -> str:
        """Return the dataset's path under ``root``."""
        return f"{root}/{self.value}"
