"""Access to the archive tables and the derived datasets shared across queries."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.concurrency import run_concurrently
from fluxloom.plans.catalogue import parse_all_events, build_merged_catalogue
from fluxloom.plans.series import clean_series
from fluxloom.plans.training import HOUR_AHEAD, TrainingConfig, training_table
from fluxloom.sources.tables import read_table
from fluxloom.workspace import materialize

# Cutoff date the built-in queries use to select samples, files and events.
RUN_DATE = date(2025, 7, 26)


class Archive:
    """Reader for the tables in the ``tables`` directory, with schema validation."""

    def __init__(self, spark: SparkSession, tables: str):
        self._spark, self._tables = spark, tables

    def sensors(self) -> DataFrame:
        """Read the sensor table, one row per sensor."""
        return read_table(self._spark, self._tables, "sensors")

    def samples(self) -> DataFrame:
        """Read the samples from the files decoded so far."""
        return read_table(self._spark, self._tables, "flux_samples")

    def sensor_files(self) -> DataFrame:
        """Read the raw sensor files with their binary payloads."""
        return read_table(self._spark, self._tables, "sensor_files")

    def report_lines(self) -> DataFrame:
        """Read the lines of the yearly text reports."""
        return read_table(self._spark, self._tables, "report_lines")

    def export_lines(self) -> DataFrame:
        """Read the lines of the historical CSV exports."""
        return read_table(self._spark, self._tables, "event_csv_lines")

    def records(self) -> DataFrame:
        """Read the event service records."""
        return read_table(self._spark, self._tables, "flare_events")

    def series(self) -> DataFrame:
        """Build the clean series merged across all sensors."""
        return clean_series(self.samples()).select(*schemas.CLEAN_SERIES.names)

    def events(self) -> DataFrame:
        """Return the time and class of all report and export events, including duplicates."""
        return parse_all_events(self.report_lines(), self.export_lines()).select(
            *schemas.CATALOGUE.names
        )

    def catalogue(self) -> DataFrame:
        """Build the merged flare catalogue."""
        return build_merged_catalogue(self.report_lines(), self.export_lines())

    def stored(self, *loaders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Materialize the loaders' datasets concurrently so they can be reused."""
        tasks = [lambda loader=loader: materialize(loader()) for loader in loaders]
        return run_concurrently(self._spark, *tasks)

    def training_table(self, settings: TrainingConfig = HOUR_AHEAD) -> DataFrame:
        """Build the training table of features and labels."""
        return training_table(*self.stored(self.series, self.events), settings=settings)
