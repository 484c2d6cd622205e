"""Resumable end-to-end pipeline, from the archive tables to the training table.

The series and the catalogue are independent, so their stages run concurrently.

Each stage writes a checkpoint to the progress folder once its output is complete. A restart skips
stages with a valid checkpoint. A checkpoint is valid only for the same archive, run date and
options, and is invalidated when an upstream stage reruns.

Nothing is deleted from the raw folder. Downstream stages read only the files fetched by this run,
so files left by other runs are ignored.
"""

import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxloom import schemas
from fluxloom.concurrency import run_concurrently
from fluxloom.jobs import fetch
from fluxloom.jobs.catalogue import build_catalogue, list_export_files
from fluxloom.jobs.clean_series import build_from_files
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report, log
from fluxloom.jobs.training_table import build_training_table
from fluxloom.plans.records import Comparison, ExtractConfig
from fluxloom.plans.reports import DateMode
from fluxloom.plans.selection import FIRST_SAMPLE_DATE
from fluxloom.plans.training import HOUR_AHEAD, TrainingConfig
from fluxloom.sources import filesystem
from fluxloom.sources.manifests import ENTRY_SCHEMA, Manifest
from fluxloom.sources.netcdf import Decoder, read_classic
from fluxloom.sources.tables import read_table

_STAGES = (
    "sensor_files",
    "reports",
    "event_export",
    "clean_series",
    "catalogue",
    "training_table",
)


@dataclass(frozen=True)
class RunOptions:
    """Options that a full run passes to its jobs. Defaults match those of the individual jobs."""

    start_date: date = FIRST_SAMPLE_DATE
    start_year: int = ExtractConfig.start_year
    end_year: int | None = None
    min_class: str = ExtractConfig.min_class
    compare: Comparison = ExtractConfig.compare
    verbose: bool = False
    date_mode: DateMode = "day_of_year"
    settings: TrainingConfig = HOUR_AHEAD
    decoder: Decoder = field(default=read_classic, repr=False)


def run_all(
    spark: SparkSession,
    tables: str,
    root: str,
    run_date: date,
    options: RunOptions = RunOptions(),
) -> dict[str, Report]:
    """Run or resume all stages for the archive in ``tables``, and return their reports by name."""
    run = _PipelineRun(spark, tables, root, run_date, options)
    run_concurrently(spark, run.build_series, run.build_catalogue)
    run.stage("training_table", run.build_table, "clean_series", "catalogue")
    return {name: run.report(name) for name in _STAGES}


@dataclass(frozen=True)
class _PipelineRun:
    spark: SparkSession
    tables: str
    root: str
    run_date: date
    options: RunOptions
    notes: dict[str, dict] = field(default_factory=dict)

    def build_series(self) -> None:
        folder = Dataset.SENSOR_FILES.under(self.root)

        def fetch_files() -> Report:
            archive = self._table("sensor_files"), self._table("sensors")
            span = self.options.start_date, self.run_date
            return fetch.fetch_sensor_files(
                *archive, *span, folder, self._manifest("sensor_files")
            )

        def build_clean_series() -> Report:
            files = self._fetched("sensor_files", folder)
            return build_from_files(self.spark, self.root, self.options.decoder, files)

        self.stage("sensor_files", fetch_files)
        self.stage("clean_series", build_clean_series, "sensor_files")

    def build_catalogue(self) -> None:
        folder = Dataset.REPORTS.under(self.root)
        options = self.options

        def fetch_reports() -> Report:
            lines = self._table("report_lines")
            return fetch.fetch_reports(lines, folder, self._manifest("reports"))

        def export_events() -> Report:
            years = options.start_year, options.end_year
            config = ExtractConfig(
                self.run_date, *years, options.min_class, options.compare
            )
            return fetch.export_events(self._table("flare_events"), config, self.root)

        def merge_sources() -> Report:
            is_run_export = col("src").startswith(f"{fetch.EXPORT_NAME}/")
            exports = list_export_files(self.spark, self.root).where(is_run_export)
            files = self._fetched("reports", folder), exports
            return build_catalogue(
                self.spark, self.root, options.verbose, options.date_mode, files
            )

        run_concurrently(
            self.spark,
            lambda: self.stage("reports", fetch_reports),
            lambda: self.stage("event_export", export_events),
        )
        self.stage("catalogue", merge_sources, "reports", "event_export")

    def build_table(self) -> Report:
        """Build the training table only if this run wrote both inputs, to avoid stale data."""
        missing = [
            name
            for name in ("clean_series", "catalogue")
            if not self.report(name).output
        ]
        if missing:
            return Report.wrote_nothing(
                "training_table", f"there is no {' or '.join(missing)}", {}
            )
        return build_training_table(self.spark, self.root, self.options.settings)

    def stage(
        self, name: str, job: Callable[[], Report], *upstream_stages: str
    ) -> None:
        """Run a job unless it has a valid checkpoint."""
        path = f"{Dataset.PROGRESS.under(self.root)}/{name}.json"
        basis = [
            f"{filesystem.uri(self.spark, self.tables)} up to {self.run_date}",
            repr(self.options),
            getattr(self.options.decoder, "__name__", repr(self.options.decoder)),
            *(self.notes[upstream]["id"] for upstream in upstream_stages),
        ]
        checkpoint = filesystem.read_json(self.spark, path)
        if self._still_holds(checkpoint, basis):
            log.info("%s: finished earlier", name)
        else:
            # Invalidate the old checkpoint first, since a failure could leave partial output.
            filesystem.write_json(self.spark, path, None)
            checkpoint = {
                "basis": basis,
                "id": uuid.uuid4().hex,
                "report": asdict(job()),
            }
            filesystem.write_json(self.spark, path, checkpoint)
        self.notes[name] = checkpoint

    def report(self, stage: str) -> Report:
        return Report(**self.notes[stage]["report"])

    def _still_holds(self, checkpoint: dict | None, basis: list[str]) -> bool:
        if not checkpoint or checkpoint["basis"] != basis:
            return False
        output = checkpoint["report"]["output"]
        return output is None or filesystem.exists(self.spark, output)

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def _manifest(self, stage: str) -> str:
        return f"{Dataset.MANIFESTS.under(self.root)}/{stage}"

    def _fetched(self, stage: str, folder: str) -> Manifest:
        if self.report(stage).output is None:
            return Manifest(folder, schemas.empty(self.spark, ENTRY_SCHEMA))
        return Manifest(
            folder, self.spark.read.schema(ENTRY_SCHEMA).parquet(self._manifest(stage))
        )
