"""Queries that build tables of features and labels."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom.concurrency import run_concurrently
from fluxloom.jobs.clean_series import build_from_samples
from fluxloom.jobs.full_run import run_all
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.training_table import (
    build_sensor_training_table,
    build_training_table,
)
from fluxloom.plans import series, training
from fluxloom.plans.catalogue import parse_all_events
from fluxloom.plans.flare_history import with_flare_history
from fluxloom.plans.records import flare_severities
from fluxloom.plans.series import PER_SENSOR_AXIS
from fluxloom.plans.stage_counts import count_stages
from fluxloom.queries.archive import RUN_DATE, Archive
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.tables import table_path
from fluxloom.workspace import materialize, new_scratch_path


def training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compute eight trailing statistics and the next hour's maximum flare severity per minute."""
    root = new_scratch_path(spark, "project")
    run_concurrently(
        spark,
        lambda: build_from_samples(spark, root, table_path(tables, "flux_samples")),
        lambda: write_parquet(
            Archive(spark, tables).catalogue(), Dataset.CATALOGUE.under(root)
        ),
    )
    return build_training_table(spark, root).read(spark, training.HOUR_AHEAD.schema)


def raw_to_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline from raw files, reports and event records to the training table."""
    reports = run_all(spark, tables, new_scratch_path(spark, "project"), RUN_DATE)
    return reports["training_table"].read(spark, training.HOUR_AHEAD.schema)


def sensor_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write per-sensor features and labels using a shared catalogue."""
    archive = Archive(spark, tables)
    root = new_scratch_path(spark, "project")
    report = build_sensor_training_table(archive.samples(), archive.events(), root)
    return spark.read.parquet(report.output)


def day_ahead_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build the training table with windows of up to a week and a one-day horizon."""
    return Archive(spark, tables).training_table(training.DAY_AHEAD)


def strict_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build a training table with observed minutes only, calendar dates and strict labels."""
    archive = Archive(spark, tables)
    observed = series.observed_log_flux(
        series.minute_means(archive.samples()), series.MERGED_AXIS
    )
    events = parse_all_events(
        archive.report_lines(), archive.export_lines(), date_mode="calendar"
    )
    settings = training.TrainingConfig(label_mode="strict")
    return training.training_table(observed, events, settings=settings)


def sensor_rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's trailing statistics from observed minutes only, avoiding look-ahead."""
    minutes = series.minute_means(Archive(spark, tables).samples(), PER_SENSOR_AXIS)
    return training.with_features(series.observed_log_flux(minutes), PER_SENSOR_AXIS)


def align_events(spark: SparkSession, tables: str) -> DataFrame:
    """Align the flare records to each sensor's timeline, forward-filling each by one row."""
    archive = Archive(spark, tables)
    timeline = materialize(series.sampled_minutes(archive.samples()))
    return training.align_events(
        timeline, flare_severities(archive.records()), PER_SENSOR_AXIS
    )


def strict_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each minute with the next hour's maximum flare severity, using exact peak times."""
    archive = Archive(spark, tables)
    events = training.event_severities(archive.events())
    return training.strict_labels(archive.series().select("time"), events)


def flare_history_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time flare history features per minute, excluding later revisions."""
    archive = Archive(spark, tables)
    return with_flare_history(
        materialize(archive.series().select("time")), archive.records()
    )


def stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the files, samples, events and rows at each pipeline stage."""
    archive = Archive(spark, tables)
    return count_stages(
        archive.samples(), archive.report_lines(), archive.export_lines()
    )
