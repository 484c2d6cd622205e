"""Queries that replay the archive through a streaming job in arrival order.

The stream is stopped after every batch and resumed from its checkpoint for the next.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fluxloom.incremental.replay import BatchReplay
from fluxloom.jobs.layout import Dataset
from fluxloom.models.flare_forecasts import train_major_flare_model
from fluxloom.models.splits import with_split
from fluxloom.queries.archive import Archive
from fluxloom.streaming.alerts import FluxAlerts
from fluxloom.streaming.catalogue import LiveCatalogue
from fluxloom.streaming.coverage import LiveLabels, SensorOutages
from fluxloom.streaming.ingest import FileIngest, SampleDeduplicator
from fluxloom.streaming.job import StreamJob
from fluxloom.streaming.series import (
    MinuteMeans,
    SensorFeatures,
    SensorForecasts,
    SensorSeries,
)
from fluxloom.workspace import materialize_as_table, new_scratch_path


def stream_file_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Watch a raw directory and decode each incoming sensor file exactly once."""
    files = Archive(spark, tables).sensor_files()
    root = new_scratch_path(spark, "stream")
    job = FileIngest(spark, root, Dataset.SENSOR_FILES.under(root), listing=files)
    for (new_files,) in BatchReplay((files, "arrived_at")):
        job.deliver(new_files)
        job.catch_up()
    return job.read()


def stream_dedup_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate streaming samples by sensor and timestamp, keeping the first to arrive."""
    return _stream_samples(spark, tables, SampleDeduplicator)


def stream_minute_means(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the minute means of the merged series, updating them when late files arrive."""
    return _stream_samples(spark, tables, MinuteMeans)


def stream_clean_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build each sensor's gap-filled log series, excluding late samples."""
    return _stream_samples(spark, tables, SensorSeries)


def stream_rolling_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's trailing statistics, excluding late samples."""
    return _stream_samples(spark, tables, SensorFeatures)


def stream_flux_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Emit one alert per continuous period in which a sensor reads at or above M level."""
    return _stream_samples(spark, tables, FluxAlerts)


def stream_sensor_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Track the gaps that are too long to interpolate, closing them when late files arrive."""
    return _stream_samples(spark, tables, SensorOutages)


def stream_forecast_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Train and save a major-flare model, then score the stream per sensor and minute."""
    model_path = new_scratch_path(spark, "model")
    training_table = materialize_as_table(Archive(spark, tables).training_table())
    train_major_flare_model(with_split(training_table), model_path)
    return _stream_samples(
        spark, tables, partial(SensorForecasts, model_path=model_path)
    )


def stream_catalogue_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain the most severe flare per peak time from the event service feed."""
    replay = BatchReplay((Archive(spark, tables).records(), "archived_at"))
    return LiveCatalogue(spark, new_scratch_path(spark, "stream")).backfill(replay)


def stream_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Label each observed minute using the sample and flare event streams."""
    archive = Archive(spark, tables)
    replay = BatchReplay(
        (archive.samples(), "arrived_at"), (archive.records(), "archived_at")
    )
    return LiveLabels(spark, new_scratch_path(spark, "stream")).backfill(replay)


def _stream_samples(
    spark: SparkSession, tables: str, job_factory: Callable[..., StreamJob]
) -> DataFrame:
    replay = BatchReplay((Archive(spark, tables).samples(), "arrived_at"))
    return job_factory(spark, new_scratch_path(spark, "stream")).backfill(replay)
