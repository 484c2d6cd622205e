"""Queries that detect and analyze flares in the measured flux."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom.jobs.audits import audit_detected_flares
from fluxloom.plans import flare_signals
from fluxloom.plans.series import PER_SENSOR_AXIS, minute_means
from fluxloom.queries.archive import Archive
from fluxloom.workspace import new_scratch_path


def detect_flares(spark: SparkSession, tables: str) -> DataFrame:
    """Detect flares in each sensor's flux without using the catalogues."""
    return flare_signals.detect_flares(
        minute_means(Archive(spark, tables).samples(), PER_SENSOR_AXIS)
    )


def catalogue_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Merge detections across sensors and report which flares are missing from the catalogue."""
    archive = Archive(spark, tables)
    root = new_scratch_path(spark, "project")
    report = audit_detected_flares(archive.samples(), archive.catalogue(), root)
    return spark.read.parquet(report.output)


def flare_peak_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check each flare record's class against the flux measured around its peak."""
    archive = Archive(spark, tables)
    return flare_signals.check_peaks(archive.records(), minute_means(archive.samples()))


def flare_fluence(spark: SparkSession, tables: str) -> DataFrame:
    """Integrate the measured flux from each flare record's start time to its end time."""
    archive = Archive(spark, tables)
    return flare_signals.fluence(archive.records(), minute_means(archive.samples()))


def superposed_flare_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Average the clean series around catalogued peaks to get a flare profile per severity."""
    archive = Archive(spark, tables)
    return flare_signals.superposed_profile(archive.catalogue(), archive.series())
