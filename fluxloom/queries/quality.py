"""Queries on sensor health and sample data quality."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.plans import calibration, sample_quality
from fluxloom.plans.series import PER_SENSOR_AXIS, clean_series, minute_means
from fluxloom.queries.archive import Archive


def dedup_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate samples by sensor and timestamp, recording the source and occurrence count."""
    return sample_quality.deduplicate_with_counts(Archive(spark, tables).samples())


def duplicate_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Report which files override others and how often a conflicting or valid value is dropped."""
    return sample_quality.duplicate_conflicts(Archive(spark, tables).samples())


def sensor_daily_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report coverage, duplicates, missing values and lateness for each sensor and day."""
    return sample_quality.daily_quality(Archive(spark, tables).samples())


def approx_flux_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of each sensor's raw flux over its whole history."""
    return sample_quality.flux_quantiles(Archive(spark, tables).samples())


def approx_observed_minutes(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct count of observed minutes per sensor, per month and overall."""
    return sample_quality.observed_minute_counts(Archive(spark, tables).samples())


def sensor_daily_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each sensor's daily offset relative to the other sensors."""
    return calibration.daily_offsets(
        minute_means(Archive(spark, tables).samples(), PER_SENSOR_AXIS)
    )


def sensor_gain_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Fit per-sensor gains that minimize disagreement between overlapping sensors."""
    return calibration.fit_sensor_gains(
        minute_means(Archive(spark, tables).samples(), PER_SENSOR_AXIS)
    )


def calibrated_clean_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build the clean series from gain-corrected samples to avoid level shifts between sensors."""
    samples = Archive(spark, tables).samples()
    corrected = calibration.apply_gains(samples, sensor_gain_calibration(spark, tables))
    return clean_series(corrected).select(*schemas.CLEAN_SERIES.names)
