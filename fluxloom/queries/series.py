"""Queries that build time series from the decoded samples."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.functions.flux import finite_or_null
from fluxloom.jobs import compaction
from fluxloom.jobs.clean_series import build_from_samples
from fluxloom.plans import background, selection, series
from fluxloom.plans.fill_errors import compute_interpolation_errors
from fluxloom.plans.series import PER_SENSOR_AXIS
from fluxloom.queries.archive import RUN_DATE, Archive
from fluxloom.sources.tables import table_path
from fluxloom.workspace import new_scratch_path


def clean_flux_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build and write the gap-filled log flux per minute, merged across all sensors."""
    samples_path = table_path(tables, "flux_samples")
    report = build_from_samples(spark, new_scratch_path(spark, "project"), samples_path)
    return report.read(spark, schemas.CLEAN_SERIES)


def sensor_clean_series(spark: SparkSession, tables: str) -> DataFrame:
    """Build a gap-filled series for each sensor and flag the interpolated minutes."""
    return series.clean_series(Archive(spark, tables).samples(), PER_SENSOR_AXIS)


def select_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Select the XRS samples from 2012 up to 00:00 on the run date."""
    archive = Archive(spark, tables)
    selected = selection.select_samples(
        archive.samples(), archive.sensors(), selection.FIRST_SAMPLE_DATE, RUN_DATE
    )
    return selected.drop("arrived_at").withColumn("flux", finite_or_null("flux"))


def minute_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Average the merged samples on a dense one-minute grid, including empty minutes."""
    return series.build_minute_grid(
        series.minute_means(Archive(spark, tables).samples())
    )


def series_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """List the gaps in the merged series and the number of minutes interpolated in each."""
    return series.find_minute_gaps(
        series.minute_means(Archive(spark, tables).samples())
    )


def gap_fill_error(spark: SparkSession, tables: str) -> DataFrame:
    """Mask and interpolate observed minutes to measure the error by distance into a gap."""
    return compute_interpolation_errors(
        series.minute_means(Archive(spark, tables).samples())
    )


def flux_rollups(spark: SparkSession, tables: str) -> DataFrame:
    """Build five-minute, hourly and daily rollups per sensor for exploring long time ranges."""
    return series.build_rollups(Archive(spark, tables).samples())


def late_file_impact(spark: SparkSession, tables: str) -> DataFrame:
    """List the minutes of the clean series that late files added, removed or changed."""
    return series.late_sample_impact(Archive(spark, tables).samples())


def compact_sample_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Compact the samples into a deduplicated archive organized by day and return its summary."""
    root = new_scratch_path(spark, "project")
    compaction.compact_samples(Archive(spark, tables).samples(), root)
    return compaction.summarize_archive(compaction.read_archive(spark, root))


def rolling_background(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the trailing one-day median for each minute of the clean series."""
    return background.rolling_background(Archive(spark, tables).series())


def daily_quiet_level(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each sensor's daily quiescent flux by clipping flares and spikes."""
    minutes = series.minute_means(Archive(spark, tables).samples(), PER_SENSOR_AXIS)
    return background.daily_quiet_level(minutes)


def flux_autocorrelation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the autocorrelation of the clean series at lags of up to three hours."""
    return background.flux_memory(Archive(spark, tables).series())
