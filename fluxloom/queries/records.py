"""Queries on the event service records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxloom import schemas
from fluxloom.functions.classes import class_flux
from fluxloom.jobs.fetch import export_events
from fluxloom.plans import flare_statistics
from fluxloom.plans.records import ExtractConfig, cluster_records, get_latest_flares
from fluxloom.queries.archive import RUN_DATE, Archive
from fluxloom.sources.sinks import read_csv
from fluxloom.workspace import new_scratch_path


def event_extract_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Export the flare records from 2018 up to the run date as CSV and return the rows written."""
    records = Archive(spark, tables).records()
    report = export_events(
        records, ExtractConfig(RUN_DATE), new_scratch_path(spark, "project")
    )
    return read_csv(spark, report.output, schemas.EVENT_EXPORT_SCHEMA)


def yearly_event_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the date bounds and record count for each year of the extract."""
    return ExtractConfig(RUN_DATE).yearly_counts(Archive(spark, tables).records())


def event_extract_by_magnitude(spark: SparkSession, tables: str) -> DataFrame:
    """Extract flare records of X2.0 and above, comparing by magnitude so X10.0 is included."""
    config = ExtractConfig(RUN_DATE, min_class="X2.0", compare="magnitude")
    flux = class_flux(col("fl_goescls")).alias("class_flux")
    selected = config.select(Archive(spark, tables).records())
    return selected.select(
        "record_id", "event_id", "event_peaktime", "fl_goescls", flux
    )


def flare_record_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster records that describe the same physical flare across revisions and observers."""
    return cluster_records(Archive(spark, tables).records())


def monthly_flare_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count flares by month and class letter to track the activity cycle."""
    return flare_statistics.monthly_counts(_flares(spark, tables))


def active_region_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize flare activity per active region."""
    return flare_statistics.region_summary(_flares(spark, tables))


def strongest_flares_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the ten strongest flares of each year."""
    return flare_statistics.strongest_per_year(_flares(spark, tables))


def flare_waiting_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each flare's time since the previous flare, same-region flare and major flare."""
    return flare_statistics.waiting_times(_flares(spark, tables))


def flare_size_power_law(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each year's power-law index of flare sizes for class C1.0 and above."""
    return flare_statistics.size_power_law(_flares(spark, tables))


def _flares(spark: SparkSession, tables: str) -> DataFrame:
    return get_latest_flares(Archive(spark, tables).records())
