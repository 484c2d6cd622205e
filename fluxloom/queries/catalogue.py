"""Queries on the text reports, the CSV exports and the merged catalogue."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.concurrency import run_concurrently
from fluxloom.jobs import catalogue as jobs
from fluxloom.jobs.fetch import fetch_reports
from fluxloom.jobs.layout import Dataset
from fluxloom.plans import catalogue, exports, reports
from fluxloom.queries.archive import Archive
from fluxloom.sources.landing import land_in_blocks
from fluxloom.workspace import new_scratch_path


def report_file_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Land the yearly reports and list every file with its fetch and acceptance status."""
    lines = Archive(spark, tables).report_lines()
    fetch_reports(lines, Dataset.REPORTS.under(new_scratch_path(spark, "project")))
    return reports.list_files(lines)


def report_events(spark: SparkSession, tables: str) -> DataFrame:
    """Parse flares from a directory of text reports, reading packed dates as day of year."""
    reports_dir = Dataset.REPORTS.under(new_scratch_path(spark, "project"))
    files = land_in_blocks(Archive(spark, tables).report_lines(), reports_dir)
    return catalogue.select_events(reports.parse_lines(jobs.read_report_lines(files)))


def report_events_calendar(spark: SparkSession, tables: str) -> DataFrame:
    """Parse flares from the text reports, reading eleven-digit dates as month and day."""
    lines = Archive(spark, tables).report_lines()
    return catalogue.select_events(reports.parse_lines(lines, date_mode="calendar"))


def report_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine report lines that do not parse as a flare, with the rejection reason."""
    lines = Archive(spark, tables).report_lines()
    report = jobs.quarantine_report_lines(lines, new_scratch_path(spark, "project"))
    return spark.read.parquet(report.output)


def csv_events(spark: SparkSession, tables: str) -> DataFrame:
    """Parse peak times and classes from a directory of CSV exports with varying headers."""
    root = new_scratch_path(spark, "project")
    files = land_in_blocks(
        Archive(spark, tables).export_lines(), Dataset.EXPORTS.under(root)
    )
    lines, _ = jobs.read_export_lines(files, root)
    return catalogue.select_events(exports.parse_lines(lines))


def csv_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report the missing columns and line parsing outcomes for each CSV export."""
    return exports.audit_files(Archive(spark, tables).export_lines())


def conform_event_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Conform all CSV exports to the typed eleven-column schema and write them as one table."""
    lines = Archive(spark, tables).export_lines()
    return spark.read.parquet(
        jobs.conform_exports(lines, new_scratch_path(spark, "project")).output
    )


def merged_flare_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Merge report and export files and write a catalogue with one flare per peak time."""
    archive = Archive(spark, tables)
    root = new_scratch_path(spark, "project")
    files = run_concurrently(
        spark,
        lambda: land_in_blocks(archive.report_lines(), Dataset.REPORTS.under(root)),
        lambda: land_in_blocks(archive.export_lines(), Dataset.EXPORTS.under(root)),
    )
    return jobs.build_catalogue(spark, root, files=tuple(files)).read(
        spark, schemas.CATALOGUE
    )


def cross_catalogue_match(spark: SparkSession, tables: str) -> DataFrame:
    """Match each flare in the reports to the nearest one in the exports within two minutes."""
    archive = Archive(spark, tables)
    return catalogue.match_reports(
        catalogue.select_events(reports.parse_lines(archive.report_lines())),
        catalogue.select_events(exports.parse_lines(archive.export_lines())),
    )


def collapse_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Merge consecutive catalogue entries within two minutes of each other into one flare."""
    return catalogue.collapse_near_duplicates(Archive(spark, tables).catalogue())
