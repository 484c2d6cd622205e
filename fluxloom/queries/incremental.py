"""Queries that load a table incrementally by replaying archive batches in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.incremental.catalogue import CatalogueStore
from fluxloom.incremental.replay import BatchReplay
from fluxloom.incremental.revisions import RevisionStore
from fluxloom.incremental.series import SeriesStore
from fluxloom.incremental.training import TrainingStore
from fluxloom.queries.archive import Archive
from fluxloom.workspace import new_scratch_path


def incremental_clean_series(spark: SparkSession, tables: str) -> DataFrame:
    """Update the clean series incrementally as new, late and reissued sample files arrive."""
    replay = _replay_by_arrival(Archive(spark, tables).samples())
    store = SeriesStore(spark, new_scratch_path(spark, "store"))
    for batch in replay:
        store.merge_new_files(*batch)
    return store.table.read().select(*schemas.CLEAN_SERIES.names)


def incremental_catalogue_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert incoming reports and exports into the catalogue, tracking each entry's source."""
    archive = Archive(spark, tables)
    replay = _replay_by_arrival(archive.report_lines(), archive.export_lines())
    store = CatalogueStore(spark, new_scratch_path(spark, "store"))
    for batch in replay:
        store.merge_new_files(*batch)
    return store.table.read()


def incremental_training_table(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute only the features and labels affected by incoming samples, reports and exports."""
    archive = Archive(spark, tables)
    replay = _replay_by_arrival(
        archive.samples(), archive.report_lines(), archive.export_lines()
    )
    store = TrainingStore(spark, new_scratch_path(spark, "store"))
    for batch in replay:
        store.merge_new_files(*batch)
    return store.table.read()


def event_revision_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert revisions from the event service, keeping the latest version of each event."""
    store = RevisionStore(spark, new_scratch_path(spark, "store"))
    for batch in BatchReplay((Archive(spark, tables).records(), "archived_at")):
        store.merge(*batch)
    time_columns = ["event_starttime", "event_peaktime", "event_endtime"]
    return store.read().select(
        "event_id",
        "record_id",
        "event_type",
        *time_columns,
        "fl_goescls",
        "ar_noaanum",
        "archived_at"
    )


def _replay_by_arrival(*file_tables: DataFrame) -> BatchReplay:
    return BatchReplay(*((df, "arrived_at") for df in file_tables))
