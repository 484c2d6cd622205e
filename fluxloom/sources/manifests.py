"""File manifests: tables listing the raw files for tasks to open.

Spark's file sources skip empty files and names starting with ``.`` or ``_``, fail on names with a
colon, and decompress anything ending in ``.gz``. Raw files may have any name, so they are read
through Arrow file systems instead. A manifest also identifies which files in a folder to include
without listing the folder.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fluxloom import schemas
from fluxloom.schemas import LONG, TEXT
from fluxloom.sources import filesystem, listing
from fluxloom.workspace import materialize_and_aggregate

# The file at ``path`` holds the contents of ``src``, starting at line ``first_line``.
ENTRY_SCHEMA = schemas.build_schema(
    {"src": TEXT, "path": TEXT, "first_line": LONG, "n_bytes": LONG}
)
ERROR_SCHEMA = schemas.build_schema({"src": TEXT, "path": TEXT, "reason": TEXT})
# A long text file may continue in folders named with this prefix and a starting line number.
CONTINUATION_PREFIX = "from-line-"

_CONTINUATION_PATTERN = rf"\A{CONTINUATION_PREFIX}([0-9]+)/([^/]+)\z"
_TEMP_FILE_PATTERN = r"(\A|/)\.[0-9a-f]{32}\.part\z"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Manifest:
    """A set of files under ``folder``, with one row per file in ``entries``.

    Unreadable entries found during listing are recorded in ``faults`` instead.
    """

    folder: str
    entries: DataFrame
    faults: DataFrame | None = None

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return filesystem.uri(self.entries.sparkSession, self.folder)

    def where(self, condition: Column) -> "Manifest":
        """Return a manifest filtered by a condition on ``src`` and ``path``."""
        faults = None if self.faults is None else self.faults.where(condition)
        return Manifest(self.folder, self.entries.where(condition), faults)


def list_folder(
    spark: SparkSession,
    folder: str,
    nested: bool = False,
    sized_per_folder: int = listing.MAX_STAT_CALLS_PER_FOLDER,
) -> Manifest:
    """Return a manifest of the files currently in ``folder``; empty if it does not exist.

    With ``nested``, files in subfolders are included too, except for Spark's marker files. Their
    ``src`` is their path relative to ``folder``.

    The tree is listed level by level, with each level's folders distributed across tasks. In a
    mounted folder, size lookups after the first ``sized_per_folder`` entries are distributed too.
    Each step is materialized, so no paths are collected to the driver and a retried reader sees the
    same files. Folders whose files would be excluded are never listed.

    Unreadable entries do not fail the listing. They are logged and added to the manifest's
    ``faults`` with the reason ``missing`` (a dangling symlink, or a file deleted during listing),
    ``link_loop`` (a symlink to itself or to an ancestor folder), ``forbidden``, ``not_a_file`` (a
    pipe, socket or device) or ``name_not_utf8``.
    """
    path = col("path")
    is_folder = col("is_folder")
    is_visible = lit(nested) & ~path.rlike("/[._]")
    is_continuation = path.rlike(_CONTINUATION_PATTERN)
    needs_listing = is_folder & (
        is_visible | path.rlike(rf"\A{CONTINUATION_PREFIX}[0-9]+\z")
    )
    is_included = (is_visible | is_continuation | ~path.contains("/")) & ~path.rlike(
        _TEMP_FILE_PATTERN
    )
    is_fault = is_included & isnotnull("fault")
    is_file = is_included & isnull("fault") & ~is_folder
    needs_stat = is_file & isnull("n_bytes")
    counts = array(*map(count_if, (needs_listing, needs_stat, is_fault)))

    uri = filesystem.uri(spark, folder)
    schema = from_arrow_schema(listing.DIR_ENTRY_SCHEMA)
    list_children = partial(listing.list_children, uri=uri, n_sized=sized_per_folder)
    size_files = partial(listing.size_files, uri=uri)
    root_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    pending = [root_df.mapInArrow(list_children, schema)]
    step_dfs = []
    n_faults = 0
    while pending:
        step_df, (n_to_list, n_to_stat, n_new_faults) = materialize_and_aggregate(
            pending.pop(), counts
        )
        step_dfs.append(step_df)
        n_faults += n_new_faults
        if n_to_list:
            pending.append(
                spread(step_df.where(needs_listing), n_to_list).mapInArrow(
                    list_children, schema
                )
            )
        if n_to_stat:
            pending.append(
                spread(step_df.where(needs_stat), n_to_stat).mapInArrow(
                    size_files, schema
                )
            )

    first_line, name = (
        regexp_extract(path, _CONTINUATION_PATTERN, group) for group in (1, 2)
    )
    listing_df = reduce(DataFrame.union, step_dfs).withColumns(
        {
            "src": when(is_continuation, name).otherwise(path),
            "first_line": when(is_continuation, first_line.cast("long")).otherwise(0),
            "reason": col("fault"),
        }
    )
    entries = listing_df.where(is_file & ~needs_stat).select(*ENTRY_SCHEMA.names)
    if not n_faults:
        return Manifest(folder, entries)
    _log.warning("%d entries of %s cannot be opened", n_faults, folder)
    return Manifest(
        folder, entries, listing_df.where(is_fault).select(*ERROR_SCHEMA.names)
    )


def spread(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Repartition small rows that each represent heavy I/O so that the work runs in parallel.

    If given, ``n_rows`` caps the number of partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(min(n_partitions, n_rows or n_partitions))
