"""Extract flares from event service records and resolve revisions and duplicates."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, year

from fluxloom.functions.classes import class_magnitude, severity
from fluxloom.functions.times import Duration, bin_index, interval, timestamp
from fluxloom.operators.components import connected_components
from fluxloom.operators.dedup import deduplicate_keep_last
from fluxloom.operators.joins import lookup_join
from fluxloom.plans.catalogue import SAME_FLARE_TOLERANCE
from fluxloom.workspace import materialize

FLARE_TYPE = "FL"
REVISION_ORDER = ("archived_at", "record_id")

Comparison = Literal["text", "magnitude"]


@dataclass(frozen=True)
class ExtractConfig:
    """Filter settings for an extract of flare records.

    Attributes:
        run_date: The last day that can be included, as a whole day.
        start_year: The first peak year to include.
        end_year: The last peak year to include; defaults to the year of the run date.
        min_class: The minimum flare class to include.
        compare: ``text`` compares classes by code point, so X10.0 is below X2.0 and malformed
            classes may pass. ``magnitude`` compares the flux of well-formed classes.
    """

    run_date: date
    start_year: int = 2018
    end_year: int | None = None
    min_class: str = "A0.1"
    compare: Comparison = "text"

    @property
    def last_day(self) -> date:
        """The end of the last year or the run date, whichever is earlier."""
        return min(self.run_date, date(self.end_year or self.run_date.year, 12, 31))

    def select(self, records: DataFrame) -> DataFrame:
        """Return the records that match the filters, including revisions and duplicates."""
        comparison_key = {
            "text": lambda flare_class: flare_class,
            "magnitude": class_magnitude,
        }[self.compare]
        peak = col("event_peaktime")
        return select_flare_records(records).where(
            (peak >= timestamp(date(self.start_year, 1, 1)))
            & (peak < timestamp(self.last_day + timedelta(days=1)))
            & (comparison_key(col("fl_goescls")) >= comparison_key(lit(self.min_class)))
        )

    def yearly_counts(self, records: DataFrame) -> DataFrame:
        """Return the date range and record count for every year of the extract."""
        counts = (
            self.select(records).groupBy(peak_year()).agg(count("*").alias("n_records"))
        )
        years = records.sparkSession.range(
            self.start_year, self.last_day.year + 1, 1, 1
        )
        bounds = years.selectExpr(
            "int(id) AS event_year",
            "make_date(id, 1, 1) AS range_start",
            f"least(make_date(id, 12, 31), DATE '{self.last_day}') AS range_end",
        )
        return bounds.join(counts, "event_year", "left").fillna({"n_records": 0})


def peak_year() -> Column:
    """Return the year of a record's peak, aliased as ``event_year``."""
    return year(col("event_peaktime").cast("date")).alias("event_year")


def is_flare() -> Column:
    """Return whether a record has the flare event type."""
    return col("event_type") == FLARE_TYPE


def select_flare_records(records: DataFrame) -> DataFrame:
    """Return the flare records that have a peak time."""
    return records.where(is_flare() & col("event_peaktime").isNotNull())


def flare_severities(records: DataFrame) -> DataFrame:
    """Return the ``event_time`` and ``severity`` of every flare record for labelling."""
    return select_flare_records(records).select(
        col("event_peaktime").alias("event_time"),
        severity(col("fl_goescls")).alias("severity"),
    )


def latest_revisions(records: DataFrame) -> DataFrame:
    """Return the latest record for each event. Records without an event id are all kept."""
    keyed = records.withColumn(
        "_alone", when(col("event_id").isNull(), col("record_id"))
    )
    return deduplicate_keep_last(keyed, ["event_id", "_alone"], REVISION_ORDER).drop(
        "_alone"
    )


def get_latest_flares(records: DataFrame) -> DataFrame:
    """Return the events whose latest record is a flare with a peak time."""
    columns = ["record_id", "event_peaktime", "fl_goescls", "ar_noaanum"]
    latest_records = latest_revisions(
        records.select(*columns, "event_id", "event_type", "archived_at")
    )
    return select_flare_records(latest_records).select(*columns)


def cluster_records(
    records: DataFrame, tolerance: Duration = SAME_FLARE_TOLERANCE
) -> DataFrame:
    """Cluster the flare records that describe the same physical flare.

    Two records are linked if they share an event id, or share an active region and peak within
    ``tolerance``. A cluster is a connected component of linked records. Returns ``record_id``,
    ``cluster_id`` (the lowest record id in the cluster) and ``cluster_size``.

    To avoid a pairwise self-join, the graph has a node for each event id and for each time bin of
    width ``tolerance`` in a region, since all records in such a bin are linked anyway. A record is
    an edge between its two nodes, and adjacent bins share an edge if their closest peaks are within
    ``tolerance``.
    """
    time_bin = when(col("ar_noaanum") > 0, bin_index("event_peaktime", tolerance))
    flares = (
        records.where(is_flare())
        .withColumn("cell", time_bin)
        .selectExpr(
            "record_id",
            "event_peaktime",
            "'event ' || event_id AS event_node",
            "'cell ' || ar_noaanum || ' ' || cell AS cell_node",
            "'cell ' || ar_noaanum || ' ' || (cell + 1) AS next_cell_node",
        )
    )
    binned = flares.where("cell_node IS NOT NULL")
    last_peaks = binned.groupBy(
        col("cell_node").alias("a"), col("next_cell_node").alias("b")
    ).agg(F.max("event_peaktime").alias("last_peak"))
    first_peaks = binned.groupBy(col("cell_node").alias("b")).agg(
        F.min("event_peaktime").alias("first_peak")
    )
    linked_bins = last_peaks.join(first_peaks, "b").where(
        col("first_peak") <= col("last_peak") + interval(tolerance)
    )
    edges = linked_bins.select("a", "b").union(binned.select("event_node", "cell_node"))

    nodes = flares.selectExpr(
        "record_id", "coalesce(event_node, cell_node, 'record ' || record_id) AS node"
    )
    members = materialize(
        lookup_join(nodes, connected_components(edges), ["node"]).select(
            "record_id", coalesce("component", "node").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("record_id").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
