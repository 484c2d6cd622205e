"""Point-in-time features of recent flare activity for each minute.

Event service records arrive late and are revised for months, so counting the current catalogue
would leak future information into a model. Each record therefore has a validity interval: it starts
once the record is archived and its flare has peaked, and ends when the next revision supersedes it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from fluxloom.functions.classes import MAJOR_SEVERITY, severity
from fluxloom.functions.times import bin_index, next_bin_index
from fluxloom.operators.covering import with_covering_max
from fluxloom.operators.dedup import deduplicate_keep_last
from fluxloom.operators.ordering import with_preceding_max, with_preceding_sum
from fluxloom.plans.records import REVISION_ORDER, is_flare
from fluxloom.plans.series import MERGED_AXIS
from fluxloom.workspace import materialize

HISTORY_WINDOWS = ("24h", "168h")


def with_flare_history(
    timeline: DataFrame, records: DataFrame, windows: Sequence[str] = HISTORY_WINDOWS
) -> DataFrame:
    """Add flare history features to each minute, using only the records archived by then.

    For each window ``w``, ``n_flares_w`` counts the flares that peak in ``(time - w, time]`` and
    ``n_major_w`` those of class M or X. ``last_major_peak`` is the latest peak of a major flare,
    with unbounded lookback, or null. A revision can move, downgrade or retract a flare, but never
    affects minutes before it was archived. Each record without an ``event_id`` is a separate event.
    """
    flares = materialize(_flare_validity_intervals(records))
    minutes = timeline.withColumns(
        {"step": bin_index("time", MERGED_AXIS.step), "is_row": lit(True)}
    )
    deltas = _compute_count_deltas(flares, windows)
    count_cols = {name: col(name) for name in deltas.columns if name != "step"}
    # Nulls sort first, so a minute's deltas (null is_row) precede its timeline row.
    combined = minutes.unionByName(deltas, allowMissingColumns=True)
    running_counts = materialize(
        with_preceding_sum(combined, ["step", "is_row"], count_cols).where("is_row")
    )

    major_flares = flares.where("is_major").selectExpr(
        "first", "last", "peak AS last_major_peak"
    )
    return with_covering_max(
        running_counts, "step", major_flares, "last_major_peak"
    ).drop("step", "is_row")


def _flare_validity_intervals(records: DataFrame) -> DataFrame:
    """Return each flare version with its ``first`` and ``last`` valid step (null if open-ended)."""
    versions = records.select(
        "event_id",
        *REVISION_ORDER,
        next_bin_index("archived_at", MERGED_AXIS.step).alias("known_from"),
        when(is_flare(), col("event_peaktime")).alias("peak"),
        (severity(col("fl_goescls")) >= MAJOR_SEVERITY).alias("is_major"),
    )
    # Only the last version archived within a minute is ever visible. In reverse time order,
    # the preceding max identifies the next version, which supersedes the current one.
    visible_versions = deduplicate_keep_last(
        versions.where("event_id IS NOT NULL"),
        ["event_id", "known_from"],
        REVISION_ORDER,
    ).withColumn("back", -col("known_from"))
    with_next_version = with_preceding_max(
        visible_versions, ["back"], {"next_back": col("back")}, ["event_id"]
    )
    return (
        with_next_version.unionByName(
            versions.where("event_id IS NULL"), allowMissingColumns=True
        )
        .where("peak IS NOT NULL")
        .withColumn("peak_step", next_bin_index("peak", MERGED_AXIS.step))
        .selectExpr(
            "greatest(known_from, peak_step) AS first",
            "-next_back - 1 AS last",
            "peak",
            "peak_step",
            "is_major",
        )
    )


def _compute_count_deltas(flares: DataFrame, windows: Sequence[str]) -> DataFrame:
    """Compute the change in each windowed count from one ``step`` to the next."""

    def build_window_deltas(window: str) -> DataFrame:
        last_step = least("last", col("peak_step") + (MERGED_AXIS.steps(window) - 1))
        return (
            flares.withColumns({"last": last_step, "window": lit(window)})
            .where("first <= last")
            .selectExpr(
                "window",
                "is_major",
                "stack(2, first, 1, last + 1, -1) AS (step, change)",
            )
        )

    agg_exprs = [
        F.sum(when((col("window") == window) & condition, col("change"))).alias(
            prefix + window
        )
        for window in windows
        for prefix, condition in (
            ("n_flares_", lit(True)),
            ("n_major_", col("is_major")),
        )
    ]
    return (
        reduce(DataFrame.union, map(build_window_deltas, windows))
        .groupBy("step")
        .agg(*agg_exprs)
    )
