"""Interpolation error, estimated by holding out observed minutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr

from fluxloom.functions.flux import clipped_log
from fluxloom.operators.axis import Axis, Chunks
from fluxloom.plans.series import FILL_LIMIT, MERGED_AXIS

# Gap lengths in minutes: all that are fully interpolated, plus some filled only near the edges.
TRIAL_GAP_MINUTES = (*range(1, 2 * FILL_LIMIT + 1), 15, 30, 60, 180)


def compute_interpolation_errors(
    minute_means: DataFrame,
    axis: Axis = MERGED_AXIS,
    gap_lengths: Sequence[int] = TRIAL_GAP_MINUTES,
    limit: int = FILL_LIMIT,
) -> DataFrame:
    """Compute log flux interpolation error by ``gap_minutes`` and ``distance`` from the gap's edge.

    Any two observed minutes with one of ``gap_lengths`` between them form the edges of a simulated
    gap. Each observed minute inside it that would be filled (at most ``limit`` from an edge) is one
    trial. Its error is the clipped log of the linear interpolation minus that of the observed mean.

    A single window pass gives each minute the few subsequent means that its trials need. Trials are
    partially aggregated within their partition, so no individual trial is shuffled.
    """
    holdouts = [
        (gap, pos)
        for gap in gap_lengths
        for pos in range(1, gap + 1)
        if _distance(gap, pos) <= limit
    ]
    offsets = sorted({offset for gap, pos in holdouts for offset in (pos, gap + 1)})
    trials_sql = ", ".join(
        f"({gap}, {_distance(gap, pos)}, {pos}, {offsets.index(pos)}, {offsets.index(gap + 1)})"
        for gap, pos in holdouts
    )
    chunks = Chunks(axis, after=offsets[-1])
    lead_values = array(
        *(F.max("flux").over(chunks.window.rangeBetween(n, n)) for n in offsets)
    )
    observed = minute_means.where("flux IS NOT NULL").select(
        *axis.keys, axis.time, "flux"
    )
    return (
        chunks.gather(chunks.spread(observed).withColumn("later", lead_values))
        .selectExpr(
            "*",
            f"inline(array({trials_sql})) AS (gap_minutes, distance, into_gap, own, edge)",
        )
        .withColumn("actual", expr("later[own]"))
        .withColumn(
            "line", expr("flux + (later[edge] - flux) * into_gap / (gap_minutes + 1)")
        )
        .where("actual IS NOT NULL AND line IS NOT NULL")
        .withColumn("error", clipped_log("line") - clipped_log("actual"))
        .groupBy(*axis.keys, "gap_minutes", "distance")
        .agg(
            count("*").alias("n_trials"),
            avg("error").alias("mean_error"),
            expr("sqrt(avg(error * error)) AS rms_error"),
            expr("max(abs(error)) AS max_abs_error"),
        )
    )


def _distance(gap_length: int, position: int) -> int:
    """Return the distance in minutes from a 1-based ``position`` in a gap to the nearest edge."""
    return min(position, gap_length + 1 - position)
