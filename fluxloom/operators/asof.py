"""As-of joins, implemented with a union and a running window rather than a range join."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    explode,
    expr,
    last,
    lit,
    sequence,
    struct,
    when,
)

from fluxloom.functions.times import (
    Duration,
    as_timedelta,
    bin_index,
    bin_start,
    ceil_time,
    floor_time,
    interval,
    next_bin_index,
)
from fluxloom.operators.axis import Axis, union_by_bucket, with_neighbour
from fluxloom.operators.dedup import keep_first

_CHUNKS_PER_GROUP = 256


def asof_join(
    timeline: DataFrame,
    events: DataFrame,
    axis: Axis,
    event_time_col: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Join each row to the latest event at or before it, at any distance. Unmatched rows get nulls.

    ``forward`` matches the earliest event at or after the row. All series share the same events,
    which are not replicated per series. Timestamp ties are broken by the other columns in order:
    ``backward`` takes the maximum and ``forward`` the minimum.

    Only the nearest event per step can match, so events are pre-aggregated to one row per step
    before the shuffle. Each chunk is then seeded with the nearest event from the chunks that precede
    it in scan order. The ``timeline`` timestamps are read twice, so it should be cheap to compute
    or materialized.
    """
    nearest_agg, snap_to_grid, sort_order, offset = {
        "backward": (F.max, ceil_time, asc_nulls_first, 1),
        "forward": (F.min, floor_time, desc_nulls_first, -1),
    }[direction]
    chunk = bin_index(axis.time, axis.chunk)
    event = struct(
        event_time_col, *(name for name in events.columns if name != event_time_col)
    )

    chunked = timeline.withColumns({"_chunk": chunk, "_is_row": lit(True)})
    candidates = (
        events.where(col(event_time_col).isNotNull())
        .groupBy(snap_to_grid(event_time_col, axis.step).alias(axis.time))
        .agg(nearest_agg(event).alias("_event"))
        .withColumn("_chunk", chunk)
    )
    chunk_events = candidates.groupBy("_chunk").agg(
        nearest_agg("_event").alias("_event")
    )
    final_chunk = chunked.agg(nearest_agg("_chunk").alias("_chunk"))
    seeds = _propagate_across_chunks(
        chunk_events.unionByName(final_chunk, allowMissingColumns=True), axis, offset
    )
    shared_events = candidates.unionByName(seeds, allowMissingColumns=True)
    unioned, bucket_axis = union_by_bucket(chunked, shared_events, axis)

    # Nulls sort first, so a seed (null time) starts its chunk and an event precedes its row.
    running_window = (
        Window.partitionBy(*bucket_axis.keys, "_chunk")
        .orderBy(sort_order(axis.time), asc_nulls_first("_is_row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        unioned.withColumn(
            "_event", last("_event", ignorenulls=True).over(running_window)
        )
        .where("_is_row")
        .select(*timeline.columns, "_event.*")
    )


def _propagate_across_chunks(
    chunk_events: DataFrame, axis: Axis, offset: int
) -> DataFrame:
    """Propagate each chunk's event in the ``offset`` direction, through the next input chunk."""
    chunk_axis = Axis(
        step=axis.chunk, chunk=_CHUNKS_PER_GROUP * as_timedelta(axis.chunk)
    )
    chunk_start = bin_start("_chunk", axis.chunk).alias(chunk_axis.time)
    chunk_series = chunk_events.select(
        chunk_start, col("_chunk").alias("_own"), "_event"
    )
    return (
        with_neighbour(chunk_series, chunk_axis, "_until", col("_own"), offset)
        .where("_until != _own")
        .selectExpr(f"explode(sequence(_own + {offset}, _until)) AS _chunk", "_event")
    )


def limit_forward_fill(
    joined: DataFrame,
    axis: Axis,
    event_time_col: str,
    event_cols: list[str],
    limit: int = 1,
) -> DataFrame:
    """After a backward ``asof_join``, keep each event on only the first ``limit`` rows after it.

    The limit counts rows of the same series, not time, and excludes a row exactly at the event
    time. On all later rows ``event_time_col`` and ``event_cols`` are set to null.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    lagged = with_neighbour(joined, axis, "_earlier", col(axis.time), -limit)
    within_limit = expr(f"_earlier IS NULL OR _earlier <= `{event_time_col}`")
    masked_cols = {
        name: when(within_limit, col(name)) for name in (event_time_col, *event_cols)
    }
    return lagged.withColumns(masked_cols).drop("_earlier")


def nearest_per_step(
    events: DataFrame,
    axis: Axis,
    event_time_col: str,
    tolerance: Duration,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Return the nearest event for each grid timestamp that has one within ``tolerance``.

    Ties go to the earlier event, then to the lowest values in the ``tiebreakers`` columns. The
    result has one row per timestamp, so joining to it does not fan out.
    """
    time = col(event_time_col)
    max_distance = interval(tolerance)
    first_step = next_bin_index("_earliest", axis.step)
    last_step = bin_index("_latest", axis.step)
    candidates = (
        events.withColumns(
            {"_earliest": time - max_distance, "_latest": time + max_distance}
        )
        .where(first_step <= last_step)
        .withColumn("_step", explode(sequence(first_step, last_step)))
        .select(bin_start("_step", axis.step).alias(axis.time), *events.columns)
        .withColumn("_distance", F.abs(time - col(axis.time)))
    )
    return keep_first(
        candidates, [axis.time], ["_distance", event_time_col, *tiebreakers]
    ).drop("_distance")
