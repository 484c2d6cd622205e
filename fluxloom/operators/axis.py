"""Partition long series into time chunks, so that no window partition holds a whole series.

A series has at most one row per step, so a chunk's size is bounded by its duration, regardless of
the raw sample count or key skew.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, expr, lag, lead, lit, pmod, when, xxhash64

from fluxloom.functions.times import Duration, bin_index, to_micros

# A chunk is at least this many times as long as its margins, which caps replicated rows at 25%.
_MIN_CHUNK_TO_MARGIN_RATIO = 4
# More buckets give smaller window partitions, but more copies of the rows shared by all series.
_N_BUCKETS = 8


@dataclass(frozen=True)
class Axis:
    """Describes how the rows of a DataFrame form time series on a regular grid.

    Attributes:
        keys: The columns that identify a series; empty for a single series.
        time: The column holding the start time of each row's step.
        step: The grid interval. Steps that evenly divide a day are aligned to midnight.
        chunk: The time span of one window partition. It never affects which rows are returned.
    """

    keys: tuple[str, ...] = ()
    time: str = "time"
    step: Duration = "1min"
    chunk: Duration = "4d"

    def steps(self, duration: Duration) -> int:
        """Return the number of steps in ``duration``, which must be a multiple of the step."""
        count, remainder = divmod(to_micros(duration), to_micros(self.step))
        if remainder:
            raise ValueError(f"{duration} is not a multiple of the step {self.step}")
        return count

    def window_sql(self, group_col: str) -> str:
        """Build a SQL window spec partitioned by series and ``group_col``, ordered by ``_step``."""
        columns = ", ".join(f"`{name}`" for name in (*self.keys, group_col))
        return f"PARTITION BY {columns} ORDER BY _step"


@dataclass(frozen=True)
class Chunks:
    """Overlapping chunks, for windows that look ``before`` steps back and ``after`` steps ahead."""

    axis: Axis
    before: int = 0
    after: int = 0

    @property
    def width(self) -> int:
        """The number of steps in a chunk, excluding margins."""
        margins = self.before + self.after
        return max(
            self.axis.steps(self.axis.chunk), _MIN_CHUNK_TO_MARGIN_RATIO * margins
        )

    @property
    def max_rows(self) -> int:
        """The maximum number of rows in one chunk of a series, including margins."""
        return self.before + self.width + self.after

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by series and chunk, ordered by step index."""
        return Window.partitionBy(*self.axis.keys, "_chunk").orderBy("_step")

    def spread(self, df: DataFrame) -> DataFrame:
        """Add ``_step`` and ``_chunk``, replicating each row into every chunk that overlaps it."""
        first_chunk = f"(_step - {self.after}) div {self.width}"
        last_chunk = f"(_step + {self.before}) div {self.width}"
        binned = df.withColumn("_step", bin_index(self.axis.time, self.axis.step))
        return binned.withColumn(
            "_chunk", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Undo ``spread`` by dropping the rows replicated into margins."""
        return df.where(f"_chunk = _step div {self.width}").drop("_step", "_chunk")


def union_by_bucket(
    df: DataFrame, shared_df: DataFrame, axis: Axis
) -> tuple[DataFrame, Axis]:
    """Union all series with the ``shared_df`` rows that every series needs.

    Series are hashed into a few buckets, each with its own copy of the shared rows. This avoids
    both replicating them per series and putting all series in one window partition. The returned
    axis is keyed by bucket; a single series is not bucketed.
    """
    if axis.keys:
        df = df.withColumn("_lane", pmod(xxhash64(*axis.keys), lit(_N_BUCKETS)))
        shared_df = shared_df.withColumn(
            "_lane", expr(f"explode(sequence(0L, {_N_BUCKETS - 1}L))")
        )
        axis = replace(axis, keys=("_lane",))
    return df.unionByName(shared_df, allowMissingColumns=True), axis


def with_neighbour(
    df: DataFrame, axis: Axis, output_col: str, value: Column, offset: int
) -> DataFrame:
    """Add the lead of ``value`` by ``offset`` rows within each series (the lag if negative).

    The neighbour may be arbitrarily far away in time, so a fixed margin is not enough. The first
    pass looks within each chunk. The second pass moves the few rows at chunk boundaries into one
    window partition per series, while all other rows stay partitioned by chunk.
    """
    chunk_window = Window.partitionBy(*axis.keys, "_chunk").orderBy(axis.time)
    chunked = df.withColumn("_chunk", bin_index(axis.time, axis.chunk)).withColumns(
        {
            output_col: lead(value, offset).over(chunk_window),
            "_found": lead(axis.time, offset).over(chunk_window).isNotNull(),
            "_served": lag(axis.time, offset).over(chunk_window).isNotNull(),
        }
    )
    partition_key = expr("CASE WHEN _found AND _served THEN _chunk END")
    cross_chunk_window = Window.partitionBy(*axis.keys, partition_key).orderBy(
        axis.time
    )
    cross_chunk_value = lead(value, offset).over(cross_chunk_window)
    neighbour = when(col("_found"), col(output_col)).otherwise(cross_chunk_value)
    return chunked.withColumn(output_col, neighbour).drop("_chunk", "_found", "_served")
