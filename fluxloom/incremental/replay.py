"""Replay an archive in arrival order to backfill a stored table or a stream."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from fluxloom.functions.times import timestamp


class BatchReplay:
    """Split tables into batches by their arrival time columns, using the same cutoffs for all.

    Rows with the same arrival time go in the same batch, so files are never split.

    Attributes:
        cuts: The inclusive cutoff timestamp of each batch.
    """

    def __init__(self, *feeds: tuple[DataFrame, str], n_batches: int = 3):
        self.tables = [df for df, _ in feeds]
        self._feeds = feeds
        arrival_times = reduce(
            DataFrame.union, (df.select(time_col) for df, time_col in feeds)
        ).toDF("time")
        fractions = [i / n_batches for i in range(1, n_batches + 1)]
        cutoffs, max_time = (
            arrival_times.distinct()
            .agg(percentile_approx("time", fractions), F.max("time"))
            .first()
        )
        self.cuts: list[datetime] = (
            sorted({*cutoffs[:-1], max_time}) if max_time else []
        )

    def __iter__(self) -> Iterator[list[DataFrame]]:
        """Iterate over the batches, each a list with one DataFrame per table."""
        return self.cut_at(self.cuts)

    def cut_at(self, cutoffs: list[datetime]) -> Iterator[list[DataFrame]]:
        """Yield batches that end at the given cutoff timestamps."""
        for previous_cutoff, cutoff in zip([None, *cutoffs], cutoffs):
            yield [
                _filter_by_arrival_time(df, time_col, previous_cutoff, cutoff)
                for df, time_col in self._feeds
            ]


def _filter_by_arrival_time(
    df: DataFrame, time_col: str, after: datetime | None, until: datetime
) -> DataFrame:
    filtered_df = df.where(col(time_col) <= timestamp(until))
    return (
        filtered_df
        if after is None
        else filtered_df.where(col(time_col) > timestamp(after))
    )
