"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from fluxloom import schemas
from fluxloom.incremental.replay import BatchReplay
from fluxloom.incremental.tables import COMPRESSION
from fluxloom.session import temporarily
from fluxloom.sources import filesystem


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``root``.

    On restart, Spark replays the interrupted micro-batch with the same batch ID. ``process`` is
    idempotent, so no data is lost or double-counted.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def settings(self) -> dict[str, str]:
        """Return Spark config overrides applied during startup. The query keeps its own copy."""
        return {}

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``process``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.process)
        )
        with temporarily(self.spark, self.settings()):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def backfill(self, replay: BatchReplay) -> DataFrame:
        """Replay archived tables through the job in batches and return its output.

        Call this again to resume an interrupted backfill. Batch cutoffs are saved and each batch
        has its own directory, so no row is delivered twice, even if the archive has grown.
        """
        input_dirs = [
            f"{self.root}/inbox/{table_index}"
            for table_index in range(len(replay.tables))
        ]

        def read_streams() -> Iterator[DataFrame]:
            for df, input_dir in zip(replay.tables, input_dirs):
                reader = self.spark.readStream.schema(df.schema)
                yield reader.parquet(input_dir, recursiveFileLookup=True)

        cutoffs = self._settle_cuts(replay.cuts)
        for batch_number, batch in enumerate(replay.cut_at(cutoffs), 1):
            dfs_by_path = {
                f"{input_dir}/{batch_number}": df
                for input_dir, df in zip(input_dirs, batch)
            }
            incomplete_paths = [
                path
                for path in dfs_by_path
                if not filesystem.is_complete(self.spark, path)
            ]
            for path in incomplete_paths:
                dfs_by_path[path].write.parquet(
                    path, "overwrite", compression=COMPRESSION
                )
            # The stream must not run until any partially written later batch has been rewritten.
            if incomplete_paths or batch_number == len(cutoffs):
                self.catch_up(*read_streams())
        return self.read()

    def _settle_cuts(self, proposed_cutoffs: list[datetime]) -> list[datetime]:
        """Extend the saved batch cutoffs with any later proposed ones and return the full list."""
        cutoffs: list[datetime] = []
        while saved_cutoff := filesystem.read_json(
            self.spark, f"{self.root}/cuts/{len(cutoffs)}.json"
        ):
            cutoffs.append(datetime.fromisoformat(saved_cutoff))
        for cutoff in proposed_cutoffs:
            if not cutoffs or cutoff > cutoffs[-1]:
                filesystem.write_json(
                    self.spark, f"{self.root}/cuts/{len(cutoffs)}.json", str(cutoff)
                )
                cutoffs.append(cutoff)
        return cutoffs


def append_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Append a micro-batch to a table idempotently by overwriting its ``batch`` partition."""
    df.write.parquet(f"{table_path}/batch={batch_id}", "overwrite")


def read_batches(
    spark: SparkSession,
    table_path: str,
    schema: StructType,
    before_batch_id: float = float("inf"),
) -> DataFrame:
    """Read the batches written by ``append_batch``, optionally only IDs below ``before_batch_id``."""
    batch_paths = [
        f"{table_path}/{name}"
        for name in filesystem.list_names(spark, table_path)
        if name.startswith("batch=")
        and int(name.removeprefix("batch=")) < before_batch_id
    ]
    return (
        spark.read.schema(schema).parquet(*batch_paths)
        if batch_paths
        else schemas.empty(spark, schema)
    )
