"""Utilities for materializing intermediate results in shared storage.

All data is written under ``spark.checkpoint.dir``, so it survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fluxloom.sources import filesystem

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARTITIONS_PER_FILE = 32
# Paths of the tables written so far in the innermost ``scratch_tables`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch")


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fluxloom-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Use for wide data that is read repeatedly or only in part."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    _scratch_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reduce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce a narrow, cheap-to-compute DataFrame to avoid writing many small files.

    Shuffle partitions are sized for a job's largest table, so keys, counts and edges would
    otherwise produce one tiny file per partition. Small jobs get one task per core. In large jobs
    each task handles a fixed number of partitions, so task size does not grow with the data.
    """
    spark = df.sparkSession
    target_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_FILE
    )
    return df.coalesce(max(spark.sparkContext.defaultParallelism, target_partitions))


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` and materialize it as a small number of Parquet files."""
    return materialize_as_table(reduce_partitions(df))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize_as_table`` wrote inside the ``with`` block.

    Results needed afterwards must be written elsewhere before the block exits.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for table_dir in created_paths:
            fs, path = filesystem.resolve(spark, table_dir)
            fs.delete(path, True)


def materialize_and_aggregate(df: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and evaluate ``agg_expr`` in the same pass, returning both results.

    ``agg_expr`` is a count or sum (0 for empty input), or an array of counts or sums.
    """
    observation = Observation()
    materialized_df = materialize(df.observe(observation, agg_expr.alias("total")))
    return materialized_df, observation.get.get("total") or 0
