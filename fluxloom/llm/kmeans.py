"""Spherical k-means for many groups of vectors in parallel, with the centroids stored in a table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from fluxloom.llm.tasks import iter_sorted_groups

# Number of training vectors per centroid, sampled from each group by hash.
SAMPLE_PER_CENTROID = 64

_N_ITERATIONS = 4
_PRODUCTS_PER_BLOCK = 1 << 20


def fit_centroids(vectors: DataFrame) -> DataFrame:
    """Fit unit-length ``centroids`` for each ``group``, serialized as a float64 matrix.

    Each input row has a ``node``, an ``embedding``, and its group's ``n_vectors`` and
    ``n_centroids``. A task holds one group's sample at a time, so the caller bounds its memory
    through ``n_centroids``.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches, "group"):
            unit_vectors = normalize_vectors(rows["embedding"])
            n_centroids = rows["n_centroids"][0].as_py()
            centroids = spherical_kmeans(unit_vectors, n_centroids, _N_ITERATIONS)
            yield pa.record_batch(
                {"group": rows["group"][:1], "centroids": [centroids.tobytes()]}
            )

    return (
        vectors.withColumn("draw", pmod(xxhash64("group", "node"), "n_vectors"))
        .where(col("draw") < col("n_centroids") * SAMPLE_PER_CENTROID)
        .select("group", "draw", "n_centroids", "embedding")
        .repartition("group")
        .sortWithinPartitions("group", "draw")
        .mapInArrow(
            fit_partition, vectors.select("group", lit(b"").alias("centroids")).schema
        )
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, n_centroids: int, n_iterations: int
) -> np.ndarray:
    """Fit unit centroids, initialized from the first vectors. Empty clusters keep their centroid."""
    centroids = unit_vectors[:n_centroids].copy()
    for _ in range(n_iterations):
        sums = np.zeros_like(centroids)
        for start, cosines in iter_cosine_blocks(unit_vectors, centroids):
            np.add.at(
                sums, cosines.argmax(axis=1), unit_vectors[start : start + len(cosines)]
            )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def iter_cosine_blocks(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bounded block's start offset and cosine similarities to all centroids."""
    block_rows = max(_PRODUCTS_PER_BLOCK // len(centroids), 1)
    for start in range(0, len(unit_vectors), block_rows):
        yield start, unit_vectors[start : start + block_rows] @ centroids.T


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by the largest magnitude first so the squares do not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
