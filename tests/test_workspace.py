"""Tests that intermediate tables are written to few files while task size stays bounded."""

from fluxloom.workspace import reduce_partitions


def test_reduce_partitions_scales_with_shuffle_partitions(spark, configure):
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1000 * n_cores, 1, 1000 * n_cores)
    assert reduce_partitions(df).rdd.getNumPartitions() == n_cores
    configure("spark.sql.shuffle.partitions", 320 * n_cores)
    assert reduce_partitions(df).rdd.getNumPartitions() == 10 * n_cores
