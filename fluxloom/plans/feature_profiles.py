"""Per-label feature distributions of a training table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, explode, stddev_samp, struct

from fluxloom.functions.sketches import approx_percentiles

BOX_PLOT_PERCENTILES = (5, 25, 50, 75, 95)


def stats_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the mean, sample standard deviation, min and max of each feature, per label."""

    def build_stats(feature: str) -> Column:
        return struct(
            avg(feature).alias("mean_value"),
            stddev_samp(feature).alias("std_value"),
            F.min(feature).alias("min_value"),
            F.max(feature).alias("max_value"),
        )

    return _aggregate_per_feature(df, features, build_stats).select(
        "label", "feature", "n_rows", "summary.*"
    )


def quantiles_by_label(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = BOX_PLOT_PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of each feature, per label."""
    summaries = _aggregate_per_feature(
        df, features, lambda name: approx_percentiles(name, percentiles)
    )
    return summaries.select(
        "*", explode("summary").alias("percentile", "estimate")
    ).select("label", "feature", "percentile", "n_rows", "estimate")


def _aggregate_per_feature(
    df: DataFrame, features: Sequence[str], agg_func: Callable[[str], Column]
) -> DataFrame:
    """Aggregate all features in wide format first, so that only the small result is unpivoted."""
    wide = df.groupBy("label").agg(
        count("*").alias("n_rows"), *(agg_func(name).alias(name) for name in features)
    )
    return wide.unpivot(["label", "n_rows"], list(features), "feature", "summary")
