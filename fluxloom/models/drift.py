"""Monthly feature drift relative to the models' training data.

Drift is measured by the two-sample Kolmogorov-Smirnov distance. Rows are aggregated into histograms
in one pass, so later stages scale with months and distinct rounded values, not with row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    signum,
    struct,
    trunc,
    try_divide,
)

from fluxloom.operators.joins import lookup_join
from fluxloom.workspace import materialize


def compute_monthly_drift(
    df: DataFrame, features: Sequence[str], decimals: int = 3
) -> DataFrame:
    """Compute each feature's monthly KS distance from the ``train`` split.

    Returns ``month_start``, ``feature``, ``n_rows`` and ``distance``: the maximum difference between
    the empirical CDFs of the rounded values in that month and in all training rows. The distance is
    null if there are no training rows. A month's own training rows count in both samples, and null
    values are excluded from both.
    """
    month = trunc(col("time").cast("date"), "month").alias("month_start")
    histograms = materialize(
        df.select(month, "split", *features)
        .unpivot(["month_start", "split"], list(features), "feature", "value")
        .where("value IS NOT NULL")
        .groupBy(
            "month_start", "feature", _quantize(col("value"), decimals).alias("unit")
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(col("split") == "train").alias("n_train"),
        )
    )
    train_cdf = (
        histograms.groupBy("feature", "unit")
        .agg(F.sum("n_train").alias("n_train"))
        .select(
            "feature",
            "unit",
            _cumulative_fractions("n_train", "feature").alias("train"),
        )
    )
    # Between a month's consecutive values its CDF is constant and the training CDF is non-decreasing,
    # so the maximum difference occurs either at one of those values or just below one.
    cdf_diffs = (
        F.abs(col("month")[side] - col("train")[side]) for side in ("below", "up_to")
    )
    return (
        lookup_join(histograms, train_cdf, ["feature", "unit"])
        .withColumn("month", _cumulative_fractions("n_rows", "month_start", "feature"))
        .groupBy("month_start", "feature")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(greatest(*cdf_diffs)).alias("distance"),
        )
    )


def _quantize(value: Column, decimals: int) -> Column:
    """Scale by ``10**decimals`` and round half away from zero.

    Spark's ``round`` uses the same rounding mode, but converts through a decimal string.
    """
    return signum(value).cast("long") * floor(F.abs(value) * 10**decimals + 0.5)


def _cumulative_fractions(count_col: str, *group_cols: str) -> Column:
    """Return the group's exclusive (``below``) and inclusive (``up_to``) CDF at each ``unit``."""
    group_window = Window.partitionBy(*group_cols)
    running_total = F.sum(count_col).over(group_window.orderBy("unit"))
    total = F.sum(count_col).over(group_window)
    return struct(
        try_divide(running_total - col(count_col), total).alias("below"),
        try_divide(running_total, total).alias("up_to"),
    )
