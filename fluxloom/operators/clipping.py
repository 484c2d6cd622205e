"""Iterative sigma clipping over short tumbling windows of a series."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, pandas_udf

from fluxloom.functions.times import Duration, floor_time
from fluxloom.operators.axis import Axis

_RESULT_SCHEMA = "n_values long, n_kept long, n_passes int, mean double"


def sigma_clip(
    df: DataFrame,
    axis: Axis,
    value_col: str,
    window_duration: Duration,
    n_sigmas: float = 3.0,
) -> DataFrame:
    """Iteratively remove outliers from each series and tumbling window until none remain.

    An outlier is more than ``n_sigmas`` sample standard deviations from the mean of the remaining
    values. Returns the keys, ``start_time``, ``n_values``, ``n_kept``, ``n_passes`` (iterations
    that removed at least one value) and the ``mean`` of the retained values.

    A window has at most one value per step, so its values are collected into one small array and
    all iterations share a single shuffle.
    """

    @pandas_udf(_RESULT_SCHEMA)
    def clip_windows(windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_outliers(np.sort(values), n_sigmas) for values in windows]
        )

    return (
        df.groupBy(
            *axis.keys, floor_time(axis.time, window_duration).alias("start_time")
        )
        .agg(clip_windows(collect_list(value_col)).alias("_result"))
        .select(*axis.keys, "start_time", "_result.*")
    )


def _clip_outliers(values: np.ndarray, n_sigmas: float) -> tuple[int, int, int, float]:
    inliers, n_passes = values, 0
    while inliers[0] < inliers[-1]:
        is_inlier = np.abs(inliers - inliers.mean()) <= n_sigmas * inliers.std(ddof=1)
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_passes = n_passes + 1
    return len(values), len(inliers), n_passes, inliers.mean()
