"""Slowly varying properties of the flux: background level between flares and autocorrelation."""

from pyspark.sql import DataFrame

from fluxloom.functions.times import Duration
from fluxloom.operators.axis import Axis
from fluxloom.operators.clipping import sigma_clip
from fluxloom.operators.correlation import autocorrelation
from fluxloom.operators.rolling import trailing_median
from fluxloom.plans.series import MERGED_AXIS, PER_SENSOR_AXIS, filter_above_noise_floor


def rolling_background(
    series: DataFrame, axis: Axis = MERGED_AXIS, window: Duration = "24h"
) -> DataFrame:
    """Estimate the background as the trailing median of the log flux, which is robust to flares."""
    return trailing_median(series, axis, "flux_log", window).withColumnsRenamed(
        {"n_rows": "n_minutes", "median": "background_log"}
    )


def daily_quiet_level(
    minute_means: DataFrame, axis: Axis = PER_SENSOR_AXIS
) -> DataFrame:
    """Compute the daily mean log flux after removing flares and spikes by 3-sigma clipping."""
    return sigma_clip(
        filter_above_noise_floor(minute_means), axis, "flux_log", "1d"
    ).selectExpr(
        *axis.keys,
        "date(start_time) AS sample_date",
        "n_values AS n_minutes",
        "n_kept",
        "n_passes AS n_rounds",
        "mean AS quiet_log",
    )


def flux_memory(series: DataFrame, max_lag: Duration = "180min") -> DataFrame:
    """Compute the autocorrelation of the log flux for every lag up to ``max_lag``."""
    correlations = autocorrelation(
        series, MERGED_AXIS, "flux_log", MERGED_AXIS.steps(max_lag)
    )
    return correlations.withColumnRenamed("lag", "lag_minutes")
