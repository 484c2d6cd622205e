"""Cross-calibration of sensors from their per-minute means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median

from fluxloom.operators.joins import lookup_join
from fluxloom.operators.offsets import fit_offsets
from fluxloom.plans.sample_quality import sample_date
from fluxloom.plans.series import filter_above_noise_floor


def daily_offsets(minute_means: DataFrame) -> DataFrame:
    """Summarize each sensor's daily log flux offset from the mean of the other sensors.

    Both groupings are small by construction: a minute has one row per sensor, and a sensor has at
    most 1440 rows per day.
    """
    minute_window = Window.partitionBy("time")
    residuals = (
        filter_above_noise_floor(minute_means)
        .withColumn("n_others", count("*").over(minute_window) - 1)
        .withColumn(
            "of_others", F.sum("flux_log").over(minute_window) - col("flux_log")
        )
        .where("n_others > 0")
        .selectExpr("sensor_id", "time", "flux_log - of_others / n_others AS residual")
    )
    return residuals.groupBy("sensor_id", sample_date("time")).agg(
        count("*").alias("n_minutes"),
        median("residual").alias("median_offset"),
        F.max(F.abs("residual")).alias("max_abs_offset"),
    )


def fit_sensor_gains(minute_means: DataFrame) -> DataFrame:
    """Fit each sensor's multiplicative gain over the minutes it shares with other sensors.

    The gains multiply to 1 within each connected component of sensors linked by shared minutes.
    """
    offsets = fit_offsets(
        filter_above_noise_floor(minute_means), "sensor_id", "time", "flux_log"
    )
    return offsets.selectExpr(
        "sensor_id", "n_groups AS n_minutes", "pow(10, offset) AS gain"
    )


def apply_gains(samples: DataFrame, gains: DataFrame) -> DataFrame:
    """Divide each sample's flux by its sensor's gain. Sensors without a gain are unchanged."""
    with_gain = lookup_join(samples, gains.select("sensor_id", "gain"), ["sensor_id"])
    return with_gain.withColumn("flux", expr("flux / coalesce(gain, 1)")).select(
        *samples.columns
    )
