"""Flare population statistics. Each function takes the result of ``records.get_latest_flares``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    row_number,
    struct,
    trunc,
    when,
)

from fluxloom.functions.classes import (
    FLUX_EXPONENT,
    MAJOR_SEVERITY,
    class_flux,
    class_letter,
    class_magnitude,
    severity,
)
from fluxloom.functions.times import seconds_between
from fluxloom.operators.ordering import with_preceding_max
from fluxloom.plans.records import peak_year
from fluxloom.workspace import materialize


def monthly_counts(flares: DataFrame) -> DataFrame:
    """Count flares per class letter for every month from the first flare to the last."""
    flare_class = col("fl_goescls")
    month = trunc(col("event_peaktime").cast("date"), "month").alias("month_start")
    letter_counts = [
        count_if(class_letter(flare_class) == letter).alias(f"n_{letter.lower()}")
        for letter in FLUX_EXPONENT
    ]
    other_count = count_if(severity(flare_class) == 0).alias("n_other")
    counts = materialize(flares.groupBy(month).agg(*letter_counts, other_count))
    months = counts.selectExpr(
        "explode(sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS month_start"
    )
    return months.join(counts, "month_start", "left").fillna(0)


def region_summary(flares: DataFrame) -> DataFrame:
    """Aggregate flare activity per active region. Only well-formed classes have a flux value."""
    flare_class = col("fl_goescls")
    is_major = col("flux").isNotNull() & (severity(flare_class) >= MAJOR_SEVERITY)
    return (
        flares.where("ar_noaanum > 0")
        .withColumn("flux", class_flux(flare_class))
        .groupBy("ar_noaanum")
        .agg(
            count("*").alias("n_flares"),
            F.min("event_peaktime").alias("first_peak"),
            F.max("event_peaktime").alias("last_peak"),
            count_if(is_major).alias("n_major"),
            F.sum("flux").alias("total_flux"),
            F.max("flux").alias("max_flux"),
        )
    )


def strongest_per_year(flares: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` flares of each year by magnitude, breaking ties by earliest peak.

    Spark also applies the row number limit before the shuffle, so no single task has to process
    all of a year's flares.
    """
    rank_window = Window.partitionBy("event_year").orderBy(
        desc("magnitude"), "event_peaktime", "record_id"
    )
    return (
        flares.withColumn("magnitude", class_magnitude(col("fl_goescls")))
        .where("magnitude IS NOT NULL")
        .withColumn("event_year", peak_year())
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("event_year", "place", "record_id", "event_peaktime", "fl_goescls")
    )


def size_power_law(flares: DataFrame, min_class: str = "C1.0") -> DataFrame:
    """Fit the maximum-likelihood power-law index per year for flares of at least ``min_class``."""
    flare_class = col("fl_goescls")
    min_class_col = lit(min_class)
    log_flux_ratio = log(class_flux(flare_class) / class_flux(min_class_col))
    return (
        flares.where(class_magnitude(flare_class) >= class_magnitude(min_class_col))
        .groupBy(peak_year())
        .agg(count("*").alias("n_flares"), F.sum(log_flux_ratio).alias("log_sizes"))
        .selectExpr(
            "event_year",
            "n_flares",
            "1 + try_divide(n_flares, log_sizes) AS alpha",
            "try_divide(sqrt(n_flares), log_sizes) AS alpha_error",
        )
    )


def waiting_times(flares: DataFrame) -> DataFrame:
    """Compute seconds since the previous flare: overall, in the same region, and of class M or X."""
    peak = col("event_peaktime")
    region = col("region")
    flagged_flares = flares.select(
        "record_id",
        peak,
        when(col("ar_noaanum") > 0, col("ar_noaanum")).alias("region"),
        (severity(col("fl_goescls")) >= MAJOR_SEVERITY).alias("is_major"),
    )
    by_time = with_preceding_max(
        flagged_flares,
        ["event_peaktime", "record_id"],
        {"last_any": peak, "last_major": when(col("is_major"), peak)},
    )
    by_region = with_preceding_max(
        by_time,
        ["region", "event_peaktime", "record_id"],
        {"before": struct(region, peak)},
    )
    previous_region_peak = when(
        col("before.region") == region, col("before.event_peaktime")
    )
    wait_cols = [
        seconds_between(f"last_{kind}", "event_peaktime").alias(f"wait_{kind}")
        for kind in ("any", "region", "major")
    ]
    return by_region.withColumn("last_region", previous_region_peak).select(
        "record_id", peak, *wait_cols
    )
