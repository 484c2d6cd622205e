"""Data quality reports on the raw samples: duplicates, conflicts, coverage and distribution.

Distinct counts use multi-stage aggregation, starting at the sample level. Each stage aggregates
before its shuffle, so a heavily duplicated sample or a hot timestamp does not overload one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    shiftright,
    struct,
    trunc,
    when,
)

from fluxloom.functions.flux import FLUX_FLOOR, finite_or_null, is_finite
from fluxloom.functions.sketches import approx_percentiles, distinct_sketch
from fluxloom.functions.times import bin_index
from fluxloom.operators.joins import lookup_join
from fluxloom.plans.series import is_late, drop_null_times

MINUTES_PER_DAY = 1440
FLUX_PERCENTILES = (1, 10, 50, 90, 99)
_SENSOR_DAY_KEYS = ("sensor_id", "sample_date")


def sample_date(time_col: str = "sample_time") -> Column:
    """Return the date of a time column, aliased as ``sample_date``."""
    return col(time_col).cast("date").alias("sample_date")


def deduplicate_with_counts(samples: DataFrame) -> DataFrame:
    """Keep the first sample per sensor and timestamp, with counts of copies and source files."""
    per_file = (
        drop_null_times(samples)
        .groupBy("sensor_id", "sample_time", "src")
        .agg(
            F.min("ord").alias("ord"),
            min_by(finite_or_null("flux"), "ord").alias("flux"),
            count_distinct("ord").alias("n_copies"),
        )
    )
    return (
        per_file.groupBy("sensor_id", "sample_time")
        .agg(
            F.min(struct("src", "ord", "flux")).alias("kept"),
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_files"),
        )
        .select("sensor_id", "sample_time", "kept.*", "n_copies", "n_files")
    )


def duplicate_conflicts(samples: DataFrame) -> DataFrame:
    """Count the duplicates dropped from the merged series, per pair of kept and dropped file.

    ``n_different`` counts dropped samples whose flux differs from the kept one, and ``n_hidden``
    those with a valid flux where the kept flux is missing. Only duplicated timestamps are processed
    after the first pass.
    """
    sample = struct("src", "ord", finite_or_null("flux").alias("flux"))
    timestamped_samples = drop_null_times(samples).select(
        "sample_time", sample.alias("sample")
    )
    duplicate_times = (
        timestamped_samples.groupBy("sample_time")
        .agg(F.min("sample").alias("kept"), count("*").alias("n_rows"))
        .where("n_rows > 1")
        .drop("n_rows")
    )
    return (
        lookup_join(timestamped_samples, duplicate_times, ["sample_time"], "inner")
        .where("sample.src != kept.src OR sample.ord != kept.ord")
        .selectExpr(
            "kept.src AS kept_src",
            "sample.src AS dropped_src",
            "sample.ord",
            "sample.flux != kept.flux AS different",
            "sample.flux IS NOT NULL AND kept.flux IS NULL AS hidden",
        )
        .distinct()
        .groupBy("kept_src", "dropped_src")
        .agg(
            count("*").alias("n_dropped"),
            count_if("different").alias("n_different"),
            count_if("hidden").alias("n_hidden"),
        )
    )


def daily_quality(samples: DataFrame) -> DataFrame:
    """Report coverage, duplicates, missing and low values and late arrivals per sensor and day.

    ``n_rows`` counts all rows; the other counts include each file position once. Positions and
    minutes are aggregated into bitmaps, so a task's only per-sample state is the sensor and time.
    """
    dated_samples = drop_null_times(samples).withColumn("sample_date", sample_date())
    distinct_times = dated_samples.select("sensor_id", "sample_time").distinct()
    time_counts = distinct_times.select(
        "sensor_id", sample_date(), lit(1).alias("n_times")
    )
    minute = bin_index("sample_time", "1min")
    minute_counts = dated_samples.groupBy(
        *_SENSOR_DAY_KEYS, _bitmap_bucket(minute)
    ).agg(_bitmap_count_distinct(minute, is_finite("flux")).alias("n_minutes"))
    count_cols = [
        "n_rows",
        "n_samples",
        "n_times",
        "n_missing",
        "n_low",
        "n_late",
        "n_minutes",
    ]
    return (
        _count_positions(dated_samples)
        .unionByName(time_counts, allowMissingColumns=True)
        .unionByName(minute_counts, allowMissingColumns=True)
        .groupBy(*_SENSOR_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("coverage", col("n_minutes") / MINUTES_PER_DAY)
    )


def _count_positions(samples: DataFrame) -> DataFrame:
    """Count rows, distinct samples and flagged samples per sensor, day, file and bitmap bucket."""
    flux = finite_or_null("flux")
    flags = {
        "n_missing": flux.isNull(),
        "n_low": flux <= FLUX_FLOOR,
        "n_late": is_late(),
    }
    # Rows with a null file or position can only be distinguished by their values.
    fallback_key = when(
        expr("src IS NULL OR ord IS NULL"), struct("sample_time", *flags)
    )
    position = coalesce("ord", lit(0))
    return (
        samples.withColumns(flags)
        .groupBy(
            *_SENSOR_DAY_KEYS,
            "src",
            _bitmap_bucket(col("ord")),
            fallback_key.alias("_unplaced"),
        )
        .agg(
            count("*").alias("n_rows"),
            _bitmap_count_distinct(position, lit(True)).alias("n_samples"),
            *(
                _bitmap_count_distinct(position, col(name)).alias(name)
                for name in flags
            ),
        )
    )


def _bitmap_bucket(value: Column) -> Column:
    """Return the index of the 64-bit bitmap bucket that contains an integer value."""
    return shiftright(value, 6).alias("_word")


def _bitmap_count_distinct(value: Column, condition: Column) -> Column:
    """Count the distinct values that meet the condition. Requires grouping by ``_bitmap_bucket``."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return bit_count(bit_or(when(condition, bit_mask).otherwise(0)))


def flux_quantiles(
    samples: DataFrame, percentiles: Sequence[int] = FLUX_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each sensor's finite raw flux, including duplicate rows."""
    return (
        samples.where(is_finite("flux"))
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_samples"),
            approx_percentiles("flux", percentiles).alias("at"),
        )
        .select("sensor_id", "n_samples", explode("at").alias("percentile", "flux"))
        .select("sensor_id", "percentile", "n_samples", "flux")
    )


def observed_minute_counts(samples: DataFrame) -> DataFrame:
    """Estimate distinct minutes with finite flux per sensor and month, with ``all`` totals for each.

    One HLL sketch is built per sensor and month; the totals merge those sketches.
    """
    sketches = (
        drop_null_times(samples)
        .where(is_finite("flux"))
        .groupBy("sensor_id", trunc(sample_date(), "month").alias("month"))
        .agg(distinct_sketch(bin_index("sample_time", "1min")).alias("minutes"))
    )
    estimates = sketches.cube("sensor_id", "month").agg(
        hll_sketch_estimate(hll_union_agg("minutes")).alias("n_minutes")
    )
    # cube() produces no grand total row for empty input.
    zero_total = samples.sparkSession.range(1).selectExpr("NULL", "NULL", "0L")
    return (
        estimates.union(zero_total)
        .groupBy(
            expr("coalesce(string(sensor_id), 'all') AS sensor"),
            expr("coalesce(substring(string(month), 1, 7), 'all') AS year_month"),
        )
        .agg(F.max("n_minutes").alias("n_minutes"))
    )
