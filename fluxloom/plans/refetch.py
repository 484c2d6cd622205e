"""Report unreadable sensor files, their failure causes and the resulting gaps in the series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline_outer,
    length,
    struct,
    substring,
    when,
)

from fluxloom.functions.times import bin_index, floor_time
from fluxloom.operators.intervals import aggregate_intervals
from fluxloom.plans.series import MERGED_AXIS
from fluxloom.sources.netcdf import CLASSIC_MAGIC, OTHER_MAGICS
from fluxloom.sources.sensor_files import decode_payloads
from fluxloom.workspace import materialize

# Blocks cover up to 32 years, so even an implausibly long listed time range needs only a few hundred.
_BLOCK_LEVELS = 7


def files_to_refetch(files: DataFrame) -> DataFrame:
    """List unreadable files with ``src``, ``sensor_id``, ``n_bytes``, ``cause`` and ``detail``.

    ``n_listed`` counts the clock minutes in the time range that the archive lists for the file, and
    ``n_uncovered`` those for which no readable file of any sensor has a flux value. Both are null
    if the range has a null bound or ends before it starts.

    Every file is decoded once, and only the distinct minutes are kept from readable files.
    """
    annotated_files = files.withColumns(
        {
            "n_bytes": length("payload").cast("bigint"),
            "cause": _diagnose_failure(col("payload")),
        }
    )
    report_cols = ["src", "sensor_id", "n_bytes", "cause", "detail"]
    failure_info = when(col("status") == "unreadable", struct(*report_cols, "span"))
    time_range = when(expr("start_time <= end_time"), struct("start_time", "end_time"))
    decode_results = materialize(
        decode_payloads(annotated_files.withColumn("span", time_range))
        .select(failure_info.alias("file"), inline_outer("samples"))
        .where("file IS NOT NULL OR flux IS NOT NULL")
        .select(
            "file", floor_time("sample_time", MERGED_AXIS.step).alias(MERGED_AXIS.time)
        )
        .distinct()
    )
    covered_minutes = decode_results.where("file IS NULL").selectExpr(
        MERGED_AXIS.time, "1 AS present"
    )
    unreadable_files = (
        decode_results.where("file IS NOT NULL")
        .select("file.*", "file.span.*")
        .withColumn("start_time", floor_time("start_time", MERGED_AXIS.step))
    )
    coverage = aggregate_intervals(
        unreadable_files,
        covered_minutes,
        MERGED_AXIS,
        "present",
        "start_time",
        "end_time",
        _BLOCK_LEVELS,
    )
    n_listed = (
        bin_index("end_time", MERGED_AXIS.step)
        - bin_index("start_time", MERGED_AXIS.step)
        + 1
    )
    return coverage.select(
        *report_cols,
        n_listed.alias("n_listed"),
        (n_listed - col("n_rows")).alias("n_uncovered")
    )


def _diagnose_failure(payload: Column) -> Column:
    """Infer the failure cause from a file's magic bytes, assuming the file is unreadable."""
    magic = substring(payload, 1, len(CLASSIC_MAGIC))
    return (
        when(length(payload) == 0, "no_bytes")
        .when(magic == CLASSIC_MAGIC, "cut_short")
        .when(magic.isin(*OTHER_MAGICS), "unsupported_format")
        .otherwise("not_netcdf")
    )
