"""Label checks for a training table: class balance, labelling errors and a persistence baseline."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, trunc, when

from fluxloom.functions.classes import LABELS
from fluxloom.functions.times import Duration, ceil_time, interval, seconds_between
from fluxloom.operators.asof import asof_join
from fluxloom.operators.axis import with_neighbour
from fluxloom.operators.joins import lookup_join
from fluxloom.plans.series import MERGED_AXIS
from fluxloom.plans.training import HOUR_AHEAD, event_severities, strict_labels
from fluxloom.workspace import materialize


def audit_event_alignment(training_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each catalogued flare to a training row and report whether it labels that row.

    ``status`` is ``placed``, ``overridden`` if a later event matches the same row, or
    ``after_end`` if no row follows. The catalogue is read twice, so materialize it first.
    """
    events = catalogue.withColumn("time", ceil_time("datetime", MERGED_AXIS.step))
    event_minutes = materialize(
        events.groupBy("time").agg(F.max("datetime").alias("_latest"))
    )
    row_times = training_df.select(col("time").alias("row_time"))
    matches = asof_join(event_minutes, row_times, MERGED_AXIS, "row_time", "forward")
    matches = with_neighbour(matches, MERGED_AXIS, "_next_minute", col("time"), 1)
    status = (
        when(col("row_time").isNull(), "after_end")
        .when(expr("datetime < _latest OR _next_minute <= row_time"), "overridden")
        .otherwise("placed")
    )
    return lookup_join(events, matches, ["time"]).select(
        "datetime",
        "class",
        "row_time",
        seconds_between("datetime", "row_time").alias("delay_seconds"),
        status.alias("status"),
    )


def compare_with_strict(training_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the confusion matrix: row counts for every pair of ``label`` and ``strict_label``."""
    label_pairs = strict_labels(
        training_df.select("time", "label"),
        event_severities(catalogue),
        name="strict_label",
    )
    cell_exprs = [
        f"{label}L, {strict_label}L, count_if(label = {label} AND strict_label = {strict_label})"
        for label, strict_label in product(LABELS, LABELS)
    ]
    return label_pairs.selectExpr(
        f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (label, strict_label, n_rows)"
    )


def monthly_label_distribution(training_df: DataFrame) -> DataFrame:
    """Return the count and share of rows per label for every non-empty month."""
    month = trunc(col("time").cast("date"), "month").alias("month_start")
    counts_sql = ", ".join(f"{label}L, count_if(label = {label})" for label in LABELS)
    return (
        training_df.groupBy(month)
        .agg(expr(f"map({counts_sql}) AS counts"), count("*").alias("n_all"))
        .select("month_start", "n_all", explode("counts").alias("label", "n_rows"))
        .selectExpr("month_start", "label", "n_rows", "n_rows / n_all AS share")
    )


def persistence_skill(
    training_df: DataFrame, horizon: Duration = HOUR_AHEAD.horizon
) -> DataFrame:
    """Score the persistence forecast (the label from one horizon ago) per severity threshold."""
    lagged_labels = training_df.select(
        (col("time") + interval(horizon)).alias("time"),
        col("label").alias("past_label"),
    )
    count_exprs = [
        f"""{level},
            count_if(label >= {level} AND past_label >= {level}),
            count_if(label >= {level} AND past_label < {level}),
            count_if(label < {level} AND past_label >= {level}),
            count_if(label < {level} AND past_label < {level})"""
        for level in LABELS[1:]
    ]
    output_cols = "threshold, hits, misses, false_alarms, quiet"
    skill_expr = "try_divide(hits, hits + misses) - try_divide(false_alarms, false_alarms + quiet)"
    return (
        training_df.select("time", "label")
        .join(lagged_labels, "time")
        .selectExpr(
            f"stack({len(count_exprs)}, {', '.join(count_exprs)}) AS ({output_cols})"
        )
        .withColumn("true_skill", expr(skill_expr))
    )
