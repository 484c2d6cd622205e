"""Track label changes as the event service adds and revises records.

All stages operate on *deltas*: at a ``moment``, a severity that applies to the minute ``step`` goes
from ``old`` to ``new``, where 0 means no flare. No point-in-time snapshot is ever rebuilt, and the
running aggregates handle skew by splitting an event or minute with many records across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    sequence,
    struct,
    when,
)

from fluxloom.functions.classes import LABELS, severity
from fluxloom.functions.times import Duration, bin_start, interval, next_bin_index
from fluxloom.operators.ordering import with_preceding_max, with_preceding_sum
from fluxloom.plans.records import REVISION_ORDER, is_flare
from fluxloom.plans.series import MERGED_AXIS
from fluxloom.plans.training import HOUR_AHEAD

_SEVERITIES = LABELS[1:]


def with_label_history(
    timeline: DataFrame, records: DataFrame, horizon: Duration = HOUR_AHEAD.horizon
) -> DataFrame:
    """Add each minute's first and final strict label and the time it last changed.

    At any point in time, the label is the maximum severity of the flares that peak in
    ``(time, time + horizon]`` according to the latest record of each event archived by then, so a
    revision can also lower it. Records archived at the same time are applied atomically.

    ``first_label`` is the label as of the end of the horizon. ``n_changes`` counts the later
    changes, and ``settled_at`` is the time of the last one, or null.
    """
    minute_deltas = _compute_max_severity_deltas(_compute_event_deltas(records))
    affected_step = explode(
        sequence(col("step") - MERGED_AXIS.steps(horizon), col("step") - 1)
    )
    label_deltas = _compute_max_severity_deltas(
        minute_deltas.withColumn("step", affected_step)
    )

    delta = col("new") - col("old")
    is_late = col("moment") > col("time") + interval(horizon)
    histories = (
        label_deltas.withColumn("time", bin_start("step", MERGED_AXIS.step))
        .groupBy("time")
        .agg(
            F.sum(when(~is_late, delta)).alias("first_label"),
            F.sum(delta).alias("final_label"),
            count_if(is_late).alias("n_changes"),
            F.max(when(is_late, col("moment"))).alias("settled_at"),
        )
    )
    zero_fill_cols = ["first_label", "final_label", "n_changes"]
    return timeline.join(histories, "time", "left").fillna(0, zero_fill_cols)


def _compute_event_deltas(records: DataFrame) -> DataFrame:
    """Emit deltas that add each record's flare and retract the previous revision's flare."""
    flare = struct(
        next_bin_index("event_peaktime", MERGED_AXIS.step).alias("step"),
        severity(col("fl_goescls")).alias("severity"),
    )
    versions = records.select(
        "event_id", *REVISION_ORDER, when(is_flare(), flare).alias("flare")
    )
    revision = when(col("event_id").isNotNull(), struct(*REVISION_ORDER, "flare"))
    return (
        with_preceding_max(
            versions, REVISION_ORDER, {"revised": revision}, ["event_id"]
        )
        .selectExpr(
            "archived_at AS moment",
            """stack(2, flare.step, 0, flare.severity,
                        revised.flare.step, revised.flare.severity, 0) AS (step, old, new)""",
        )
        .where("step IS NOT NULL AND old != new")
    )


def _compute_max_severity_deltas(deltas: DataFrame) -> DataFrame:
    """Reduce individual severity deltas to deltas of the maximum severity at each step."""

    def count_net_change(level: int) -> Column:
        return count_if(col("new") == level) - count_if(col("old") == level)

    def get_max_severity(count_template: str) -> Column:
        level_exprs = (
            f"IF({count_template.format(level)} > 0, {level}, 0)"
            for level in _SEVERITIES
        )
        return greatest(*map(expr, level_exprs))

    net_changes = deltas.groupBy("step", "moment").agg(
        *(count_net_change(level).alias(f"gain_{level}") for level in _SEVERITIES)
    )
    running_sum_cols = {f"held_{level}": col(f"gain_{level}") for level in _SEVERITIES}
    old_max = get_max_severity("held_{0}")
    new_max = get_max_severity("held_{0} + gain_{0}")
    return (
        with_preceding_sum(net_changes, ["moment"], running_sum_cols, ["step"])
        .select("step", "moment", old_max.alias("old"), new_max.alias("new"))
        .where("old != new")
    )
