"""Detect and fill gaps in a time series without building its dense grid.

A series' grid runs from its first row to its last, even if their values are null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fluxloom.functions.times import bin_index, bin_start
from fluxloom.operators.axis import Axis

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def interpolate(df: DataFrame, axis: Axis, value_col: str, limit: int) -> DataFrame:
    """Linearly interpolate missing steps that are within ``limit`` steps of a non-null value.

    The line spans the whole gap, so a long gap has ``limit`` steps filled at each end and its middle
    left missing. Leading and trailing gaps repeat the nearest value. Returns the keys, the time,
    ``value_col`` and a ``filled`` flag for the observed and filled steps only.
    """
    steps_sql = """concat(
        IF(_n_early > 0, sequence(_from, _from + _n_early - 1), array()),
        IF(_n_late > 0, sequence(_to - _n_late + 1, _to), array()),
        IF(_value IS NOT NULL, array(_step), array()))"""
    interpolation_sql = (
        "_before + (_value - _before) * (_at - _before_step) / (_step - _before_step)"
    )
    return (
        _with_preceding_gap(df, axis, value_col, limit)
        .withColumn("_at", expr(f"explode({steps_sql})"))
        .select(
            *axis.keys,
            bin_start("_at", axis.step).alias(axis.time),
            expr(
                f"IF(_at <= _to, coalesce({interpolation_sql}, _before, _value), _value) AS `{value_col}`"
            ),
            expr("_at <= _to AS filled"),
        )
    )


def find_gaps(df: DataFrame, axis: Axis, value_col: str, limit: int) -> DataFrame:
    """Find each maximal run of missing steps and count how many of them ``interpolate`` fills.

    Returns the keys, ``start_time`` and ``end_time`` (the first and last missing step), ``n_steps``,
    ``kind`` (``leading``, ``inner`` or ``trailing``) and ``n_filled``.
    """
    kind_sql = "IF(_before IS NULL, 'leading', IF(_value IS NULL, 'trailing', 'inner'))"
    return (
        _with_preceding_gap(df, axis, value_col, limit)
        .where("_from <= _to")
        .select(
            *axis.keys,
            bin_start("_from", axis.step).alias("start_time"),
            bin_start("_to", axis.step).alias("end_time"),
            expr("_to - _from + 1 AS n_steps"),
            expr(f"{kind_sql} AS kind"),
            expr("_n_early + _n_late AS n_filled"),
        )
    )


def _with_preceding_gap(
    df: DataFrame, axis: Axis, value_col: str, limit: int
) -> DataFrame:
    """Return each ``_step`` with a non-null ``_value``, and the final step, with its preceding gap.

    The gap spans ``_from`` to ``_to`` inclusive and may be empty. The previous non-null value is
    ``_before``, at ``_before_step``. The gap's first ``_n_early`` and last ``_n_late`` steps are
    within ``limit`` of a value.

    The previous value is first looked up within each chunk. Boundary rows, at most four per chunk,
    then move into one window partition per series, while all other rows stay partitioned by chunk.
    """
    chunk_window = axis.window_sql("_chunk")
    group_window = axis.window_sql("_group")
    non_null_step = "IF(_value IS NULL, NULL, _step)"
    within_chunks = (
        df.withColumn("_step", bin_index(axis.time, axis.step))
        .selectExpr(
            *axis.keys,
            "_step",
            f"`{value_col}` AS _value",
            f"_step div {axis.steps(axis.chunk)} AS _chunk",
        )
        .selectExpr(
            "*",
            f"last(_value, true) OVER ({chunk_window} {_PRECEDING_ROWS_FRAME}) AS _near",
            f"max({non_null_step}) OVER ({chunk_window} {_PRECEDING_ROWS_FRAME}) AS _near_step",
            f"max({non_null_step}) OVER ({chunk_window} {_UNBOUNDED_FRAME}) AS _last_with_value",
            f"min(_step) OVER ({chunk_window} {_UNBOUNDED_FRAME}) AS _first",
            f"max(_step) OVER ({chunk_window} {_UNBOUNDED_FRAME}) AS _last",
        )
        .where("_value IS NOT NULL OR _step IN (_first, _last)")
        .selectExpr(
            "*",
            "IF(_near IS NULL OR _step >= _last_with_value, NULL, _chunk) AS _group",
        )
    )
    across_chunks = within_chunks.selectExpr(
        *axis.keys,
        "_step",
        "_value",
        f"coalesce(_near, last(_value, true) OVER ({group_window} {_PRECEDING_ROWS_FRAME})) AS _before",
        f"coalesce(_near_step, max({non_null_step}) OVER ({group_window} {_PRECEDING_ROWS_FRAME})) AS _before_step",
        f"min(_step) OVER ({group_window} {_UNBOUNDED_FRAME}) AS _first",
        f"max(_step) OVER ({group_window} {_UNBOUNDED_FRAME}) AS _last",
    )
    gap_length = "_to - _from + 1"
    return (
        across_chunks.where("_value IS NOT NULL OR _step = _last")
        .selectExpr(
            "*",
            "coalesce(_before_step + 1, _first) AS _from",
            "IF(_value IS NULL, _step, _step - 1) AS _to",
        )
        .selectExpr(
            "*", f"IF(_before IS NULL, 0, least({gap_length}, {limit})) AS _n_early"
        )
        .selectExpr(
            "*",
            f"IF(_value IS NULL, 0, least({gap_length} - _n_early, {limit})) AS _n_late",
        )
    )
