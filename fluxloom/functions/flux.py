"""Column expressions for flux values, in W/m^2."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, log10, when

# Readings at or below this level are noise; the log series is clipped here.
FLUX_FLOOR = 1e-10


def is_finite(value_col: str) -> Column:
    """Check that ``value_col`` is not null, NaN or infinite. The result is never null."""
    return expr(
        f"`{value_col}` IS NOT NULL AND abs(`{value_col}`) < double('Infinity')"
    )


def finite_or_null(value_col: str) -> Column:
    """Replace NaN and infinite values in ``value_col`` with null so that aggregates skip them."""
    return when(is_finite(value_col), col(value_col))


def clipped_log(value_col: str, floor: float = FLUX_FLOOR) -> Column:
    """Compute ``log10(max(value, floor))``, preserving nulls (which ``greatest`` would not)."""
    value = col(value_col)
    return log10(when(value < floor, floor).otherwise(value))
