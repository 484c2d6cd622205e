"""Flare classes: an order-of-magnitude letter and a multiplier. ``M1.5`` peaks at 1.5e-5 W/m^2."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring,
    translate,
    try_element_at,
    when,
)

# Severity of each class letter. Any other first character has severity 0.
SEVERITY = {"A": 1, "B": 1, "C": 2, "M": 3, "X": 4}
# Base-10 exponent of the flux, in W/m^2, for each class letter.
FLUX_EXPONENT = {"A": -8, "B": -7, "C": -6, "M": -5, "X": -4}

LABELS = (0, 1, 2, 3, 4)
MAJOR_SEVERITY = SEVERITY["M"]

_CLASS_PATTERN = r"\A[ABCMX][0-9]+(\.[0-9]+)?\z"


def class_letter(flare_class: Column) -> Column:
    """Return the first character of the flare class, without trimming whitespace."""
    return substring(flare_class, 1, 1)


def severity(flare_class: Column) -> Column:
    """Return the severity (0 to 4, never null) based only on the first character."""
    return coalesce(_lookup_by_letter(flare_class, SEVERITY), lit(0))


def class_flux(flare_class: Column) -> Column:
    """Convert a class (a letter and a decimal number) to its peak flux, or null if malformed."""
    scientific_notation = concat_ws(
        "e",
        _class_multiplier(flare_class),
        _lookup_by_letter(flare_class, FLUX_EXPONENT),
    )
    return when(
        flare_class.rlike(_CLASS_PATTERN), scientific_notation.try_cast("double")
    )


def class_magnitude(flare_class: Column) -> Column:
    """Return a sort key that orders classes exactly by flux, or null for a malformed class.

    The key is the position of the leading digit followed by the significant digits, so ``M10``
    equals ``X1.0`` and arbitrarily long multipliers cannot overflow or lose precision.
    """
    multiplier = _class_multiplier(flare_class)
    digits = regexp_replace(translate(multiplier, ".", ""), r"\A0+", "")
    n_decimals = length(regexp_extract(multiplier, r"\.(.*)", 1))
    position = (
        length(digits) - n_decimals + _lookup_by_letter(flare_class, FLUX_EXPONENT)
    )
    # Zero has no leading digit, so its position is null and sorts first.
    sort_key = struct(
        when(digits != "", position).alias("position"),
        rtrim(digits, lit("0")).alias("digits"),
    )
    return when(flare_class.rlike(_CLASS_PATTERN), sort_key)


def flux_to_letter(flux: Column) -> Column:
    """Return the class letter for a measured flux. Any flux below class B maps to A."""
    lowest_letter, *higher_letters = FLUX_EXPONENT
    letter_expr = when(flux.isNotNull(), lowest_letter)
    for letter in higher_letters:
        letter_expr = when(flux >= letter_to_flux(letter), letter).otherwise(
            letter_expr
        )
    return letter_expr


def letter_to_flux(letter: str) -> float:
    """Return the lower flux threshold for a class letter."""
    return float(f"1e{FLUX_EXPONENT[letter]}")


def _class_multiplier(flare_class: Column) -> Column:
    return substr(flare_class, lit(2))


def _lookup_by_letter(flare_class: Column, mapping: dict[str, int]) -> Column:
    entries = ", ".join(f"'{letter}', {value}" for letter, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), class_letter(flare_class))
