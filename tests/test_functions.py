"""Tests for column expression helpers."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, transform

from fluxloom.functions import classes, flux, text, times
from tests.builders import at, make_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a helper that evaluates an expression on column ``x``, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, data_type, values):
        df = make_df(spark, f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_duration_parsing():
    assert times.as_timedelta("168h") == timedelta(weeks=1)
    assert times.to_micros("15min") == 900_000_000
    for malformed in ("15", "1.5h", "3 weeks"):
        with pytest.raises(ValueError):
            times.as_timedelta(malformed)


def test_time_rounding_ignores_session_timezone_and_handles_pre_epoch(evaluate):
    dst_gap_time = at(150)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    values = [dst_gap_time, at(150, 1e-6), pre_epoch + timedelta(seconds=30), None]
    floors = evaluate(times.floor_time("x", "1min"), "timestamp_ntz", values)
    ceilings = evaluate(times.ceil_time("x", "1min"), "timestamp_ntz", values)
    assert floors == [dst_gap_time, dst_gap_time, pre_epoch, None]
    assert ceilings == [dst_gap_time, at(151), datetime(1970, 1, 1), None]


def test_clipped_log_preserves_nulls(evaluate):
    values = [1e-6, 1e-10, 1e-12, 0.0, -1e-9, None]
    assert evaluate(flux.clipped_log("x"), "double", values) == [
        -6,
        -10,
        -10,
        -10,
        -10,
        None,
    ]


def test_non_finite_values_become_null(evaluate):
    values = [-1.0, NAN, INFINITY, -INFINITY, None]
    assert evaluate(flux.finite_or_null("x"), "double", values) == [
        -1.0,
        None,
        None,
        None,
        None,
    ]


def test_severity_uses_first_character(evaluate):
    values = ["X", "M9.9", "C1,5", "B1", "A0.0", "x2.0", " C2.0", "М1.0", "", None]
    assert (
        evaluate(classes.severity(col("x")), "string", values)
        == [4, 3, 2, 1, 1] + [0] * 5
    )


def test_class_flux_is_null_for_malformed_classes(evaluate):
    values = ["M1.5", "X10", "A0.0", "C", "C2.", "C.5", "C2.0\n", "c2.0", None]
    expected = [1.5e-5, 1e-3, 0.0] + [None] * 6
    assert evaluate(classes.class_flux(col("x")), "string", values) == expected


def test_class_magnitude_matches_exact_decimal_ordering(evaluate):
    sorted_classes = [
        "A0",
        "X0.00",
        "A0.1",
        "X0.0001",
        "B10",
        "C01.0",
        "M9.9",
        "M10",
        "X1.0",
    ]
    sorted_classes += [
        f"X1.{'9' * 50}",
        "X2",
        "M25.0",
        "X9.9",
        "X10.0",
        f"X1{'0' * 50}",
    ]
    keys = evaluate(classes.class_magnitude(col("x")), "string", sorted_classes)
    keys = [
        (-INFINITY if exponent is None else exponent, digits)
        for exponent, digits in keys
    ]
    magnitudes = [
        Decimal(f"{name[1:]}e{classes.FLUX_EXPONENT[name[0]]}")
        for name in sorted_classes
    ]
    assert keys == sorted(keys)
    assert [a == b for a, b in pairwise(keys)] == [
        a == b for a, b in pairwise(magnitudes)
    ]


def test_flux_to_letter(evaluate):
    values = [1e-4, 9.9e-5, 1e-5, 1e-6, 1e-7, 9e-8, -1.0, None]
    assert evaluate(classes.flux_to_letter(col("x")), "double", values) == [
        *"XMMCBAA",
        None,
    ]


def test_csv_fields_are_split_and_unquoted(evaluate):
    long_field = 'a""' * 50_000
    lines = {
        ",a,": ["", "a", ""],
        '"a, ""b""", c ,""': ['a, "b"', " c ", ""],
        '""""': ['"'],
        f'"{long_field}",z': ['a"' * 50_000, "z"],
    }
    fields = transform(text.split_csv_line(col("x")), text.unquote)
    assert evaluate(fields, "string", lines) == list(lines.values())


@pytest.mark.parametrize(
    "parse, good, bad",
    [
        (
            text.parse_integer,
            {"+07": 7, "-3": -3},
            ["", " 1", "1.0", "1_0", "٣", "9" * 30],
        ),
        (
            text.parse_count,
            {"35018.0": 35018, "0": 0},
            ["-1", "1.5", "1.00", "new", "9" * 30],
        ),
        (
            text.parse_decimal,
            {"-1.5e2": -150, ".5": 0.5, "5.": 5},
            ["inf", "1d", " 1", "1e999"],
        ),
        (
            text.parse_time,
            {"2024-03-10T02:30:00": at(150), "2024-03-10 00:00:01.5": at(0, 1.5)},
            [
                "2024-03-10",
                "2023-02-29 00:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10T00:00:00Z",
            ],
        ),
    ],
)
def test_parsers_return_null_for_invalid_values(evaluate, parse, good, bad):
    expected = [*good.values()] + [None] * len(bad)
    assert evaluate(parse(col("x")), "string", [*good, *bad]) == expected
