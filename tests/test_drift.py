"""Tests for monthly feature drift, measured as the Kolmogorov-Smirnov distance."""

from datetime import date

import pytest

from fluxloom.models.drift import compute_monthly_drift
from tests.builders import DAY, at, make_df

SCHEMA = "time timestamp_ntz, split string, x double"


def compute_drift(spark, train_values, *test_months):
    rows = [(at(0), "train", value) for value in train_values]
    for month, values in enumerate(test_months, 1):
        rows += [(at(31 * DAY * month), "test", value) for value in values]
    return sorted(compute_monthly_drift(make_df(spark, SCHEMA, rows), ["x"]).collect())


def test_ks_distance_for_known_distributions(spark):
    cases = {
        (4.0, 3.0, 2.0, 1.0): 0,
        (0.9996, 2.0004, 3.0, 4.0, None): 0,
        (1.0, 1.0, 1.0, 4.0): 0.5,
        # The largest CDF difference occurs just below the month's only value.
        (4.0,): 0.75,
        (-7.0,): 1,
        (4.001,): 1,
    }
    rows = compute_drift(spark, [1.0, 2.0, 3.0, 4.0], *cases)
    assert rows[0] == (date(2024, 3, 1), "x", 4, 0)
    assert [row.distance for row in rows[1:]] == pytest.approx(list(cases.values()))
    assert [row.n_rows for row in rows[1:]] == [4, 4, 4, 1, 1, 1]


def test_distance_is_null_without_training_rows(spark):
    assert compute_drift(spark, [], [1.0]) == [(date(2024, 4, 1), "x", 1, None)]
    assert compute_drift(spark, []) == []
