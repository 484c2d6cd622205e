"""Tests for time series operators. Short chunks force the cases to cross chunk boundaries."""

import random
import statistics

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from fluxloom.operators.asof import asof_join, limit_forward_fill
from fluxloom.operators.axis import Axis, with_neighbour
from fluxloom.operators.gaps import find_gaps, interpolate
from fluxloom.operators.joins import range_join
from fluxloom.operators.resample import complete_grid
from fluxloom.operators.rolling import forward_max, trailing_median, trailing_stats
from fluxloom.plans import series
from tests.builders import at, collect_by_minute, make_df, minutes_since_start

SHORT_CHUNK_AXIS = Axis(chunk="7min")
POINTS_SCHEMA = "time timestamp_ntz, x double"

minutes_strategy = st.sets(st.integers(-30, 90), min_size=1, max_size=40).map(sorted)
minute_offset_strategy = st.integers(-200, 200) | st.sampled_from(
    [-9000, -4000, 4000, 9000]
)
# Every example runs Spark jobs, so shrinking a failure would take minutes.
hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, phases=[Phase.generate]
)


def make_points_df(spark, values: dict):
    return make_df(
        spark, POINTS_SCHEMA, [(at(minute), value) for minute, value in values.items()]
    )


def test_null_first_sample_takes_precedence_over_valid_duplicate(spark):
    rows = [
        ("a", 0, at(0), 1e-6),
        ("a", 1, at(0), 9e-6),
        ("a", 2, at(0, 30), 3e-6),
        ("a", 3, at(1), None),
        ("b", 0, at(1), 5e-6),
        ("b", 1, at(2, 59.999999), 4e-6),
    ]
    samples_df = make_df(
        spark, "src string, ord long, sample_time timestamp_ntz, flux double", rows
    )
    means = collect_by_minute(series.minute_means(samples_df), "flux")
    assert means == pytest.approx({0: 2e-6, 1: None, 2: 4e-6})
    interpolated = collect_by_minute(series.clean_series(samples_df), "flux")
    assert interpolated == pytest.approx({0: 2e-6, 1: 3e-6, 2: 4e-6})


@pytest.mark.parametrize(
    "axis", [Axis(), SHORT_CHUNK_AXIS], ids=["one chunk", "many chunks"]
)
@pytest.mark.parametrize(
    "values, wanted",
    [
        ({0: 0.0, 11: 11.0}, {m: m for m in range(12)}),
        ({0: 0.0, 12: 12.0}, {m: m for m in range(13) if m != 6}),
        ({0: 0.0, 50: None, 100: 100.0}, {m: m for m in [*range(6), *range(95, 101)]}),
        ({0: None, 7: 7.0, 14: None}, dict.fromkeys(range(2, 13), 7)),
        ({5: None, 7: 7.0}, dict.fromkeys(range(5, 8), 7)),
        ({0: None, 3: None}, {}),
        ({}, {}),
    ],
)
def test_interpolate_fills_up_to_five_steps_from_each_side(spark, axis, values, wanted):
    interpolated_df = interpolate(make_points_df(spark, values), axis, "x", 5)
    assert collect_by_minute(interpolated_df, "x") == pytest.approx(wanted)


def test_interpolate_with_zero_limit_fills_nothing(spark):
    df = make_points_df(spark, {0: None, 1: 1.0, 3: 3.0, 4: None})
    assert collect_by_minute(interpolate(df, Axis(), "x", 0), "x") == {1: 1, 3: 3}


@pytest.mark.parametrize(
    "values, wanted",
    [
        (
            {0: None, 7: 1.0, 30: 1.0, 32: None},
            [
                (0, 6, 7, "leading", 5),
                (8, 29, 22, "inner", 10),
                (31, 32, 2, "trailing", 2),
            ],
        ),
        ({0: None, 3: None}, [(0, 3, 4, "leading", 0)]),
    ],
)
def test_find_gaps_reports_gaps_with_fill_counts(spark, values, wanted):
    gaps = find_gaps(make_points_df(spark, values), SHORT_CHUNK_AXIS, "x", 5).collect()
    assert (
        sorted(
            (minutes_since_start(start), minutes_since_start(end), *rest)
            for start, end, *rest in gaps
        )
        == wanted
    )


def test_complete_grid_builds_separate_grid_per_key(spark):
    df = make_df(
        spark,
        f"key int, {POINTS_SCHEMA}",
        [(1, at(0), 1.0), (1, at(30), 2.0), (2, at(5), 3.0)],
    )
    grid = complete_grid(df, Axis(keys=("key",), step="5min", chunk="10min")).collect()
    gap_rows = {(1, at(minute), None) for minute in range(5, 30, 5)}
    assert sorted(grid) == sorted({*df.collect(), *gap_rows})


@hypothesis_settings
@given(minutes=minutes_strategy, offset=st.sampled_from([-3, -1, 1, 2]))
def test_with_neighbour_computes_lag_and_lead_across_chunks(spark, minutes, offset):
    df = make_points_df(spark, {minute: float(minute) for minute in minutes})
    actual = collect_by_minute(
        with_neighbour(df, SHORT_CHUNK_AXIS, "other", col("x"), offset), "other"
    )
    by_index = dict(enumerate(minutes))
    assert actual == {
        minute: by_index.get(index + offset) for index, minute in by_index.items()
    }


def test_trailing_windows_exclude_lower_bound(spark):
    df = make_points_df(spark, {0: 1.0, 1: 3.0, 14: 5.0, 15: 7.0, 30: 9.0, 31: 11.0})
    stats_df = trailing_stats(df, SHORT_CHUNK_AXIS, "x", ["15min", "30min"])
    assert collect_by_minute(stats_df, "x_mean_15min") == {
        0: 1,
        1: 2,
        14: 3,
        15: 5,
        30: 9,
        31: 10,
    }
    expected_stddevs = {0: None, 1: 2**0.5, 14: 2, 15: 2, 30: None, 31: 2**0.5}
    assert collect_by_minute(stats_df, "x_std_15min") == pytest.approx(expected_stddevs)

    filtered_df = trailing_stats(
        df, SHORT_CHUNK_AXIS, "x", ["15min", "30min"], min_rows=2
    )
    assert collect_by_minute(filtered_df, "x_mean_30min") == {1: 2, 14: 3, 15: 4, 31: 8}


def test_trailing_stats_are_numerically_stable_after_extreme_values(spark):
    rng = random.Random(1)
    extreme_values = [rng.uniform(-308, 308) for _ in range(300)]
    values = (
        extreme_values
        + [-6.123456789] * 100
        + [-6.5 + rng.gauss(0, 1e-8) for _ in range(100)]
    )
    stats_df = trailing_stats(
        make_points_df(spark, dict(enumerate(values))), Axis(), "x", ["30min"]
    )
    means = collect_by_minute(stats_df, "x_mean_30min")
    stddevs = collect_by_minute(stats_df, "x_std_30min")
    for minute in range(1, len(values)):
        window = values[max(minute - 29, 0) : minute + 1]
        assert means[minute] == pytest.approx(
            statistics.fmean(window), rel=0, abs=1e-11
        )
        assert stddevs[minute] == pytest.approx(
            statistics.stdev(window), rel=0, abs=1e-11
        )
    assert (means[399], stddevs[399]) == (-6.123456789, 0)


def test_out_of_bounds_value_raises_instead_of_overflowing(spark):
    with pytest.raises(SparkRuntimeException, match="magnitude"):
        trailing_stats(
            make_points_df(spark, {0: 1e6}), Axis(), "x", ["15min"]
        ).collect()
    stats_df = trailing_stats(
        make_points_df(spark, {0: 1e6, 1: 3e6}), Axis(), "x", ["15min"], bound=1e7
    )
    assert collect_by_minute(stats_df, "x_mean_15min") == {0: 1e6, 1: 2e6}


def test_window_duration_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="multiple"):
        trailing_stats(make_points_df(spark, {}), Axis(), "x", ["90s"])


@hypothesis_settings
@given(
    values=st.dictionaries(
        st.integers(-30, 90), st.integers(0, 4), min_size=1, max_size=40
    )
)
def test_forward_max_and_trailing_median_match_brute_force(spark, values):
    df = make_points_df(
        spark, {minute: float(value) for minute, value in values.items()}
    )

    def get_values_between(start, end):
        return [value for minute, value in values.items() if start <= minute <= end]

    forward_max_df = forward_max(df, SHORT_CHUNK_AXIS, "x", "4min", range(5), "top")
    assert collect_by_minute(forward_max_df, "top") == {
        m: max(get_values_between(m, m + 3)) for m in values
    }
    medians = collect_by_minute(
        trailing_median(df, SHORT_CHUNK_AXIS, "x", "6min"), "median"
    )
    assert medians == {
        m: statistics.median(get_values_between(m - 5, m)) for m in values
    }


@hypothesis_settings
@given(
    minutes=minutes_strategy,
    halves=st.sets(minute_offset_strategy, min_size=1, max_size=12),
)
def test_asof_join_backward_forward_and_with_fill_limit(spark, minutes, halves):
    event_times = [at(half_minutes / 2) for half_minutes in halves]
    timeline_df = make_points_df(spark, dict.fromkeys(minutes, 0.0))
    events_df = make_df(
        spark, "seen timestamp_ntz", [(time,) for time in [*event_times, None]]
    )

    latest = {
        m: max((time for time in event_times if time <= at(m)), default=None)
        for m in minutes
    }
    backward_df = asof_join(timeline_df, events_df, SHORT_CHUNK_AXIS, "seen")
    assert collect_by_minute(backward_df, "seen") == latest

    earliest = {
        m: min((time for time in event_times if time >= at(m)), default=None)
        for m in minutes
    }
    forward_df = asof_join(timeline_df, events_df, SHORT_CHUNK_AXIS, "seen", "forward")
    assert collect_by_minute(forward_df, "seen") == earliest

    def is_within_limit(minute):
        return (
            latest[minute]
            and sum(latest[minute] < at(m) <= at(minute) for m in minutes) <= 2
        )

    limited_df = limit_forward_fill(backward_df, SHORT_CHUNK_AXIS, "seen", [], limit=2)
    assert collect_by_minute(limited_df, "seen") == {
        m: latest[m] if is_within_limit(m) else None for m in minutes
    }


def test_range_join_offsets_are_relative_to_anchor_step(spark):
    anchors_df = make_df(
        spark, "peak timestamp_ntz", [(at(10, 59),), (at(500),), (None,)]
    )
    points_df = make_points_df(spark, dict.fromkeys(range(0, 40, 2), 0.0))
    joined_df = range_join(anchors_df, points_df, Axis(), "peak", range(-4, 9))
    assert collect_by_minute(joined_df, "offset") == {
        minute: minute - 10 for minute in range(6, 19, 2)
    }
