"""Tests that flare history features match a point-in-time replay, with no future data leakage."""

import random
from datetime import timedelta

import pytest

from fluxloom.operators.covering import with_covering_max
from fluxloom.plans.flare_history import with_flare_history
from tests.builders import DAY, at, collect_by_minute, make_df

RECORDS_SCHEMA = (
    "archived_at timestamp_ntz, record_id long, event_id string, event_type string, "
    "event_peaktime timestamp_ntz, fl_goescls string"
)


def make_timeline_df(spark, minutes):
    return make_df(spark, "time timestamp_ntz", zip(map(at, minutes)))


def reference_flare_history(records: list[tuple], as_of) -> tuple:
    latest_by_event = {
        row[2] or row[1]: row[3:] for row in sorted(records) if row[0] <= as_of
    }
    flares = [
        (peak, flare_class)
        for event_type, peak, flare_class in latest_by_event.values()
        if event_type == "FL" and peak
    ]
    peaks = [peak for peak, _ in flares if peak <= as_of]
    major_peaks = [
        peak
        for peak, flare_class in flares
        if peak <= as_of and (flare_class or " ")[0] in "MX"
    ]
    counts = [
        sum(peak > as_of - timedelta(minutes=window) for peak in peak_times)
        for window in (10, 60)
        for peak_times in (peaks, major_peaks)
    ]
    return as_of, *counts, max(major_peaks, default=None)


def test_flare_history_matches_reference_for_random_revisions(spark):
    rng = random.Random(1)

    def random_timestamp():
        return at(rng.randint(-30, 330), rng.choice([0, 0, 1e-6, 30]))

    event_ids = [None, *["crowded"] * 15, *map(str, range(30))]
    records = [
        (
            random_timestamp(),
            record_id,
            rng.choice(event_ids),
            rng.choice(["FL"] * 5 + ["fl", None]),
            rng.choice([random_timestamp()] * 9 + [None]),
            rng.choice(["M1", "X", "C9", " M1", "m1", "", None]),
        )
        for record_id in range(300)
    ]
    minutes = [*range(100), *range(170, 300), 400 * DAY]
    result_df = with_flare_history(
        make_timeline_df(spark, minutes),
        make_df(spark, RECORDS_SCHEMA, records),
        ("10min", "1h"),
    )
    assert sorted(result_df.collect()) == [
        reference_flare_history(records, at(minute)) for minute in minutes
    ]


def test_downgrading_latest_major_flare_restores_previous_peak(spark):
    old_peak = at(-3000 * DAY)
    records = [
        (old_peak, 1, "old", "FL", old_peak, "X1"),
        (at(2), 2, "new", "FL", at(0, 5), "M1"),
        (at(3, 1), 3, "new", "FL", at(0, 5), "C9"),
    ]
    result_df = with_flare_history(
        make_timeline_df(spark, range(5)), make_df(spark, RECORDS_SCHEMA, records)
    )
    expected_peaks = [old_peak, old_peak, at(0, 5), at(0, 5), old_peak]
    assert collect_by_minute(result_df, "last_major_peak") == dict(
        enumerate(expected_peaks)
    )
    assert collect_by_minute(result_df, "n_flares_24h") == dict(
        enumerate([0, 0, 1, 1, 1])
    )


def test_handles_empty_records_and_empty_timeline(spark):
    empty_df = make_df(spark, RECORDS_SCHEMA, [])
    assert with_flare_history(make_timeline_df(spark, [0]), empty_df).first() == (
        at(0),
        0,
        0,
        0,
        0,
        None,
    )
    assert with_flare_history(make_timeline_df(spark, []), empty_df).collect() == []


@pytest.mark.parametrize("fan_out", [3, 32])
def test_covering_max_matches_range_join(spark, fan_out):
    rng = random.Random(fan_out)
    starts = [rng.randint(-120, 120) for _ in range(60)]
    intervals = [
        (start, start + rng.choice([-1, 0, 2, 40]), rng.random()) for start in starts
    ]
    intervals += [(None, -90, 0.5), (90, None, 0.5)]
    points = [rng.randint(-100, 100) for _ in range(80)]

    def reference_max(point):
        values = [
            v
            for a, b, v in intervals
            if (a is None or a <= point) and (b is None or point <= b)
        ]
        return max(values, default=None)

    intervals_df = make_df(spark, "first long, last long, value double", intervals)
    result_df = with_covering_max(
        make_df(spark, "at long", zip(points)), "at", intervals_df, "value", fan_out
    )
    assert sorted(result_df.collect()) == [
        (point, reference_max(point)) for point in sorted(points)
    ]
