"""Tests for deriving training labels from flare events."""

import pytest

from fluxloom import schemas
from fluxloom.operators.axis import Axis
from fluxloom.plans import training
from tests.builders import at, collect_by_minute, make_df
from tests.compare import assert_same_rows

AXIS = Axis(chunk="25min")
CONTIGUOUS_MINUTES = range(201)
MINUTES_WITH_GAP = [*range(51), *range(150, 201)]


def spread(*intervals: tuple[int, int, int]) -> dict[int, int]:
    """Expand inclusive (start minute, end minute, label) intervals into a label per minute."""
    return {m: label for start, end, label in intervals for m in range(start, end + 1)}


def collect_nonzero_by_minute(df, column):
    return {
        minute: value
        for minute, value in collect_by_minute(df, column).items()
        if value
    }


@pytest.mark.parametrize(
    "minutes, events, aligned, labels, strict",
    [
        (
            CONTIGUOUS_MINUTES,
            {100: "M"},
            {100: 3, 101: 3},
            [(41, 101, 3)],
            [(40, 99, 3)],
        ),
        (CONTIGUOUS_MINUTES, {100.5: "M"}, {101: 3}, [(42, 101, 3)], [(41, 100, 3)]),
        (
            CONTIGUOUS_MINUTES,
            {100.2: "X", 100.7: "C"},
            {101: 2},
            [(42, 101, 2)],
            [(41, 100, 4)],
        ),
        (
            CONTIGUOUS_MINUTES,
            {100: "X", 101: "C"},
            {100: 4, 101: 2, 102: 2},
            [(41, 100, 4), (101, 102, 2)],
            [(40, 99, 4), (100, 100, 2)],
        ),
        (CONTIGUOUS_MINUTES, {-1000: "X"}, {0: 4}, [(0, 0, 4)], []),
        (MINUTES_WITH_GAP, {70: "X"}, {150: 4}, [(150, 150, 4)], [(10, 50, 4)]),
        (CONTIGUOUS_MINUTES, {210: "X"}, {}, [], [(150, 200, 4)]),
        (CONTIGUOUS_MINUTES, {100.2: "X", 100.7: "?"}, {}, [], [(41, 100, 4)]),
        (CONTIGUOUS_MINUTES, {}, {}, [], []),
    ],
    ids=[
        "on a row",
        "between rows",
        "latest wins",
        "on successive rows",
        "long before",
        "in a hole",
        "after the end",
        "hidden by an unknown class",
        "no events",
    ],
)
def test_event_alignment_and_both_label_modes(
    spark, minutes, events, aligned, labels, strict
):
    catalogue_df = make_df(
        spark,
        schemas.CATALOGUE,
        [(at(m), flare_class) for m, flare_class in events.items()],
    )
    severities_df = training.event_severities(catalogue_df)
    timeline_df = make_df(
        spark, "time timestamp_ntz", [(at(minute),) for minute in minutes]
    )
    assert (
        collect_nonzero_by_minute(
            training.align_events(timeline_df, severities_df, AXIS), "severity"
        )
        == aligned
    )
    assert collect_nonzero_by_minute(
        training.strict_labels(timeline_df, severities_df, AXIS), "label"
    ) == spread(*strict)

    # The first row of each contiguous segment is dropped because it has no standard deviation.
    padded_minutes = {*minutes, *(minute - 1 for minute in minutes)}
    series_df = make_df(
        spark, schemas.CLEAN_SERIES, [(at(minute), -6.0) for minute in padded_minutes]
    )
    training_df = training.training_table(series_df, catalogue_df, AXIS)
    assert collect_by_minute(training_df, "label") == dict.fromkeys(
        minutes, 0
    ) | spread(*labels)


def test_output_is_independent_of_other_series_and_chunk_size(spark):
    rows = [
        (key, at(m), -6 + (m * key % 7) / 9)
        for key in (1, 3)
        for m in range(0, 2000, key * 3)
    ]
    series_df = make_df(spark, "key int, time timestamp_ntz, flux_log double", rows)
    catalogue_df = make_df(
        spark, schemas.CATALOGUE, [(at(m), "M1") for m in range(5, 2000, 170)]
    )
    multi_series_df = training.training_table(
        series_df, catalogue_df, Axis(keys=("key",), chunk="10min")
    )
    single_series_df = training.training_table(series_df.where("key = 3"), catalogue_df)
    assert_same_rows(multi_series_df.where("key = 3").drop("key"), single_series_df)


def test_drops_rows_with_missing_time_or_value(spark):
    rows = [
        (at(0), -6.0),
        (at(1), None),
        (at(2), float("nan")),
        (None, -1.0),
        (at(3), -4.0),
    ]
    series_df = make_df(spark, schemas.CLEAN_SERIES, rows)
    catalogue_df = make_df(
        spark, schemas.CATALOGUE, [(None, "X1"), (at(0), None), (at(0), "C1")]
    )
    (row,) = training.training_table(series_df, catalogue_df).collect()
    assert (row.time, row.flux_log_mean_15min, row.label) == (at(3), -5.0, 2)


def test_rejects_unknown_label_mode():
    with pytest.raises(ValueError, match="label mode"):
        training.TrainingConfig(label_mode="loose")
