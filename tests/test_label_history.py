"""Tests that label history matches a point-in-time replay of the event records."""

import random
from datetime import timedelta
from itertools import pairwise

from fluxloom.functions.classes import SEVERITY
from fluxloom.plans.label_history import with_label_history
from tests.builders import at, make_df

RECORDS_SCHEMA = (
    "archived_at timestamp_ntz, record_id long, event_id string, event_type string, "
    "event_peaktime timestamp_ntz, fl_goescls string"
)
HOUR = timedelta(hours=1)


def reference_label_history(records: list[tuple], time) -> tuple:
    def compute_label(as_of) -> int:
        latest_by_event = {
            row[2] or row[1]: row[3:] for row in sorted(records) if row[0] <= as_of
        }
        classes = [
            flare_class or ""
            for event_type, peak_time, flare_class in latest_by_event.values()
            if event_type == "FL" and peak_time and time < peak_time <= time + HOUR
        ]
        return max(
            (SEVERITY.get(flare_class[:1], 0) for flare_class in classes), default=0
        )

    as_of_times = sorted({max(row[0], time + HOUR) for row in records} | {time + HOUR})
    labels = [compute_label(as_of) for as_of in as_of_times]
    change_times = [
        as_of
        for as_of, (prev, curr) in zip(as_of_times[1:], pairwise(labels))
        if prev != curr
    ]
    return (
        time,
        labels[0],
        labels[-1],
        len(change_times),
        max(change_times, default=None),
    )


def test_handles_revisions_ties_and_key_skew_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    records = [
        (
            at(10 * rng.randrange(120)),
            record_id,
            rng.choice([None, *["crowded"] * 20, *"abcdefghijklmnopqrst"]),
            rng.choice(["FL"] * 6 + ["AR", None]),
            rng.choice(
                [None, at(200), at(200), at(rng.randrange(900), rng.choice([0, 0.5]))]
            ),
            rng.choice(["A1", "B1", "C1", "C2", "M1", "X1", "m1", "", None]),
        )
        for record_id in range(300)
    ]
    times = [at(minute) for minute in range(-70, 910, 5)]
    timeline_df = make_df(spark, "time timestamp_ntz", zip(times))
    actual = sorted(
        map(
            tuple,
            with_label_history(
                timeline_df, make_df(spark, RECORDS_SCHEMA, records)
            ).collect(),
        )
    )
    assert actual == [reference_label_history(records, time) for time in times]
    assert any(first_label > final_label for _, first_label, final_label, *_ in actual)


def test_labels_stay_zero_without_records(spark):
    timeline_df = make_df(spark, "time timestamp_ntz", [(at(0),)])
    assert with_label_history(
        timeline_df, make_df(spark, RECORDS_SCHEMA, [])
    ).collect() == [(at(0), 0, 0, 0, None)]
