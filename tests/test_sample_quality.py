"""Tests that the daily report counts each file position once without a wide per-sample group key."""

import re

from fluxloom import schemas
from fluxloom.plans.sample_quality import daily_quality
from tests.builders import DAY, START, at, make_df


def test_counts_distinct_positions_without_grouping_by_file_and_timestamp(spark):
    fluxes = [1e-6, None, 0.0, float("nan")]
    original_rows = [
        (1, "a", n, at(0, 20 * n), fluxes[n % 4], at(70)) for n in range(200)
    ]
    reissued_rows = [
        (1, "b", n, at(0, 20 * n), None, at(2 * DAY)) for n in range(130, 260)
    ]
    report_df = daily_quality(
        make_df(
            spark, schemas.SAMPLES, original_rows + original_rows[60:70] + reissued_rows
        )
    )
    assert report_df.collect() == [
        (1, START.date(), 340, 330, 260, 230, 50, 130, 67, 67 / 1440)
    ]

    group_keys = re.findall(
        r"keys?=\[(.*?)\]", report_df._jdf.queryExecution().executedPlan().toString()
    )
    assert group_keys and not [
        key for key in group_keys if "src#" in key and "sample_time#" in key
    ]


def test_rows_with_null_file_or_position_are_distinguished_by_timestamp(spark):
    positions = [("a", None), (None, 0), (None, None)]
    rows = [
        (None, *position, at(minute), None, None)
        for position in positions
        for minute in (0, 0, 1)
    ]
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schemas.SAMPLES
    )
    report_df = daily_quality(make_df(spark, schema, rows))
    assert report_df.collect() == [(None, START.date(), 9, 6, 2, 6, 0, 0, 0, 0.0)]
