"""Tests for interval, ordering, graph and grouping operators against brute-force results."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when

from fluxloom.operators.axis import Axis
from fluxloom.operators.clipping import sigma_clip
from fluxloom.operators.components import connected_components
from fluxloom.operators.correlation import autocorrelation, column_correlations
from fluxloom.operators.dedup import keep_first, deduplicate_keep_last
from fluxloom.operators.intervals import aggregate_intervals
from fluxloom.operators.offsets import fit_offsets
from fluxloom.operators.ordering import with_preceding_max, with_row_index
from fluxloom.operators.runs import merge_runs
from tests.builders import DAY, at, make_df, minutes_since_start


def test_deduplication_keeps_whole_rows_and_is_idempotent(spark):
    df = make_df(
        spark,
        "x int, key int, n int",
        [(None, 1, 0), (5, 1, 1), (5, 1, 1), (7, None, 3)],
    )
    deduped_df = keep_first(df, ["key"], ["n"])
    assert set(deduped_df.collect()) == {(None, 1, 0), (7, None, 3)}
    assert set(keep_first(deduped_df, ["key"], ["n"]).collect()) == set(
        deduped_df.collect()
    )
    assert sorted(deduplicate_keep_last(df, ["key"], ["n"]).collect()) == [
        (5, 1, 1),
        (7, None, 3),
    ]


def test_runs_are_merged_across_chunk_boundaries(spark):
    minutes = sorted({*random.Random(1).sample(range(300), 110), *range(400, 480, 2)})
    expected = []
    for minute in minutes:
        if expected and minute - expected[-1][1] <= 2:
            expected[-1] = (expected[-1][0], minute, expected[-1][2] + 1)
        else:
            expected.append((minute, minute, 1))

    schema = "start_time timestamp_ntz, end_time timestamp_ntz, n long"
    intervals_df = make_df(
        spark, schema, [(at(minute), at(minute), 1) for minute in minutes]
    )
    runs = merge_runs(intervals_df, Axis(chunk="12min"), "2min", {"n": F.sum}).collect()
    assert (
        sorted(
            (minutes_since_start(start), minutes_since_start(end), n)
            for start, end, n in runs
        )
        == expected
    )


@pytest.mark.parametrize("n_levels", [1, 2, 5])
def test_aggregate_intervals_is_exact_for_any_interval_length(spark, n_levels):
    rng = random.Random(2)
    values = {
        minute: float(rng.randint(-5, 99)) for minute in rng.sample(range(6000), 2000)
    }
    starts = [at(rng.randint(-100, 12000) / 2) for _ in range(60)]
    lengths = [
        timedelta(minutes=rng.choice([0, 0.2, 15, 16, 33, 700, 9000])) for _ in starts
    ]
    intervals = [(start, start + length) for start, length in zip(starts, lengths)] * 2

    series_df = make_df(
        spark, "time timestamp_ntz, x double", [(at(m), x) for m, x in values.items()]
    )
    intervals_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", intervals)
    actual = aggregate_intervals(
        intervals_df, series_df, Axis(), "x", "a", "b", n_levels
    ).collect()
    assert len(actual) == len(intervals)
    for start, end, *aggregates in actual:
        in_range = [x for minute, x in values.items() if start <= at(minute) <= end]
        assert aggregates == (
            [len(in_range), sum(in_range), max(in_range)]
            if in_range
            else [0, None, None]
        )


def test_running_aggregates_handle_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    rows = sorted(
        (rng.choice([5, rng.randint(0, 9)]), n, rng.random()) for n in range(400)
    )
    df = make_df(spark, "key int, n int, x double", rng.sample(rows, len(rows)))

    indexed_rows = sorted(with_row_index(df, ["key", "n"], "position").collect())
    assert [row.position for row in indexed_rows] == list(range(len(rows)))
    sparse_exprs = {"top": when(col("x") < 0.02, col("x"))}
    running_max_rows = sorted(
        with_preceding_max(df, ["key", "n"], sparse_exprs).collect()
    )
    expected = [
        max((x for *_, x in rows[:i] if x < 0.02), default=None)
        for i in range(len(rows))
    ]
    assert [row.top for row in running_max_rows] == expected


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = [(n, n + 1) for n in range(5000)]
    star = [(9000, n) for n in range(9001, 9100)]
    edges_df = make_df(
        spark, "a int, b int", [*chain, *star, (-1, -2), (-2, -1), (-5, -5), (-7, None)]
    )
    components = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(collect_list("node"))
        .collect()
    )
    actual = sorted(sorted(nodes) for _, nodes in components)
    assert actual == [[-2, -1], list(range(5001)), list(range(9000, 9100))]
    assert connected_components(edges_df.limit(0)).count() == 0


def test_fit_offsets_matches_least_squares_per_connected_component(spark):
    rng = random.Random(4)
    components = [[3, 5, 8, 13, 21], [-1, 40]]
    groups = [rng.sample(components[0], rng.randint(2, 4)) for _ in range(25)] + [
        [-1, 40]
    ] * 2
    rows = [
        (member, g, rng.gauss(member / 9, 1))
        for g, ids in enumerate(groups)
        for member in ids
    ]
    members = sorted(sum(components, []))

    design_matrix = np.zeros((len(rows), len(members) + len(groups)))
    for index, (member, group, _) in enumerate(rows):
        design_matrix[index, [members.index(member), len(members) + group]] = 1
    coefs = dict(zip(members, np.linalg.lstsq(design_matrix, [x for *_, x in rows])[0]))
    expected = {
        m: coefs[m] - np.mean([coefs[k] for k in ids])
        for ids in components
        for m in ids
    }

    singleton_rows = [(99, 777, 1.0), (3, 778, 50.0)]
    df = make_df(spark, "member long, group int, x double", rows + singleton_rows)
    offsets = fit_offsets(df, "member", "group", "x").collect()
    assert {row.member: row.offset for row in offsets} == pytest.approx(
        expected, abs=1e-10
    )
    assert sum(row.n_groups for row in offsets) == len(rows)
    assert fit_offsets(df.limit(0), "member", "group", "x").count() == 0


def test_sigma_clip_iterates_until_no_outliers_remain(spark):
    daily_values = [[-1.0, 1.0] * 20 + [10.0, 1000.0], [0.1] * 30, [5.0]]
    rows = [
        (at(d * DAY + m), x)
        for d, values in enumerate(daily_values)
        for m, x in enumerate(values)
    ]
    clipped_df = sigma_clip(
        make_df(spark, "time timestamp_ntz, x double", rows), Axis(), "x", "1d"
    )
    actual = [row[1:] for row in sorted(clipped_df.collect())]
    assert actual == [(42, 40, 2, 0), (30, 30, 0, pytest.approx(0.1)), (1, 1, 0, 5)]


def test_autocorrelation_aggregates_across_chunks_and_skips_gaps(spark):
    values = np.cumsum(np.random.default_rng(5).normal(size=70_000))
    values[np.random.default_rng(6).random(len(values)) < 0.6] = np.nan
    rows = [
        (at(minute), x) for minute, x in enumerate(values.tolist()) if not np.isnan(x)
    ]
    lags_df = autocorrelation(
        make_df(spark, "time timestamp_ntz, x double", rows), Axis(), "x", 3
    )
    for lag, n_pairs, correlation in lags_df.collect():
        pairs = np.array([values[:-lag], values[lag:]])
        pairs = pairs[:, ~np.isnan(pairs).any(axis=0)]
        assert n_pairs == pairs.shape[1]
        assert correlation == pytest.approx(np.corrcoef(pairs)[0, 1], rel=1e-12)


def test_correlation_is_null_for_constant_column(spark):
    rows = [(at(minute), 0.1, float(minute), -2.0 * minute) for minute in range(3)]
    df = make_df(spark, "time timestamp_ntz, flat double, up double, down double", rows)
    lags = autocorrelation(df, Axis(), "flat", 3).collect()
    assert sorted(lags) == [(1, 2, None), (2, 1, None), (3, 0, None)]
    correlations = column_correlations(df, ["flat", "up", "down"]).collect()
    expected = [
        ("down", "flat", None),
        ("down", "up", pytest.approx(-1)),
        ("flat", "up", None),
    ]
    assert sorted(correlations) == expected
