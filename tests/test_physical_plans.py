"""Tests for the physical plan properties that the jobs rely on to scale to large data."""

import re

import pytest
from pyspark.sql import DataFrame

from fluxloom.incremental.changes import Changes
from fluxloom.incremental.ledger import new_files
from fluxloom.incremental.periods import Period
from fluxloom.incremental.tables import PeriodTable
from fluxloom.operators import joins
from fluxloom.queries import (
    catalogue,
    flare_signals,
    quality,
    records,
    series,
    training,
    training_checks,
)
from fluxloom.queries.archive import Archive
from fluxloom.streaming.series import SensorFeatures
from tests.builders import DAY, make_df, make_samples_df
from tests.compare import assert_same_rows, run_reference_query


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", 2000)


@pytest.mark.parametrize(
    "query",
    [
        series.sensor_clean_series,
        series.series_gaps,
        series.late_file_impact,
        series.minute_grid,
        training.strict_labels,
    ],
)
def test_samples_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    assert plan.count("flux_samples.parquet") == 1
    scan_stage = plan[: plan.index("flux_samples.parquet")].rpartition("Exchange")[2]
    assert "partial_min" in scan_stage


def test_merged_series_prunes_unused_columns(spark, small_tables):
    plan = get_executed_plan(Archive(spark, small_tables).series())
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        read_schema
        == "struct<src:string,ord:bigint,sample_time:timestamp_ntz,flux:double>"
    )


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    samples_plan = get_executed_plan(series.select_samples(spark, small_tables))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sample_time", samples_plan)
    events_plan = get_executed_plan(
        records.event_extract_by_magnitude(spark, small_tables)
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_type,FL\).*LessThan\(event_peaktime",
        events_plan,
    )


@pytest.mark.parametrize(
    "query",
    [
        training.day_ahead_training_table,
        training.align_events,
        training_checks.label_audit,
    ],
)
def test_features_and_labels_avoid_udfs_nested_loop_joins_and_global_windows(
    spark, small_tables, query
):
    plan = get_executed_plan(query(spark, small_tables))
    assert not re.search("Python|Pandas|Arrow|NestedLoop|CartesianProduct", plan)
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC) ", plan)


def test_series_is_shuffled_three_times_without_feature_columns(spark, small_tables):
    archive = Archive(spark, small_tables)
    plan = get_executed_plan(archive.training_table())
    # Series shuffles are the exchanges partitioned by chunk whose input is not pre-aggregated.
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(_chunk#\d+L?, .*\n(.*)\n(.*)", plan
    )
    unaggregated_inputs = [
        lines for lines in map("".join, shuffle_inputs) if "Aggregate" not in lines
    ]
    assert len([lines for lines in unaggregated_inputs if "_own" not in lines]) == 3
    assert "flux_log_mean" not in plan[plan.index("Exchange") :]


def test_top_flares_are_limited_before_shuffle(spark, small_tables):
    plan = get_executed_plan(records.strongest_flares_per_year(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookup_is_broadcast_only_below_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    for note, expect_broadcast in [("short", True), ("long" * 250, False)]:
        lookup_df = make_df(spark, "id long, note string", [(1, note)])
        plan = get_executed_plan(joins.lookup_join(spark.range(5), lookup_df, ["id"]))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


@pytest.mark.parametrize(
    "query",
    [catalogue.csv_events, quality.duplicate_conflicts, flare_signals.flare_fluence],
)
def test_results_match_reference_with_broadcast_disabled(
    spark, awkward_tables, configure, monkeypatch, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(
        query(spark, awkward_tables),
        run_reference_query(query.__name__, awkward_tables),
    )


def test_large_lookup_join_splits_skewed_key_across_tasks(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 64)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    assert "skew=true" in get_executed_plan(
        joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_stored_rows_predicate_does_not_grow_with_batch_day_count(spark, tmp_path):
    minutes = [day * DAY + hour * 60 for day in range(40) for hour in (3, 15)]
    stored_df = make_samples_df(spark, "a", dict.fromkeys(minutes, 1e-6))
    table = PeriodTable(
        spark, str(tmp_path), stored_df.schema, Period.MONTH, "sample_time"
    )
    table.append(stored_df)
    condition_counts = set()
    for n_days in (20, 40):
        batch_df = make_samples_df(
            spark, "b", dict.fromkeys(minutes[: 2 * n_days : 2], 1e-6)
        )
        result_df = Changes(batch_df, ["sensor_id"], "sample_time").stored_rows(
            table, "sample_time"
        )
        assert_same_rows(
            result_df.select("sample_time"), batch_df.select("sample_time")
        )
        condition_counts.add(
            result_df._jdf.queryExecution().analyzed().toString().count(" OR ")
        )
    assert len(condition_counts) == 1


def test_batch_with_many_new_files_is_not_shuffled_by_file(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    ledger_path = str(tmp_path / "ledger")
    file_rows = [(f"file{n:03}",) for n in range(200)]
    with new_files(ledger_path, samples=make_df(spark, "src string", file_rows[:2])):
        pass
    with new_files(
        ledger_path, samples=make_df(spark, "src string", [*file_rows, (None,)])
    ) as (new_df,):
        assert "SortMergeJoin" not in get_executed_plan(new_df)
        assert sorted(new_df.collect()) == file_rows[2:]
    assert sorted(spark.read.parquet(ledger_path).select("src").collect()) == file_rows


def test_partition_listing_does_not_launch_one_task_per_day(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    n_days = 40 + 2 * sc.defaultParallelism
    stored_df = make_samples_df(
        spark, "a", dict.fromkeys(range(0, n_days * DAY, DAY), 1e-6)
    )
    table = PeriodTable(
        spark, str(tmp_path), stored_df.schema, Period.DAY, "sample_time"
    )
    table.append(stored_df)

    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "listing days")
    try:
        result_df = table.read()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert_same_rows(result_df, stored_df)
    (job_id,) = tracker.getJobIdsForGroup("listing days")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= 2 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_streaming_feature_write_shuffles_once_before_adding_features(
    spark, monkeypatch, tmp_path
):
    job = SensorFeatures(spark, str(tmp_path))
    plans = []
    original_write = job.features._write

    def write_and_capture_plan(df, mode):
        original_write(df, mode)
        plans.append(get_executed_plan(df))

    monkeypatch.setattr(job.features, "_write", write_and_capture_plan)
    job.merge(make_samples_df(spark, "a", dict.fromkeys(range(0, 9 * DAY, 60), 1e-6)))
    (plan,) = plans
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "_high" not in plan[plan.index("Sort [") :]
    assert job.read().count() == 9 * 24
    assert len(list(tmp_path.glob("features/day=*/*.parquet"))) == 9
