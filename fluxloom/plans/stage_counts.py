"""File, sample, event and row counts for each stage of the training table pipeline."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from fluxloom.plans import catalogue, series, training
from fluxloom.workspace import materialize


def count_stages(
    samples: DataFrame, report_lines: DataFrame, export_lines: DataFrame
) -> DataFrame:
    """Return one row of ``stage`` and ``n`` per stage, including zero counts."""
    minutes = materialize(series.minute_means(samples))
    clean_series = materialize(
        series.interpolate_and_log_transform(minutes).select("time", "flux_log")
    )
    events = catalogue.parse_all_events(report_lines, export_lines)
    source = col("source")
    stage_counts = [
        _aggregate_stage_counts(
            samples, sample_files=count_distinct("src"), samples_read=F.count("*")
        ),
        _aggregate_stage_counts(
            minutes, samples_kept=coalesce(F.sum("n_rows"), lit(0))
        ),
        _aggregate_stage_counts(clean_series, series_rows=F.count("*")),
        _aggregate_stage_counts(
            training.with_complete_features(clean_series), training_rows=F.count("*")
        ),
        _aggregate_stage_counts(
            events,
            report_events=count_if(source == catalogue.REPORT),
            csv_events=count_if(source == catalogue.CSV),
            events_combined=F.count("*"),
            events_kept=count_distinct("datetime"),
        ),
    ]
    return reduce(DataFrame.unionByName, stage_counts)


def _aggregate_stage_counts(df: DataFrame, **counts: Column) -> DataFrame:
    wide_counts = df.agg(*(count.alias(stage) for stage, count in counts.items()))
    return wide_counts.unpivot([], list(counts), "stage", "n")
