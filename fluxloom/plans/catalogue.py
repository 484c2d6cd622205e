"""The flare catalogue: events from reports and CSV exports, deduplicated by peak time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fluxloom.functions.classes import class_letter, severity
from fluxloom.functions.times import Duration, bin_index
from fluxloom.operators.asof import nearest_per_step
from fluxloom.operators.axis import Axis
from fluxloom.operators.dedup import keep_first
from fluxloom.operators.joins import lookup_join
from fluxloom.operators.runs import merge_runs
from fluxloom.plans import exports, reports

REPORT, CSV = "report", "csv"
# Two events whose peaks are at most this far apart are treated as the same flare.
SAME_FLARE_TOLERANCE = "120s"


def parse_sources(
    report_lines: DataFrame,
    export_lines: DataFrame,
    date_mode: reports.DateMode = "day_of_year",
) -> DataFrame:
    """Parse and union the report and export lines, tagging each with its ``source``."""
    parsed_reports = reports.parse_lines(report_lines, date_mode).withColumn(
        "source", lit(REPORT)
    )
    parsed_exports = exports.parse_lines(export_lines).withColumn("source", lit(CSV))
    return parsed_reports.unionByName(parsed_exports)


def select_events(parsed: DataFrame) -> DataFrame:
    """Return the valid events from the parsed lines."""
    return parsed.where("reason IS NULL").drop("line", "reason")


def select_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines, each with its rejection reason."""
    return parsed.where("reason IS NOT NULL").drop("datetime", "class")


def parse_all_events(
    report_lines: DataFrame,
    export_lines: DataFrame,
    date_mode: reports.DateMode = "day_of_year",
) -> DataFrame:
    """Return all report and export events with their provenance, including duplicates."""
    return select_events(parse_sources(report_lines, export_lines, date_mode))


def deduplicate_by_severity(events: DataFrame) -> DataFrame:
    """Keep the most severe event at each exact ``datetime``.

    Severity depends only on the class letter. Ties are broken in favour of reports, then by lowest
    file name and line number.
    """
    ranked = events.withColumns(
        {"_mildness": -severity(col("class")), "_is_export": col("source") != REPORT}
    )
    deduplicated = keep_first(
        ranked, ["datetime"], ["_mildness", "_is_export", "src", "ord"]
    )
    return deduplicated.select("datetime", "class", "source", "src", "ord")


def build_merged_catalogue(
    report_lines: DataFrame,
    export_lines: DataFrame,
    date_mode: reports.DateMode = "day_of_year",
) -> DataFrame:
    """Return the ``datetime`` and ``class`` of the most severe event at each peak time."""
    events = parse_all_events(report_lines, export_lines, date_mode)
    return deduplicate_by_severity(events).select("datetime", "class")


def match_reports(
    report_events: DataFrame,
    export_events: DataFrame,
    tolerance: Duration = SAME_FLARE_TOLERANCE,
) -> DataFrame:
    """Left-join each reported flare to the nearest exported event within ``tolerance``.

    Ties are broken by earliest time, then lowest file name and line number. Reports have minute
    precision, so the best match is computed once per minute, avoiding a pairwise join of events.
    """
    peak_col = "csv_datetime"
    candidates = export_events.selectExpr(
        f"datetime AS {peak_col}", "class AS csv_class", "src", "ord"
    )
    nearest = nearest_per_step(
        candidates, Axis(time="datetime"), peak_col, tolerance, ["src", "ord"]
    )
    matched = lookup_join(
        report_events, nearest.select("datetime", peak_col, "csv_class"), ["datetime"]
    )
    same_letter = class_letter(col("class")) == class_letter(col("csv_class"))
    return matched.select(
        *report_events.columns, peak_col, "csv_class", same_letter.alias("same_letter")
    )


def collapse_near_duplicates(
    catalogue: DataFrame, tolerance: Duration = SAME_FLARE_TOLERANCE
) -> DataFrame:
    """Deduplicate each run of events at most ``tolerance`` apart, keeping the most severe one.

    Ties are broken by earliest time. Events in the same ``tolerance``-wide bucket always belong to
    the same run, so they are pre-aggregated before any sort.
    """
    bucket_axis = Axis(step=tolerance)
    sort_key = struct((-severity(col("class"))).alias("mildness"), "datetime", "class")
    intervals = catalogue.groupBy(
        bin_index("datetime", bucket_axis.step).alias("_cell")
    ).agg(
        F.min("datetime").alias("start_time"),
        F.max("datetime").alias("end_time"),
        count("*").alias("n_events"),
        F.min(sort_key).alias("best"),
    )
    return merge_runs(
        intervals, bucket_axis, tolerance, {"n_events": F.sum, "best": F.min}
    ).selectExpr(
        "start_time AS first_time",
        "end_time AS last_time",
        "n_events",
        "best.datetime",
        "best.class",
    )
