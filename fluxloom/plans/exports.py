"""Parsing of CSV event exports whose headers differ from file to file.

Spark's CSV reader applies one header to all files in a scan. Here every line is joined to its own
file's header instead, so any number of layouts is read in one pass, by exact column name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from fluxloom import schemas
from fluxloom.functions import text
from fluxloom.operators.joins import lookup_join
from fluxloom.operators.projection import with_columns_once

PEAK_TIME = "event_peaktime"
FLARE_CLASS = "fl_goescls"
REQUIRED_COLUMNS = (PEAK_TIME, FLARE_CLASS)

_PARSERS = {
    schemas.TIME: text.parse_time,
    schemas.LONG: text.parse_count,
    schemas.DOUBLE: text.parse_decimal,
    schemas.TEXT: lambda value: value,
}


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each file's missing export columns and whether it has both required columns."""

    def find_missing_columns(names: Sequence[str]) -> Column:
        return array_except(lit(list(names)), "_names")

    return _parse_headers(lines).select(
        "src",
        array_join(find_missing_columns(schemas.EVENT_EXPORT_SCHEMA.names), ",").alias(
            "absent_columns"
        ),
        (size(find_missing_columns(REQUIRED_COLUMNS)) == 0).alias("usable"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record line into a ``datetime`` and ``class``, or a rejection ``reason``.

    ``reason`` is null for a valid event, and otherwise ``missing_column`` (the header lacks a
    required column), ``incomplete`` (the peak time or class is missing) or ``bad_time``.
    """
    records = _with_fields(lines, REQUIRED_COLUMNS)
    peak_time = text.parse_time(col(PEAK_TIME))
    reason = (
        when(array_contains("_positions", 0), "missing_column")
        .when(col(PEAK_TIME).isNull() | col(FLARE_CLASS).isNull(), "incomplete")
        .when(peak_time.isNull(), "bad_time")
    )
    return with_columns_once(records, {"datetime": peak_time, "reason": reason}).select(
        "src", "ord", "line", "datetime", col(FLARE_CLASS).alias("class"), "reason"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Return the ``check_headers`` result with each file's record counts by parse outcome."""
    reason = col("reason")
    counts = {
        "n_records": F.count("*"),
        "n_incomplete": count_if(reason == "incomplete"),
        "n_bad_time": count_if(reason == "bad_time"),
        "n_events": count_if(reason.isNull()),
    }
    file_counts = (
        parse_lines(lines)
        .groupBy("src")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return check_headers(lines).join(file_counts, "src", "left").fillna(0, list(counts))


def conform_records(lines: DataFrame) -> DataFrame:
    """Return each record's ``src``, ``ord`` and typed export columns, skipping repeated headers."""
    records = _with_fields(lines, schemas.EVENT_EXPORT_SCHEMA.names).where(
        "line != _header"
    )
    typed_cols = [
        _PARSERS[f.dataType](col(f.name)).alias(f.name)
        for f in schemas.EVENT_EXPORT_SCHEMA
    ]
    return records.select("src", "ord", *typed_cols)


def select_valid_lines(records: DataFrame) -> DataFrame:
    """Return the well-formed ``records`` (see ``csv_records.RECORD_SCHEMA``) as lines.

    A malformed header is kept, with the column names that precede the malformed field.
    """
    return (
        _truncate_malformed_records(records)
        .where("damage IS NULL OR ord = 0")
        .select(*schemas.LINES_SCHEMA.names)
    )


def damaged_records(records: DataFrame) -> DataFrame:
    """Return the location, ``first_line`` and ``reason`` of each malformed record."""
    return records.where("damage IS NOT NULL").selectExpr(
        "src", "ord", "line_number", "line AS first_line", "damage AS reason"
    )


def recover_records(
    records: DataFrame,
    schema: StructType,
    key_cols: Sequence[str] = (),
    null_markers: Sequence[str] = text.MISSING_MARKERS,
) -> DataFrame:
    """Return ``src``, ``ord``, ``status`` and the typed columns of ``schema`` for every record.

    The status is ``read`` or ``damaged``. A malformed record keeps only the ``key_cols`` that
    precede the malformed field, so that it can be requested again. Fields that match
    ``null_markers`` or fail to parse are null. Blank lines and repeated headers are skipped.
    """
    is_valid = isnull("damage")
    with_fields = _with_fields(
        _truncate_malformed_records(records), schema.names, null_markers, ["damage"]
    )

    def parse_field(field: StructField) -> Column:
        value = _PARSERS[field.dataType](col(field.name))
        if field.dataType == schemas.LONG:
            value = coalesce(value, text.parse_integer(col(field.name)))
        return (value if field.name in key_cols else when(is_valid, value)).alias(
            field.name
        )

    status = when(is_valid, "read").otherwise("damaged").alias("status")
    is_record = ~is_valid | (col("line") != col("_header"))
    return with_fields.where(is_record).select(
        "src", "ord", status, *map(parse_field, schema)
    )


def _truncate_malformed_records(records: DataFrame) -> DataFrame:
    """Replace the malformed field and the rest of its line with a single empty field."""
    truncated = concat(text.valid_csv_prefix(col("line")), lit('""'))
    return records.withColumn(
        "line", when(isnull("damage"), col("line")).otherwise(truncated)
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    names = transform(text.split_csv_line(col("line")), text.unquote)
    return lines.where("ord = 0").select(
        "src", col("line").alias("_header"), names.alias("_names")
    )


def _with_fields(
    lines: DataFrame,
    columns: Sequence[str],
    null_markers: Sequence[str] = text.MISSING_MARKERS,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract ``columns`` as strings from each non-empty data line; missing values become null."""
    positions = array(*(array_position("_names", name).cast("int") for name in columns))
    layouts = _parse_headers(lines).select(
        "src", "_header", positions.alias("_positions")
    )
    records = lines.where("ord > 0 AND line != ''").select(
        "src", "ord", "line", *passthrough_cols
    )
    tokenized = with_columns_once(
        lookup_join(records, layouts, ["src"], "inner"),
        {"_fields": text.split_csv_line(col("line"))},
    )
    values = transform(
        "_positions",
        lambda pos: text.null_if_missing(
            text.unquote(get("_fields", pos - 1)), null_markers
        ),
    )
    return with_columns_once(tokenized, {"_values": values}).selectExpr(
        "*", *(f"_values[{index}] AS {name}" for index, name in enumerate(columns))
    )
