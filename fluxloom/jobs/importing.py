"""Import a clean series or catalogue from Parquet files written by another tool."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, regexp_replace

from fluxloom import schemas
from fluxloom.functions.text import parse_time
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report
from fluxloom.session import temporarily
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.tables import NANOS_AS_LONGS, normalize_timestamps
from fluxloom.workspace import materialize

# The first column of each schema is its timestamp column.
_SCHEMAS = {
    Dataset.CLEAN_SERIES: schemas.CLEAN_SERIES,
    Dataset.CATALOGUE: schemas.CATALOGUE,
}
# Spark's error conditions for a missing path and for a folder without data files.
_NO_FILES_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_SUB_MICROSECOND_PATTERN = r"(?<=\.[0-9]{6})[0-9]{1,3}\z"


def import_table(spark: SparkSession, path: str, root: str) -> Report:
    """Import the Parquet file or folder at ``path`` as the project's clean series or catalogue.

    The dataset is inferred from the columns. Times may be timestamps of any precision, with or
    without a time zone, or strings like ``2024-03-10 02:30:00.25``; they are normalized to UTC at
    microsecond precision. Rows are otherwise imported as is. A schema mismatch or an unparseable
    timestamp raises ``SchemaError`` before the target table is modified.
    """
    with temporarily(spark, NANOS_AS_LONGS):
        try:
            source_df = spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() not in _NO_FILES_ERRORS:
                raise
            return Report.wrote_nothing(
                "import_table", f"there are no files at {path}", {}
            )

        dataset = _detect_dataset(source_df, path)
        schema = _SCHEMAS[dataset]
        time_col = schema.names[0]
        if source_df.schema[time_col].dataType == schemas.TEXT:
            source_df = _with_parsed_time(source_df, time_col, path)
        # Materializing also allows the input and output paths to be the same.
        validated_df = materialize(
            schemas.validate(normalize_timestamps(source_df, schema), schema, path)
        )

    output = dataset.under(root)
    n_rows = write_parquet(validated_df, output, order=[time_col])
    return Report.wrote("import_table", output, {"rows_imported": n_rows})


def _detect_dataset(df: DataFrame, path: str) -> Dataset:
    matches = [
        dataset
        for dataset, schema in _SCHEMAS.items()
        if {*schema.names} <= {*df.columns}
    ]
    if len(matches) != 1:
        expected = " or ".join(str(schema.names) for schema in _SCHEMAS.values())
        raise schemas.SchemaError(
            f"{path}: needs either {expected}, but has {df.columns}"
        )
    return matches[0]


def _with_parsed_time(df: DataFrame, time_col: str, path: str) -> DataFrame:
    parsed = parse_time(regexp_replace(time_col, _SUB_MICROSECOND_PATTERN, ""))
    if (
        invalid_row := df.where(isnotnull(time_col) & parsed.isNull())
        .select(time_col)
        .first()
    ):
        raise schemas.SchemaError(
            f"{path}: {time_col} holds {invalid_row[0]!r}, which is not a time"
        )
    return df.withColumn(time_col, parsed)
