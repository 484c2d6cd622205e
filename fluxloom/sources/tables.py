"""Readers for the archive tables and other Parquet datasets."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from fluxloom import schemas
from fluxloom.session import temporarily
from fluxloom.workspace import materialize_as_table

ARCHIVE_SCHEMAS = {
    "sensors": schemas.SENSORS_SCHEMA,
    "flux_samples": schemas.SAMPLES,
    "sensor_files": schemas.SENSOR_FILES,
    "report_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "event_csv_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "flare_events": schemas.EVENT_RECORDS_SCHEMA,
}

# Spark needs this setting to read nanosecond timestamps, so materialize them while it is active.
NANOS_AS_LONGS = {"spark.sql.legacy.parquet.nanosAsLong": "true"}

_EPOCH_MICROS_SQL_BY_TYPE = {
    "timestamp": "unix_micros({0})",
    "bigint": "(({0} - pmod({0}, 1000)) div 1000)",
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset and validate it against ``schema``.

    Timezone-aware timestamps and nanosecond timestamps (as written by pandas) are normalized to
    UTC with microsecond precision.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
        with temporarily(spark, NANOS_AS_LONGS):
            df = materialize_as_table(spark.read.parquet(path))
    return schemas.validate(normalize_timestamps(df, schema), schema, path)


def normalize_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert the timestamp columns of ``schema`` to naive UTC if timezone-aware or nanoseconds."""
    timestamp_cols = {field.name for field in schema if field.dataType == schemas.TIME}
    for name, dtype in df.dtypes:
        if name in timestamp_cols and dtype in _EPOCH_MICROS_SQL_BY_TYPE:
            micros = _EPOCH_MICROS_SQL_BY_TYPE[dtype].format(f"`{name}`")
            since_epoch = f"make_dt_interval(0, 0, 0, {micros} * 0.000001)"
            df = df.withColumn(
                name, expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")
            )
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the archive table ``name`` under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read an archive table and validate it against its schema in ``ARCHIVE_SCHEMAS``."""
    return read_parquet(spark, table_path(tables_dir, name), ARCHIVE_SCHEMAS[name])
