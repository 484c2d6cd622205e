"""Dataset schemas and the validation that jobs apply before reading a dataset.

All timestamps are UTC and stored without a time zone. ``src`` is a file name and ``ord`` is a
zero-based position in that file. Together they determine which of two duplicates came first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIME = TimestampNTZType()
TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()

_WIDER_TYPE = {IntegerType(): LONG, ShortType(): LONG, FloatType(): DOUBLE}


def build_schema(fields: dict[str, DataType]) -> StructType:
    """Build a schema of nullable fields from a mapping of column names to types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SENSORS_SCHEMA = build_schema(
    {"sensor_id": LONG, "satellite": TEXT, "instrument": TEXT}
)

SAMPLES = build_schema(
    {
        "sensor_id": LONG,
        "src": TEXT,
        "ord": LONG,
        "sample_time": TIME,
        "flux": DOUBLE,
        "arrived_at": TIME,
    }
)

SENSOR_FILES = build_schema(
    {
        "src": TEXT,
        "sensor_id": LONG,
        "start_time": TIME,
        "end_time": TIME,
        "arrived_at": TIME,
        "payload": BinaryType(),
    }
)

LINES_SCHEMA = build_schema({"src": TEXT, "ord": LONG, "line": TEXT})

ARCHIVED_LINES_SCHEMA = build_schema(
    {"src": TEXT, "ord": LONG, "line": TEXT, "arrived_at": TIME}
)

EVENT_RECORDS_SCHEMA = build_schema(
    {
        "record_id": LONG,
        "event_id": TEXT,
        "event_type": TEXT,
        "event_starttime": TIME,
        "event_peaktime": TIME,
        "event_endtime": TIME,
        "fl_goescls": TEXT,
        "ar_noaanum": LONG,
        "event_coord1": DOUBLE,
        "event_coord2": DOUBLE,
        "obs_instrument": TEXT,
        "archived_at": TIME,
    }
)

# The eleven columns of an event export, in output order.
EVENT_EXPORT_SCHEMA = build_schema(
    {
        "event_starttime": TIME,
        "event_peaktime": TIME,
        "event_endtime": TIME,
        "fl_goescls": TEXT,
        "ar_noaanum": LONG,
        "event_coord1": DOUBLE,
        "event_coord2": DOUBLE,
        "event_id": TEXT,
        "event_type": TEXT,
        "obs_instrument": TEXT,
        "event_channel": TEXT,
    }
)

CLEAN_SERIES = build_schema({"time": TIME, "flux_log": DOUBLE})

CATALOGUE = build_schema({"datetime": TIME, "class": TEXT})


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def validate(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Select the ``schema`` columns, widening numeric types; raise on missing or mistyped ones."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif field.dataType not in (actual_type, _WIDER_TYPE.get(actual_type)):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{dataset_name}: {'; '.join(errors)}")
    return conform(df, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to match ``schema``, adding missing ones as null, dropping extras."""
    actual_types = dict(df.dtypes)

    def to_select_expr(field: StructField) -> str:
        name = f"`{field.name}`"
        sql_type = field.dataType.simpleString()
        # A redundant cast leaves an alias in the plan, which prevents Spark from reusing shuffles.
        if actual_types.get(field.name) == sql_type:
            return name
        return f"CAST({name if field.name in actual_types else 'NULL'} AS {sql_type}) AS {name}"

    return df.selectExpr(*map(to_select_expr, schema))


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from downstream plans."""
    return conform(spark.range(0).where(lit(False)), schema)
