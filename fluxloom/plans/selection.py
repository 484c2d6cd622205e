"""Filter archived samples and sensor files by instrument and time range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fluxloom.functions.times import TimestampLike, timestamp
from fluxloom.operators.joins import lookup_join

INSTRUMENT = "XRS"
FIRST_SAMPLE_DATE = date(2012, 1, 1)


def select_samples(
    samples: DataFrame,
    sensors: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    instrument: str = INSTRUMENT,
) -> DataFrame:
    """Return the instrument's samples from ``start`` to ``end`` inclusive. Dates mean midnight."""
    in_range = col("sample_time").between(timestamp(start), timestamp(end))
    return _filter_by_instrument(samples.where(in_range), sensors, instrument)


def select_files(
    files: DataFrame,
    sensors: DataFrame,
    start: TimestampLike,
    end: TimestampLike,
    instrument: str = INSTRUMENT,
) -> DataFrame:
    """Return the instrument's files whose listed times overlap the range, regardless of content."""
    overlaps_range = (col("end_time") >= timestamp(start)) & (
        col("start_time") <= timestamp(end)
    )
    return _filter_by_instrument(files.where(overlaps_range), sensors, instrument)


def _filter_by_instrument(
    df: DataFrame, sensors: DataFrame, instrument: str
) -> DataFrame:
    sensor_ids = sensors.where(col("instrument") == instrument).select("sensor_id")
    return lookup_join(df, sensor_ids, ["sensor_id"], "left_semi").select(*df.columns)
