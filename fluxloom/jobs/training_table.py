"""Jobs that write tables of features and labels."""

from pyspark.sql import DataFrame, SparkSession

from fluxloom import schemas
from fluxloom.concurrency import run_concurrently
from fluxloom.jobs.layout import Dataset
from fluxloom.jobs.report import Report
from fluxloom.plans.series import PER_SENSOR_AXIS, clean_series
from fluxloom.plans.training import HOUR_AHEAD, TrainingConfig, training_table
from fluxloom.sources import filesystem
from fluxloom.sources.sinks import write_parquet
from fluxloom.sources.tables import read_parquet
from fluxloom.workspace import materialize


def build_training_table(
    spark: SparkSession, root: str, settings: TrainingConfig = HOUR_AHEAD
) -> Report:
    """Build the training table from the stored clean series and catalogue."""
    series_path = Dataset.CLEAN_SERIES.under(root)
    catalogue_path = Dataset.CATALOGUE.under(root)
    for path in (series_path, catalogue_path):
        if not filesystem.is_complete(spark, path):
            return Report.wrote_nothing(
                "training_table", f"{path} is absent or unfinished", {}
            )

    series = read_parquet(spark, series_path, schemas.CLEAN_SERIES)
    catalogue = read_parquet(spark, catalogue_path, schemas.CATALOGUE)
    output = Dataset.TRAINING_TABLE.under(root)
    # Materialize first: a global sort samples its input, which would compute the windows twice.
    training_df = materialize(training_table(series, catalogue, settings=settings))
    n_rows = write_parquet(training_df, output, order=["time"])
    return Report.wrote("training_table", output, {"rows_written": n_rows})


def build_sensor_training_table(
    samples: DataFrame,
    catalogue: DataFrame,
    root: str,
    settings: TrainingConfig = HOUR_AHEAD,
) -> Report:
    """Build per-sensor features and labels against a shared catalogue."""
    per_sensor = clean_series(samples, PER_SENSOR_AXIS).select(
        "sensor_id", "time", "flux_log"
    )
    series, events = run_concurrently(
        samples.sparkSession,
        lambda: materialize(per_sensor),
        lambda: materialize(catalogue),
    )
    output = Dataset.SENSOR_TRAINING_TABLE.under(root)
    n_rows = write_parquet(
        training_table(series, events, PER_SENSOR_AXIS, settings), output
    )
    return Report.wrote("sensor_training_table", output, {"rows_written": n_rows})
