"""Convert major flare probabilities into warnings and measure their lead times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, isnotnull, lit, max_by, struct, when

from fluxloom.functions.classes import MAJOR_SEVERITY
from fluxloom.functions.times import bin_index, floor_time
from fluxloom.models.flare_forecasts import forecast_major_flares
from fluxloom.models.metrics import report_scores
from fluxloom.operators.asof import asof_join
from fluxloom.operators.ordering import with_preceding_sum
from fluxloom.operators.runs import find_consecutive_runs
from fluxloom.plans.series import MERGED_AXIS
from fluxloom.plans.training import event_severities
from fluxloom.sources import filesystem
from fluxloom.workspace import materialize

_THRESHOLD_FILE = "threshold.json"


def predict_major_flares(
    df: DataFrame, catalogue: DataFrame, output_dir: str
) -> DataFrame:
    """Fit a model and a threshold on the training split, then generate warnings for all rows.

    Writes the ``model`` with its threshold, the ``warnings`` with their first and last minute, and
    the test split's ``warning_scores`` to ``output_dir``, which must be new. Returns the forecasts
    with ``threshold`` and the columns added by ``with_lead_times``.
    """
    spark = df.sparkSession
    forecasts = materialize(forecast_major_flares(df, output_dir))
    threshold = find_best_threshold(forecasts.where("split = 'train'"))
    filesystem.write_json(
        spark, f"{output_dir}/model/{_THRESHOLD_FILE}", {"threshold": threshold}
    )

    with_threshold = forecasts.withColumn("threshold", lit(threshold).cast("double"))
    path = f"{output_dir}/warnings"
    find_consecutive_runs(
        with_threshold.where("probability >= threshold"), MERGED_AXIS
    ).write.parquet(path)
    result = materialize(
        with_lead_times(with_threshold, spark.read.parquet(path), catalogue)
    )
    report_scores(
        _evaluate_warnings(result.where("split = 'test'")),
        f"{output_dir}/warning_scores",
    )
    return result


def load_threshold(spark: SparkSession, model_path: str) -> float | None:
    """Load the threshold saved with a model. None means no warnings should be issued."""
    metadata = filesystem.read_json(spark, f"{model_path}/{_THRESHOLD_FILE}")
    if metadata is None:
        raise FileNotFoundError(f"no threshold was saved with {model_path}")
    return metadata["threshold"]


def find_best_threshold(forecasts: DataFrame) -> float | None:
    """Return the ``probability`` threshold that maximizes the true skill statistic (TSS).

    TSS is the true positive rate minus the false positive rate, so the result is None unless both
    classes are present. Every distinct probability is evaluated as an inclusive threshold, using
    cumulative counts over sorted ranges. Ties go to the highest threshold.
    """
    counts = expr("count_if(target) AS n_true"), expr("count_if(NOT target) AS n_false")
    n_true, n_false = forecasts.agg(*counts).first()
    if not (n_true and n_false):
        return None
    sum_exprs = {"n_missed": col("n_true"), "n_spared": col("n_false")}
    candidates = with_preceding_sum(
        forecasts.groupBy("probability").agg(*counts), ["probability"], sum_exprs
    )
    true_skill = col("n_spared") / n_false - col("n_missed") / n_true
    return candidates.agg(
        max_by("probability", struct(true_skill, "probability"))
    ).first()[0]


def with_lead_times(
    df: DataFrame, warnings: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add ``warning_start``, ``flare`` and ``lead_minutes`` to each minute.

    ``warning_start`` is null outside the ``warnings``. ``flare`` flags minutes in which a major
    flare peaks. ``lead_minutes`` is the time from the start of the warning to the flare, and is
    null unless both are present.
    """
    peaks = (
        event_severities(catalogue)
        .where(col("severity") >= MAJOR_SEVERITY)
        .select(
            floor_time("event_time", MERGED_AXIS.step).alias("time"),
            lit(True).alias("flare"),
        )
        .distinct()
    )
    lead_time = bin_index("time", MERGED_AXIS.step) - bin_index(
        "warning_start", MERGED_AXIS.step
    )
    return (
        asof_join(df, warnings, MERGED_AXIS, "start_time")
        .withColumn("warning_start", expr("IF(time <= end_time, start_time, NULL)"))
        .join(peaks, "time", "left")
        .select(*df.columns, "warning_start", isnotnull("flare").alias("flare"))
        .withColumn("lead_minutes", when(col("flare"), lead_time))
    )


def _evaluate_warnings(df: DataFrame) -> DataFrame:
    warning_rate_sql = "avg(int(warned)) FILTER (WHERE {})".format
    return df.withColumn("warned", isnotnull("warning_start")).agg(
        expr(
            f"{warning_rate_sql('target')} - {warning_rate_sql('NOT target')} AS true_skill"
        ),
        expr("count_if(flare AND warned) AS n_flares_warned"),
        expr("count_if(flare AND NOT warned) AS n_flares_missed"),
        avg("lead_minutes").alias("mean_lead_minutes"),
    )
