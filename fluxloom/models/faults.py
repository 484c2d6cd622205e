"""Real-time, per-minute classification of sensor faults versus real flares.

There are no ground-truth labels, but faults are easy to identify in hindsight: a spike ends within
a minute while a flare persists, a stuck sensor repeats its value, and a sensor in the Earth's shadow
reads no flux. Heuristic rules label historical data using both preceding and following minutes. A
decision tree is then trained to predict that label from the current and preceding minutes only. The
saved scores measure agreement with the rules on held-out periods, not the accuracy of the rules.
"""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, get, lit, when

from fluxloom.functions.flux import FLUX_FLOOR, clipped_log
from fluxloom.functions.times import bin_index, bin_start
from fluxloom.models.classifier import Classifier, likeliest
from fluxloom.models.metrics import confusion_matrix, report_scores
from fluxloom.models.splits import with_split
from fluxloom.operators.axis import Chunks
from fluxloom.operators.joins import lookup_join
from fluxloom.plans.series import PER_SENSOR_AXIS, deduplicate_samples
from fluxloom.workspace import materialize_as_table

FAULT_TYPES = ("spike", "stuck", "dropout")
CLASS_LABELS = ("quiet", "flare", *FAULT_TYPES)

# Thresholds in log10 flux: how far a spike must exceed the minutes on both sides of it, and how far
# a flare must stay above the minimum of the preceding minutes.
_SPIKE_HEIGHT, _FLARE_HEIGHT = 0.7, 0.3
_MINUTES_BEFORE, _MINUTES_AFTER = 10, 2

_HINDSIGHT_LABEL_SQL = f"""
    CASE WHEN dark THEN 'dropout'
         WHEN high - greatest(just_before, just_after) > {_SPIKE_HEIGHT} THEN 'spike'
         WHEN high = low AND (n_samples > 2 OR high IN (previous_high, next_high)) THEN 'stuck'
         WHEN high - base > {_FLARE_HEIGHT} AND just_after - base > {_FLARE_HEIGHT} THEN 'flare'
         ELSE 'quiet' END"""

# Log flux differences are discretized into bins of 0.1. Trees choose split thresholds from
# quantiles, which would otherwise all fall within the range of normal minutes.
_FEATURE_EXPRESSIONS = {
    "dark": "int(dark)",
    "n_equal": "IF(high = low, least(n_samples, 3), 0)",
    "repeats": "int(high = low AND high <=> previous_high)",
    "spread": "least(ceil(10 * (high - low)), 10)",
    "jump": "coalesce(least(greatest(ceil(10 * (high - just_before)), -3), 10), 0)",
    "excess": "least(greatest(ceil(10 * (high - base)), 0), 10)",
    "has_past": "int(just_before IS NOT NULL)",
}


def classify_minutes(samples: DataFrame, output_dir: str) -> DataFrame:
    """Train the fault model, save it to ``output_dir`` and classify every minute of every sensor.

    Returns ``sensor_id``, ``time``, ``split``, the ``hindsight`` and ``predicted`` labels, and
    ``fault_probability``.
    """
    minute_features = with_split(materialize_as_table(_build_minute_features(samples)))
    train_df = minute_features.where("split = 'train'")
    # Faults are rare. Damped class weights offset the imbalance without excessive false positives.
    class_weights = train_df.groupBy("hindsight").agg(
        F.pow(count("*"), -0.5).alias("weight")
    )
    model = Classifier.fit(
        lookup_join(train_df, class_weights, ["hindsight"]),
        _FEATURE_EXPRESSIONS,
        array_position(lit(list(CLASS_LABELS)), col("hindsight")) - 1,
        DecisionTreeClassifier(maxDepth=7, weightCol="weight", seed=1),
    )
    model.save(f"{output_dir}/model")

    predictions = model.with_probabilities(
        minute_features, dict(enumerate(CLASS_LABELS))
    ).select(
        "sensor_id",
        "time",
        "split",
        "hindsight",
        get(lit(list(CLASS_LABELS)), likeliest(list(CLASS_LABELS)).cast("int")).alias(
            "predicted"
        ),
        expr(f"least({' + '.join(FAULT_TYPES)}, 1D) AS fault_probability"),
    )
    matrix = confusion_matrix(
        predictions.where("split = 'test'"), "hindsight", "predicted", CLASS_LABELS
    )
    report_scores(matrix, f"{output_dir}/scores")
    return predictions


def mask_faults(samples: DataFrame) -> DataFrame:
    """Drop samples from each sensor's faulty minutes, so other sensors can be used instead.

    Historical samples can use the hindsight labels, which are more reliable than live predictions.
    """
    faulty = _build_minute_features(samples).where(col("hindsight").isin(*FAULT_TYPES))
    faulty = faulty.select(
        "sensor_id", bin_index("time", PER_SENSOR_AXIS.step).alias("_step")
    )
    binned = samples.withColumn("_step", bin_index("sample_time", PER_SENSOR_AXIS.step))
    return lookup_join(binned, faulty, ["sensor_id", "_step"], "anti").select(
        *samples.columns
    )


def _build_minute_features(samples: DataFrame) -> DataFrame:
    """Compute each minute's log flux range, window features and hindsight label."""
    minute_stats = (
        deduplicate_samples(samples, PER_SENSOR_AXIS)
        .where("flux IS NOT NULL")
        .groupBy(
            "sensor_id", bin_index("sample_time", PER_SENSOR_AXIS.step).alias("minute")
        )
        .agg(
            count("*").alias("n_samples"),
            F.min("flux").alias("min"),
            F.max("flux").alias("max"),
        )
        .select(
            "sensor_id",
            bin_start("minute", PER_SENSOR_AXIS.step).alias("time"),
            "n_samples",
            (col("min") <= FLUX_FLOOR).alias("dark"),
            clipped_log("min").alias("low"),
            clipped_log("max").alias("high"),
        )
    )
    chunks = Chunks(PER_SENSOR_AXIS, before=_MINUTES_BEFORE, after=_MINUTES_AFTER)
    range_window = chunks.window.rangeBetween
    valid_high = when(~col("dark"), col("high"))
    window_features = {
        "base": F.min(valid_high).over(range_window(-_MINUTES_BEFORE, -1)),
        "just_before": F.max(valid_high).over(range_window(-_MINUTES_AFTER, -1)),
        "just_after": F.max(valid_high).over(range_window(1, _MINUTES_AFTER)),
        "previous_high": F.max("high").over(range_window(-1, -1)),
        "next_high": F.max("high").over(range_window(1, 1)),
    }
    minute_features = chunks.gather(
        chunks.spread(minute_stats).withColumns(window_features)
    )
    return minute_features.withColumn("hindsight", expr(_HINDSIGHT_LABEL_SQL))
