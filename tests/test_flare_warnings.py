"""Tests for flare warnings: threshold selection on historical data and lead times in minutes."""

import random

import pandas as pd
import pytest

from fluxloom import schemas
from fluxloom.models import flare_warnings
from fluxloom.plans.training import HOUR_AHEAD
from tests.builders import DAY, at, make_df


def true_skill(forecasts: pd.DataFrame, threshold: float) -> float:
    is_warning = forecasts.probability >= threshold
    return is_warning[forecasts.target].mean() - is_warning[~forecasts.target].mean()


def run_flare_warnings(
    spark, output_dir, labels: dict[int, int], events=()
) -> pd.DataFrame:
    """Generate warnings from a training table whose flux perfectly predicts the label."""
    rows = [
        (at(m), label - 7.0, *[label - 7.0, 0.0] * 4, label)
        for m, label in labels.items()
    ]
    inputs = make_df(spark, HOUR_AHEAD.schema, rows), make_df(
        spark, schemas.CATALOGUE, events
    )
    result_df = flare_warnings.predict_major_flares(*inputs, str(output_dir))
    return result_df.toArrow().to_pandas().set_index("time").sort_index()


def test_best_threshold_maximizes_true_skill_statistic(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    probs = [round(rng.random(), 2) for _ in range(500)]
    rows = pd.DataFrame(
        {"probability": probs, "target": [rng.random() < p for p in probs]}
    )
    forecasts_df = make_df(
        spark, "probability double, target boolean", rows.itertuples(index=False)
    )
    threshold = flare_warnings.find_best_threshold(forecasts_df)
    assert threshold in probs
    assert true_skill(rows, threshold) == pytest.approx(
        max(true_skill(rows, p) for p in probs)
    )


def test_warnings_span_days_and_splits_and_end_at_gaps(spark, tmp_path):
    gap, last = 6 * DAY, 6 * DAY + 99
    labels = {m: 3 * (DAY <= m <= last) for m in range(last + 50) if m != gap}
    events = [(at(gap - 1, 59), "X1"), (at(gap + 1), "M1"), (at(gap + 1, 5), "M2")]
    events += [(at(gap + 2), "m1"), (at(gap + 3), "C9"), (at(last + 1), "M1")]
    rows = run_flare_warnings(spark, tmp_path, labels, events)

    assert len(rows) == len(labels)
    assert set(rows.threshold) == {
        flare_warnings.load_threshold(spark, f"{tmp_path}/model")
    }
    assert rows.warning_start.notna().equals(rows.probability >= rows.threshold)
    assert list(rows.index[rows.flare]) == [at(gap - 1), at(gap + 1), at(last + 1)]
    assert rows.lead_minutes.dropna().to_dict() == {
        at(gap - 1): 5 * DAY - 1,
        at(gap + 1): 0,
    }
    warnings = sorted(spark.read.parquet(f"{tmp_path}/warnings").collect())
    assert warnings == [(at(DAY), at(gap - 1)), (at(gap + 1), at(last))]
    assert spark.read.parquet(f"{tmp_path}/warning_scores").first()[:3] == (1.0, 2, 1)


@pytest.mark.parametrize(
    "labels", [{}, dict.fromkeys(range(200), 3)], ids=["empty", "one target"]
)
def test_no_warnings_without_both_target_classes(spark, tmp_path, labels):
    rows = run_flare_warnings(spark, tmp_path, labels)
    assert len(rows) == len(labels)
    assert rows.threshold.isna().all() and rows.warning_start.isna().all()
    assert flare_warnings.load_threshold(spark, f"{tmp_path}/model") is None
