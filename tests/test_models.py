"""Tests that models train only on past data, beat baselines on later data and handle tiny tables."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from fluxloom.models.faults import FAULT_TYPES
from fluxloom.models.regimes import find_regimes
from fluxloom.plans.training import HOUR_AHEAD
from fluxloom.queries.archive import Archive
from fluxloom.workspace import materialize
from tests.builders import at, make_df, write_archive


@pytest.fixture(scope="module")
def table(spark, medium_tables):
    return materialize(Archive(spark, medium_tables).training_table())


def make_training_df(spark, rows):
    """Build a training table from (minute, flux_log, label) rows, each with a constant history."""
    training_rows = [
        (at(m), flux_log, *[flux_log, 0.0] * 4, label) for m, flux_log, label in rows
    ]
    return make_df(spark, HOUR_AHEAD.schema, training_rows)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("time", ignore_index=True)


def log_loss(true_class_prob) -> float:
    return -np.log(np.maximum(true_class_prob, 1e-15)).mean()


def roc_auc(score: pd.Series, target: pd.Series) -> float:
    n_pos = target.sum()
    return (
        (score.rank()[target].sum() - n_pos * (n_pos + 1) / 2) / n_pos / (~target).sum()
    )


def test_regimes_have_lower_inertia_than_flux_quintiles(spark, table, tmp_path):
    training_pdf = to_pandas(table)
    regime = to_pandas(find_regimes(table, str(tmp_path))).regime
    quintile = 5 * (training_pdf.flux_log.rank(method="first") - 1) // len(training_pdf)

    def compute_inertia(cluster_ids):
        features = training_pdf[HOUR_AHEAD.features]
        return (
            ((features - features.groupby(cluster_ids).transform("mean")) ** 2)
            .sum()
            .sum()
        )

    assert compute_inertia(regime) < compute_inertia(quintile)
    regime_means = training_pdf.flux_log.groupby(regime).mean()
    assert (
        list(regime_means.index) == [0, 1, 2, 3, 4]
        and regime_means.is_monotonic_increasing
    )
    assert spark.read.parquet(str(tmp_path / "centres")).count() == 5


@pytest.mark.parametrize("rare", [[-9.0, -8.0, -4.0, -3.0], [-3.0]])
def test_each_distinct_point_gets_own_regime_in_skewed_data(spark, tmp_path, rare):
    flux_logs = [-6.1] * 60 + rare
    training_df = make_training_df(
        spark, [(minute, flux_log, 0) for minute, flux_log in enumerate(flux_logs)]
    )
    actual = {
        (row.regime, row.flux_log)
        for row in find_regimes(training_df, str(tmp_path)).collect()
    }
    assert actual == set(enumerate(sorted(set(flux_logs))))


@pytest.fixture(scope="module")
def faulty_sensor(tmp_path_factory):
    """Return a synthetic archive with flares and injected faults, and the fault types by minute."""
    rng = random.Random(7)
    samples = []
    injected_faults = {}
    for position in range(6000):
        minute, phase = position // 2, position / 2 % 100
        flare = 1.5 * math.exp(-abs(phase - 20) / (4 if phase < 20 else 9))
        flux = 10 ** (-6.5 + flare + rng.gauss(0, 0.01))
        if phase == 50:
            flux, injected_faults[minute] = flux * rng.uniform(20, 200), "spike"
        elif 60 <= phase < 66:
            flux, injected_faults[minute] = 3e-7, "stuck"
        elif 80 <= phase < 84:
            flux, injected_faults[minute] = rng.choice([0.0, -1e-9, 1e-11]), "dropout"
        samples.append((1, "a.nc", position, at(position / 2), flux, at(0)))
    return (
        write_archive(tmp_path_factory.mktemp("faulty"), flux_samples=samples),
        injected_faults,
    )


def generate_sensor_samples(
    sensor_id: int, interval_seconds: int, noise_std: float
) -> tuple[list[tuple], dict[int, str]]:
    """Generate samples with sharp flares and faults of random magnitude, duration and position."""
    rng = np.random.default_rng(sensor_id)
    minutes = np.arange(0, 4000, interval_seconds / 60)
    flux_log = rng.uniform(-7.5, -6) + rng.normal(0, noise_std, len(minutes))
    for peak in rng.uniform(0, 4000, 40):
        time_constant = np.where(
            minutes < peak, rng.uniform(1.5, 6), rng.uniform(5, 20)
        )
        flux_log += rng.uniform(0.4, 2) * np.exp(-abs(minutes - peak) / time_constant)
    flux, injected_faults = 10**flux_log, {}
    for start in np.arange(20, 3980, 30) + rng.integers(0, 15, 132):
        fault_type = str(rng.choice(FAULT_TYPES))
        duration = 1 if fault_type == "spike" else rng.integers(3, 11)
        (indices,) = np.nonzero((minutes >= start) & (minutes < start + duration))
        if fault_type == "spike":
            flux[rng.choice(indices)] *= 10 ** rng.uniform(1, 3)
        else:
            flux[indices] = (
                flux[indices[0]]
                if fault_type == "stuck"
                else rng.normal(0, 2e-11, len(indices))
            )
        injected_faults |= dict.fromkeys(range(start, start + duration), fault_type)
    rows = [
        (sensor_id, "a.nc", n, at(0, n * interval_seconds), value, at(0))
        for n, value in enumerate(flux)
    ]
    return rows, injected_faults
