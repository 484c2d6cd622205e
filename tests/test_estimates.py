"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from fluxloom.queries import quality, training_checks
from fluxloom.sources.tables import table_path
from tests.builders import at, collect_by_minute, write_archive
from tests.compare import run_reference_query


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def read_finite_samples(tables: str) -> pd.DataFrame:
    samples = pd.read_parquet(table_path(tables, "flux_samples"))
    return samples[np.isfinite(samples["flux"])]


def assert_rank_is_close(values, estimate, percentile, rank_error, slack=0.0):
    quantile, n_values = percentile / 100, len(values)
    assert (values < estimate - slack).sum() <= (quantile + rank_error) * n_values + 1
    assert (values <= estimate + slack).sum() >= (quantile - rank_error) * n_values - 1


def test_flux_quantiles(spark, tables):
    by_sensor = dict(iter(read_finite_samples(tables).groupby("sensor_id")["flux"]))
    estimates = quality.approx_flux_quantiles(spark, tables).collect()
    assert len(estimates) == 5 * len(by_sensor)
    for sensor, percentile, n_samples, flux in estimates:
        values = by_sensor[sensor].to_numpy()
        assert n_samples == len(values) and flux in values
        assert_rank_is_close(values, flux, percentile, 0.002)


def test_feature_quantiles(spark, tables):
    by_label = dict(
        iter(run_reference_query("training_table", tables).to_pandas().groupby("label"))
    )
    estimates = training_checks.approx_feature_quantiles(spark, tables).collect()
    assert len(estimates) == 45 * len(by_label)
    for label, feature, percentile, n_rows, estimate in estimates:
        assert n_rows == len(by_label[label])
        assert_rank_is_close(
            by_label[label][feature], estimate, percentile, 0.005, slack=1e-6
        )


def test_distinct_minutes(spark, tables):
    samples = read_finite_samples(tables).dropna(subset="sample_time")
    exact = {}
    for sensor, time in zip(
        samples["sensor_id"], samples["sample_time"].dt.floor("min")
    ):
        for key in [
            (s, m) for s in (str(sensor), "all") for m in (f"{time:%Y-%m}", "all")
        ]:
            exact.setdefault(key, set()).add(time)
    rows = quality.approx_observed_minutes(spark, tables).collect()
    estimates = {(sensor, month): n_minutes for sensor, month, n_minutes in rows}
    assert estimates == pytest.approx(
        {k: len(v) for k, v in exact.items()}, rel=0.05, abs=3
    )


def test_calibration_corrects_gain_differences_between_sensors(spark, tmp_path):
    readings = {
        1: (range(0, 20), 2.0),
        2: (range(10, 40), 1.0),
        3: (range(30, 50), 0.5),
    }
    samples = [
        (sensor, f"{sensor}.nc", minute, at(minute, sensor), gain * 1e-6, at(99))
        for sensor, (minutes, gain) in readings.items()
        for minute in minutes
    ]
    non_overlapping_sample = (4, "4.nc", 0, at(50), 1e-6, at(99))
    tables = write_archive(tmp_path, flux_samples=[*samples, non_overlapping_sample])

    gains = sorted(quality.sensor_gain_calibration(spark, tables).collect())
    assert [row.n_minutes for row in gains] == [10, 20, 10]
    assert [row.gain for row in gains] == pytest.approx([2, 1, 0.5])
    series = collect_by_minute(
        quality.calibrated_clean_series(spark, tables), "flux_log"
    )
    assert series == pytest.approx(dict.fromkeys(range(51), -6))
