"""Exponential averages over stretches of a series against row-by-row evaluation."""

from __future__ import annotations

import numpy as np
import pytest

from candela.functions.recurrence import EmaJob, RunningAverage, run_ema_stage
from candela.operators.sequence import BAR, CHUNK, NROWS

JOBS = {
    "ema": EmaJob("x", 2 / 13, "y", 12),
    "wilder": EmaJob("x", 1 / 14, "y", form="wilder", window=14),
    "atr": EmaJob("x", 1 / 14, "y", 3, form="atr", window=14),
}


def by_rows(job, x):
    average = RunningAverage(job)
    return np.array([average(None if np.isnan(v) else v) for v in x.tolist()], dtype=float)


@pytest.mark.parametrize("form", JOBS)
@pytest.mark.parametrize("missing", [0.0, 0.3, 1.0])
def test_stretches_equal_rows(form, missing):
    random = np.random.default_rng(7)
    x = 50 + random.standard_normal(1000).cumsum()
    x[random.random(1000) < missing] = np.nan
    average = RunningAverage(JOBS[form])
    parts = [average.over(part) for part in np.split(x, [0, 1, 2, 66, 500])]
    assert np.array_equal(np.concatenate(parts), by_rows(JOBS[form], x), equal_nan=True)


def test_constant_series_stays_exact():
    x = np.full(500, 0.1)
    x[40:60] = np.nan
    assert set(RunningAverage(JOBS["ema"]).over(x)[11:]) == {0.1}
    assert not RunningAverage(JOBS["wilder"]).over(np.zeros(500)).any()


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_short_series_share_batches(spark, batch_rows):
    """Series of 1 to 9 bars, in batches that hold parts of a series or many whole ones."""
    random = np.random.default_rng(3)
    series = {f"T{n}": random.standard_normal(n % 9 + 1) for n in range(60)}
    rows = [(key, len(x), 0, i + 1, float(v)) for key, x in series.items() for i, v in enumerate(x)]
    bars = spark.createDataFrame(rows, f"Ticker string, {NROWS} long, {CHUNK} long, {BAR} long, x double")
    job = EmaJob("x", 2 / 13, "y")
    with_average = run_ema_stage(bars, "Ticker", [job], 10, single_chunk=True)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, batch_rows)
    try:
        got = {(row.Ticker, row[BAR]): row.y for row in with_average.collect()}
    finally:
        spark.conf.set(size, usual)
    assert got == {(key, i + 1): y for key, x in series.items() for i, y in enumerate(by_rows(job, x).tolist())}
    # A group of its own for each series costs far more than its rows.
    assert "FlatMapGroups" not in with_average._jdf.queryExecution().toString()
