"""Trend indicators against sequential models, with small and large chunks."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from candela.operators.running import negative_volume_index, weighted_moving_averages
from candela.operators.user_series import ParabolicSar
from candela.plans import trends

SCHEMA = "Ticker string, TradingDate timestamp_ntz, High double, Low double, Close double, Volume bigint"


def made_up_bars():
    """Random bars: one long series, short ones, a constant one, missing, zero and NaN values, repeated times."""
    draw, out = random.Random(11), {}
    for ticker, n in {"LONG": 700, "B": 90, "C": 1, "D": 2, "FLAT": 60}.items():
        price, rows = 50.0, []
        for i in range(n):
            price = 50.0 if ticker == "FLAT" else round(max(1.0, price + draw.uniform(-2, 2)), 2)
            close = draw.choice([None, math.nan, 0.0]) if draw.random() < 0.03 and ticker != "FLAT" else price
            rows.append((ticker, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=i // 2), price + draw.random(), price - draw.random(), close, draw.choice([None, *range(20)])))
        out[ticker] = rows
    return out


@pytest.fixture(scope="module")
def series():
    return made_up_bars()


@pytest.fixture(scope="module")
def bars(spark, series):
    rows = [(*row, i) for own in series.values() for i, row in enumerate(own)] + [(None, dt.datetime(2025, 1, 1), 1.0, 1.0, 1.0, 1, 0)]
    return spark.createDataFrame(rows, SCHEMA + ", _pos bigint").repartition(5)


def compare(found, column, want):
    got = {(r["Ticker"], r["bar_no"]): r[column] for r in found.collect()}
    assert len(got) == sum(map(len, want.values()))
    for ticker, values in want.items():
        for i, value in enumerate(values, 1):
            assert (got[ticker, i] is None) == (value is None), (ticker, i)
            assert value is None or got[ticker, i] == pytest.approx(value, rel=1e-11), (ticker, i)


def usable(x):
    return x is not None and not math.isnan(x)


@pytest.mark.parametrize("chunk_rows", [1, 1 << 20])
def test_weighted_averages(bars, series, chunk_rows):
    found = weighted_moving_averages(bars, {"w7": 7, "w30": 30, "w1": 1}, chunk_rows=chunk_rows)
    for column, n in {"w7": 7, "w30": 30, "w1": 1}.items():
        want = {}
        for ticker, rows in series.items():
            closes = [r[4] for r in rows]
            windows = [closes[max(i - n + 1, 0) : i + 1] for i in range(len(closes))]
            want[ticker] = [sum(k * c for k, c in enumerate(w, 1)) / (n * (n + 1) / 2) if len(w) == n and all(map(usable, w)) else None for w in windows]
        compare(found, column, want)


@pytest.mark.parametrize("chunk_rows", [6, 50, 1 << 20])
def test_negative_volume_index(bars, series, chunk_rows):
    want = {}
    for ticker, rows in series.items():
        index, last, before, out = 1000.0, None, None, []
        for *_, close, volume in rows:
            good = usable(close) and close > 0
            if good and last and volume is not None and before is not None and volume < before:
                index *= close / last
            last, before = close if good else last, volume
            out.append(index)
        want[ticker] = out
    compare(negative_volume_index(bars, chunk_rows=chunk_rows), "nvi", want)


def replayed_stops(rows):
    """The textbook rules written out for both sides."""
    out, kept, trend = [], [], "up"
    for _, _, high, low, close, _ in rows:
        if not usable(close):
            out.append((None, None))
            continue
        if len(kept) < 2:
            stop, speed = close, 0.02
            extreme = high if not kept else extreme
        else:
            (h2, l2), (h1, l1) = kept[-2:]
            stop = stop + speed * (extreme - stop)
            if trend == "up" and low < stop:
                trend, stop, extreme, speed = "down", extreme, low, 0.02
            elif trend == "down" and high > stop:
                trend, stop, extreme, speed = "up", extreme, high, 0.02
            elif trend == "up":
                if high > extreme:
                    extreme, speed = high, min(speed + 0.02, 0.2)
                stop = l2 if l2 < stop else l1 if l1 < stop else stop
            else:
                if low < extreme:
                    extreme, speed = low, min(speed + 0.02, 0.2)
                stop = h2 if h2 > stop else h1 if h1 > stop else stop
        kept.append((high, low))
        out.append((stop, trend))
    return out


def test_parabolic_stops(spark, bars, tmp_path, series):
    bars.drop("_pos").coalesce(1).sortWithinPartitions("Ticker").write.parquet(str(tmp_path / "second_bars.parquet"))
    stored = spark.read.parquet(str(tmp_path / "second_bars.parquet"))
    # File order decides between bars of one time, so the model replays the stored rows.
    rows = {t: [] for t in series}
    for r in stored.collect():
        if r.Ticker:
            rows[r.Ticker].append(tuple(r))
    found = {(r.Ticker, r.bar_no): (r.sar, r.trend) for r in trends.parabolic_sar(spark, str(tmp_path)).collect()}
    for ticker, own in rows.items():
        want = replayed_stops(sorted(own, key=lambda r: r[1]))
        assert [found[ticker, i] for i in range(1, len(own) + 1)] == want
    assert {t for _, t in found.values()} == {"up", "down", None}


def test_stops_do_not_depend_on_slices(series):
    import numpy as np

    columns = [np.array([np.nan if r[i] is None else r[i] for r in series["LONG"]]) for i in (2, 3, 4)]
    whole, parts = ParabolicSar(), ParabolicSar()
    sliced = [parts(*(c[i : i + 13] for c in columns)) for i in range(0, 700, 13)]
    assert np.array_equal(whole(*columns), np.concatenate(sliced), equal_nan=True)
