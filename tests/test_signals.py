"""Backtest, weekly trend, stateful user indicators and faulty specs on small made-up bars."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

import model
from candela.operators.enrich import enrich
from candela.operators.user_series import AdaptiveAverage, SeriesIndicator, add_series_indicators
from candela.plans import enrichment, signals
from candela.specs import IndicatorSpec, Param, spec

SCHEMA = "Ticker string, TradingDate date, Open double, High double, Low double, Close double, Volume bigint, Exchange string"
FIRST_DAY = dt.date(2025, 1, 1)


def bars(spark, tickers: dict[str, list]):
    """One bar per day with the given closes."""
    rows = []
    for ticker, closes in tickers.items():
        for i, c in enumerate(closes):
            base = c if c is not None and c == c else 10.0
            rows.append((ticker, FIRST_DAY + dt.timedelta(days=i), base, base + 1, base - 1, c, 100 + i, "X"))
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def walk(n: int, seed: int) -> list[float]:
    draw, value, out = random.Random(seed), 50.0, []
    for _ in range(n):
        value = max(1.0, value + draw.uniform(-2, 2))
        out.append(round(value, 2))
    return out


def replayed_backtest(closes: list, signal: list) -> tuple:
    equity = holding = peak = 1.0
    drawdown, held_bars, entries, good, was_held = 0.0, 0, 0, None, False
    for i, c in enumerate(closes):
        held = i > 0 and signal[i - 1] is not None and signal[i - 1] > 0
        usable = c is not None and not math.isnan(c) and c > 0
        growth = c / good if usable and good else 1.0
        good = c if usable else good
        holding *= growth
        equity *= growth if held else 1.0
        held_bars += held
        entries += held and not was_held
        was_held = held
        peak = max(peak, equity)
        drawdown = max(drawdown, 1 - equity / peak)
    return len(closes), held_bars, entries, equity, holding, drawdown


def test_backtest_equals_a_replay(spark):
    odd = walk(40, 2)
    odd[0], odd[5], odd[6], odd[20] = None, math.nan, 0.0, -1.0
    tickers = {"A": walk(60, 1), "B": odd, "b ": [5.0], "none": [None, None]}
    made = {t: [random.Random(f"{t}{i}").choice([None, -1.0, 0.0, 1.0, 2.0]) for i in range(len(c))] for t, c in tickers.items()}
    rows = [(t, FIRST_DAY + dt.timedelta(days=i), v) for t, vs in made.items() for i, v in enumerate(vs)]
    with_signal = bars(spark, tickers).join(spark.createDataFrame(rows, "Ticker string, TradingDate date, signal double"), ["Ticker", "TradingDate"])
    got = {r[0]: tuple(r)[1:] for r in signals.backtest(with_signal, "signal").collect()}
    assert got.keys() == tickers.keys()
    for t, closes in tickers.items():
        assert got[t] == pytest.approx(replayed_backtest(closes, made[t]), rel=1e-9, abs=1e-12)


def test_weekly_trend_is_that_of_the_last_completed_week(spark):
    closes = walk(300, 4)
    got = signals.with_weekly_trend(bars(spark, {"A": closes, "B": closes[:3]})).orderBy("Ticker", "TradingDate").collect()
    weeks: dict[dt.date, float] = {}
    for i, c in enumerate(closes):
        day = FIRST_DAY + dt.timedelta(days=i)
        weeks[day - dt.timedelta(days=day.weekday())] = c
    starts = list(weeks)
    roc = model.roc(list(weeks.values()), 12)
    assert len(got) == 303
    for row in got[:300]:
        at = starts.index(row.TradingDate - dt.timedelta(days=row.TradingDate.weekday())) - 1
        assert row.week_start == (starts[at] if at >= 0 else None)
        assert model.close_enough(row.wk_crma_ta_mom_c_roc_12d, roc[at] if at >= 0 else None)
    assert all(row.week_start is None for row in got[300:])


def test_adaptive_average_spans_batches_and_fails_by_ticker(spark):
    tickers = {"A": walk(90, 5), "B": walk(50, 6), "gap": [*walk(40, 7), None, 3.0], "short": [1.0], "flat": [2.0] * 35}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        out = add_series_indicators(bars(spark, tickers), [SeriesIndicator("kama", ("Close",), AdaptiveAverage, warmup=30)])
        rows = out.orderBy("Ticker", "TradingDate").collect()
    finally:
        spark.conf.set(size, before)
    for t, closes in tickers.items():
        want, average = [], None
        for k, c in enumerate(closes, 1):
            if k == 10:
                average = c
            elif k > 10 and t != "gap":
                moved = sum(abs(closes[j] - closes[j - 1]) for j in range(k - 10, k))
                share = abs(c - closes[k - 11]) / moved if moved else 0
                average += (share * (2 / 3 - 2 / 31) + 2 / 31) ** 2 * (c - average)
            want.append(average if k >= 30 and t != "gap" else None)
        got = [r.kama for r in rows if r.Ticker == t]
        assert [g is None for g in got] == [w is None for w in want], t
        assert [g for g in got if g is not None] == pytest.approx([w for w in want if w is not None]), t


@pytest.mark.parametrize(
    "faulty",
    [
        spec("rsi", ["Exchange"], ["bad"], window=3),
        spec("rsi", ["Close"], ["bad"], window=0),
        IndicatorSpec("rsi", ("Close",), (Param("windw", 5.0, True),), ("rsi",), ("bad",)),
    ],
    ids=["text input", "no window", "misspelt parameter"],
)
def test_faulty_spec_blanks_only_its_own_output(spark, faulty):
    rows = enrich(bars(spark, {"A": walk(12, 8)}), [faulty, spec("roc", ["Close"], ["good"], window=3)]).collect()
    assert all(r.bad is None for r in rows)
    assert sum(r.good is not None for r in rows) == 9


def test_jobs_with_a_second_root_and_a_user_indicator(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    daily = enrichment.enrich_job_daily(spark, tables)
    assert daily.exceptAll(enrichment.enrich_job_second_root(spark, tables)).isEmpty()
    own = enrichment.enrich_job_user_indicator(spark, tables)
    assert own.columns == [*daily.columns, "user_kama_10"]
    assert own.count() == daily.count()
    assert not own.where("user_kama_10 is not null").isEmpty()
