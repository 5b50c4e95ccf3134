"""Indicators whose arithmetic fails on one ticker leave that ticker's column empty and all else as it is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candela.operators.enrich import enrich
from candela.specs import CUSTOM, KINDS, register_indicator, spec

SCHEMA = "Ticker string, TradingDate date, High double, Low double, Close double, Volume bigint, Note string"
HUGE = 2**62


@pytest.fixture
def per_change():
    """A user's indicator that divides by the change of the close, which may be 0."""
    name = "per_change"

    def build(ctx):
        change = ctx.col("close") - F.lag(ctx.col("close"), 1).over(ctx.window)
        return {"inverse": 1 / change, "steady": ctx.col("close") * 2}

    register_indicator(name, ["close"], ["inverse", "steady"], build, lookback=1)
    yield name
    del KINDS[name], CUSTOM[name]


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up tickers: a moving one, a flat one, and one whose volumes add up to more than 64 bits hold."""
    rows = []
    for i in range(12):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=i)
        rows += [("MOVES", day, i + 2.0, i + 0.5, i + 1.0, 10, None), ("FLAT", day, 5.0, 5.0, 5.0, 10, None), ("HUGE", day, i + 2.0, i + 0.5, i + 1.0, HUGE, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_ticker(df, column):
    out = {}
    for r in df.orderBy("Ticker", "TradingDate").collect():
        out.setdefault(r["Ticker"], []).append(r[column])
    return out


def test_division_by_zero_is_null_on_its_ticker(spark, bars, per_change):
    mode = spark.conf.get("spark.sql.ansi.enabled")
    found = enrich(bars, [spec(per_change, ["Close"], ["inverse", "steady"]), spec("sma", ["Close"], ["sma_3"], window=3)])
    assert spark.conf.get("spark.sql.ansi.enabled") == mode
    assert by_ticker(found, "inverse") == {"FLAT": [None] * 12, "MOVES": [None] + [1.0] * 11, "HUGE": [None] + [1.0] * 11}
    assert by_ticker(found, "steady")["FLAT"] == [10.0] * 12 and by_ticker(found, "sma_3")["FLAT"] == [None] * 2 + [5.0] * 10


@pytest.mark.parametrize("chunk_rows", [8, 1 << 20])
def test_overflowing_volume_blanks_its_own_total(bars, chunk_rows):
    found = enrich(bars, [spec("obv", ["Close", "Volume"], ["obv"]), spec("sma", ["Close"], ["sma_3"], window=3)], chunk_rows=chunk_rows)
    assert by_ticker(found, "obv") == {"MOVES": [10 * i for i in range(1, 13)], "FLAT": [10 * i for i in range(1, 13)], "HUGE": [HUGE] + [None] * 11}
    assert by_ticker(found, "sma_3")["HUGE"][2:] == [float(i) for i in range(2, 12)]
