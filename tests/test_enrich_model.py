"""The enrichment against the plain sequential model, including across chunk borders."""

from __future__ import annotations

import math
import os

import pytest

import model
from candela.operators.enrich import enrich
from candela.sources.bars import read_bars
from candela.specs import DEFAULT_CODES


def _plain(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def check_against_model(spark, bars, key="Ticker", chunk_rows=1 << 20):
    out = enrich(bars, keep_bar_no=True, chunk_rows=chunk_rows, key=key).toPandas()
    raw = bars.toPandas()
    if key:
        raw = raw[raw[key].notna()]
    sort = ([key] if key else []) + ["TradingDate", "_pos"]
    raw = raw.sort_values(sort)
    groups = raw.groupby(key) if key else [(None, raw)]
    bad = []
    for k, g in groups:
        rows = [{c: _plain(v) for c, v in r.items()} for r in g.to_dict("records")]
        for r in rows:
            if r.get("Volume") is not None and float(r["Volume"]).is_integer():
                r["Volume"] = int(r["Volume"])
        want = model.default_indicators(rows)
        got = out[out[key] == k] if key else out
        got = got.sort_values("bar_no")
        assert len(got) == len(rows)
        for c in DEFAULT_CODES:
            for i, (a, b) in enumerate(zip(got[c].tolist(), want[c])):
                if not model.close_enough(_plain(a), b, rel=1e-9):
                    bad.append((k, c, i + 1, a, b))
                    break
    assert not bad, bad[:5]


@pytest.mark.parametrize("chunk_rows", [1 << 20, 90])
def test_daily_bars_match_model(spark, sf001, chunk_rows):
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    check_against_model(spark, bars, chunk_rows=chunk_rows)


def test_dirty_bars_match_model(spark, data_dir):
    bars = read_bars(spark, os.path.join(data_dir, "odd", "daily_bars.parquet"))
    check_against_model(spark, bars, chunk_rows=100)


def test_single_long_series_in_chunks_matches_model(spark, sf001):
    bars = read_bars(spark, os.path.join(sf001, "index_levels.parquet"))
    check_against_model(spark, bars, key=None, chunk_rows=400)


def test_dominant_ticker_in_chunks_matches_model(spark, sf001):
    bars = read_bars(spark, os.path.join(sf001, "second_bars.parquet"))
    top = bars.groupBy("Ticker").count().orderBy("count", ascending=False).first()["Ticker"]
    check_against_model(spark, bars.where(bars.Ticker == top), chunk_rows=300)
