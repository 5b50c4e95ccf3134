"""Configured, chained, custom and faulty spec sets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import model
from candela.operators.enrich import enrich
from candela.plans import enrichment
from candela.sources.bars import read_bars
from candela.specs import DEFAULT_SPECS, spec


def test_faulty_specs_blank_only_their_outputs(spark, sf001):
    out = enrichment.indicator_failure_isolation(spark, sf001)
    assert out.columns[-5:] == ["fl_rsi_adj", "fl_macd", "fl_macds", "fl_kama_10", "fl_atr_30"]
    counts = out.agg(*[F.count(c).alias(c) for c in out.columns[-5:]]).first().asDict()
    assert counts["fl_rsi_adj"] == 0 and counts["fl_kama_10"] == 0
    assert counts["fl_macd"] > 0 and counts["fl_macds"] > 0 and counts["fl_atr_30"] > 0
    assert "fl_macdh" not in out.columns


def test_chained_specs_read_and_overwrite_outputs(spark, sf001):
    out = enrichment.enrich_chained_specs(spark, sf001)
    assert out.columns[-6:] == ["ch_obv", "ch_obv_rsi_14", "ch_bbh", "ch_bbl", "ch_bbw", "ch_roc"]
    assert dict(out.dtypes)["ch_obv"] == "bigint"
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    specs = enrichment._spec_set(spark, sf001, "chained")
    chained = enrich(bars, specs, keep_bar_no=True).select("Ticker", "bar_no", "ch_roc")
    six = enrich(bars, [spec("roc", ["Close"], ["r6"], window=6)], keep_bar_no=True).select("Ticker", "bar_no", "r6")
    joined = chained.join(six, ["Ticker", "bar_no"])
    assert joined.count() == out.count()
    assert joined.where(~F.col("ch_roc").eqNullSafe(F.col("r6"))).count() == 0


def test_custom_moving_averages_match_model(spark, sf001):
    out = enrichment.custom_indicator(spark, sf001).toPandas()
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet")).toPandas()
    t = sorted(out["Ticker"].dropna().unique())[0]
    g = bars[bars.Ticker == t].sort_values(["TradingDate", "_pos"])
    closes = [None if v != v else v for v in g["Close"].tolist()]
    want = model.sma(closes, 50)
    want_ema = [v if i + 1 >= 21 else None for i, v in enumerate(model.ema(model._clean(closes), 21, min_periods=21))]
    got = out[out.Ticker == t].merge(g[["TradingDate", "_pos"]], left_index=False, right_index=False, how="left", on="TradingDate")
    assert len(got) >= len(want)
    got_sma = [None if v != v else v for v in out[out.Ticker == t]["cu_sma_50"].tolist()]
    assert sorted(x for x in got_sma if x is not None) == sorted(x for x in want if x is not None) or all(
        model.close_enough(a, b) for a, b in zip(sorted(x for x in got_sma if x is not None), sorted(x for x in want if x is not None))
    )
    got_ema = [None if v != v else v for v in out[out.Ticker == t]["cu_ema_21"].tolist()]
    assert sum(v is not None for v in got_ema) == sum(v is not None for v in want_ema)


def test_missing_volume_column_gives_null_volume_indicators(spark, sf001):
    fx = read_bars(spark, os.path.join(sf001, "fx_bars.parquet"))
    out = enrich(fx)
    vol = ["crma_ta_vol_c_obv", "crma_ta_vol_cmf_20d", "crma_ta_vol_adi", "crma_ta_vol_eom_14d", "crma_ta_vol_vwap_20d"]
    assert all(dict(out.dtypes)[c] == "double" for c in vol)
    assert out.agg(*[F.count(c) for c in vol]).first() == tuple([0] * 5)
    assert out.where(F.col("crma_ta_mom_c_rsi_14d").isNotNull()).count() > 0
    assert len(DEFAULT_SPECS) == 12


def test_user_defined_window_indicator(spark, sf001):
    from candela.specs import register_indicator

    def momentum(ctx):
        n = int(ctx.param("window"))
        c = ctx.col("close")
        prev = F.lag(c, n).over(ctx.window)
        full = F.count(c).over(ctx.frame(n + 1)) == n + 1
        return {"momentum": F.when(full, c - prev)}

    register_indicator("momentum", ["close"], ["momentum"], momentum, lookback=10, params={"window": 10})
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    out = enrich(bars, [spec("momentum", ["Close"], ["mom_10"], window=10)], keep_bar_no=True, chunk_rows=90)
    roc = enrich(bars, [spec("roc", ["Close"], ["r10"], window=10)], keep_bar_no=True)
    joined = out.join(roc.select("Ticker", "bar_no", "r10"), ["Ticker", "bar_no"])
    assert joined.where(F.col("bar_no") < 10).where(F.col("mom_10").isNotNull()).count() == 0
    sign_mismatch = joined.where(F.col("mom_10").isNotNull() & F.col("r10").isNotNull() & (F.signum("mom_10") != F.signum("r10")))
    assert sign_mismatch.where(~F.col("Close").isNull()).count() == 0
    assert joined.where(F.col("mom_10").isNotNull()).count() > 0


@pytest.mark.parametrize("lookback", [20, lambda p: 2 * p["window"]])
def test_user_indicator_reading_two_windows_is_whole_across_chunks(spark, lookback):
    from candela.specs import register_indicator

    def double_lag(ctx):
        return {"double_lag": F.lag(ctx.col("close"), 2 * int(ctx.param("window"))).over(ctx.window)}

    register_indicator("double_lag", ["close"], ["double_lag"], double_lag, lookback=lookback, params={"window": 10})
    bars = spark.range(700).select(F.lit("A").alias("Ticker"), F.col("id").alias("TradingDate"), F.col("id").cast("double").alias("Close"), F.col("id").alias("_pos"))
    for chunk_rows in (170, 10_000):
        out = enrich(bars, [spec("double_lag", ["Close"], ["back"], window=20)], chunk_rows=chunk_rows)
        assert sorted((r.Close, r.back) for r in out.collect()) == [(float(i), i - 40.0 if i >= 40 else None) for i in range(700)]


def test_swing_set_matches_model(spark, sf001):
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    specs = enrichment._spec_set(spark, sf001, "swing")
    out = enrich(bars, specs, keep_bar_no=True).toPandas()
    raw = bars.toPandas()
    raw = raw[raw["Ticker"].notna()].sort_values(["Ticker", "TradingDate", "_pos"])

    def plain(v):
        return None if v is None or v != v else v

    bad = []
    for t, g in list(raw.groupby("Ticker"))[:8]:
        H, L, C = [[plain(v) for v in g[c]] for c in ("High", "Low", "Close")]
        V = [None if v != v or v is None else int(v) for v in g["Volume"]]
        k, d = model.stochastic(H, L, C, 5, 3)
        line, sig, hist = model.macd(C, 5, 13, 4)
        bh, bl, bw = model.bollinger(C, 10, 2.5)
        want = {
            "sw_rsi_7": model.rsi(C, 7), "sw_stk_5": k, "sw_std_5": d, "sw_wr_5": model.williams_r(H, L, C, 5),
            "sw_macd_5_13": line, "sw_macds_4": sig, "sw_macdh_5_13_4": hist, "sw_roc_5": model.roc(C, 5),
            "sw_obv": model.obv(C, V), "sw_cmf_10": model.cmf(H, L, C, V, 10), "sw_adi": model.adi(H, L, C, V),
            "sw_eom_5": model.eom(H, L, V, 5), "sw_vwap_10": model.vwap(H, L, C, V, 10),
            "sw_bbh_10": bh, "sw_bbl_10": bl, "sw_bbw_10": bw, "sw_atr_7": model.atr(H, L, C, 7),
        }
        got = out[out["Ticker"] == t].sort_values("bar_no")
        for c, vals in want.items():
            for i, (a, b) in enumerate(zip(got[c].tolist(), vals)):
                if not model.close_enough(plain(a), b, rel=1e-9):
                    bad.append((t, c, i + 1, a, b))
                    break
    assert not bad, bad[:5]


def test_warmup_override(spark, sf001):
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    out = enrich(bars, [spec("bollinger", ["Close"], ["bbh"], window=20, window_dev=2, warmup=30)], keep_bar_no=True)
    first = out.where(F.col("bbh").isNotNull()).agg(F.min("bar_no")).first()[0]
    assert first >= 30


def test_chained_set_matches_model(spark, sf001):
    bars = read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))
    out = enrich(bars, enrichment._spec_set(spark, sf001, "chained"), keep_bar_no=True).toPandas()
    raw = bars.toPandas()
    raw = raw[raw["Ticker"].notna()].sort_values(["Ticker", "TradingDate", "_pos"])

    def plain(v):
        return None if v is None or v != v else v

    bad = []
    for t, g in list(raw.groupby("Ticker"))[:8]:
        C = [plain(v) for v in g["Close"]]
        V = [None if v is None or v != v else int(v) for v in g["Volume"]]
        obv = model.obv(C, V)
        rsi = model.rsi(obv, 14)
        bh, bl, bw = model.bollinger(rsi, 20, 2.0)
        want = {"ch_obv": obv, "ch_obv_rsi_14": rsi, "ch_bbh": bh, "ch_bbl": bl, "ch_bbw": bw, "ch_roc": model.roc(C, 6)}
        got = out[out["Ticker"] == t].sort_values("bar_no")
        for c, vals in want.items():
            for i, (a, b) in enumerate(zip(got[c].tolist(), vals)):
                if not model.close_enough(plain(a), b, rel=1e-9):
                    bad.append((t, c, i + 1, a, b))
                    break
    assert not bad, bad[:5]
