"""Laws of the enrichment: order, partitioning and other tickers change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from candela.operators.enrich import enrich
from candela.sources.bars import read_bars
from candela.specs import DEFAULT_CODES
from compare import assert_same_rows


def _bars(spark, sf001):
    return read_bars(spark, os.path.join(sf001, "daily_bars.parquet"))


def test_shuffled_and_repartitioned_input_gives_same_values(spark, sf001):
    bars = _bars(spark, sf001)
    base = enrich(bars, keep_bar_no=True).toPandas()
    shuffled = bars.repartition(5, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    again = enrich(shuffled, keep_bar_no=True, partitions=3).toPandas()
    assert_same_rows(again[base.columns], base, ["Ticker", "bar_no"])


def test_other_tickers_do_not_matter(spark, sf001):
    bars = _bars(spark, sf001)
    one = bars.where(F.col("Ticker").isNotNull()).select("Ticker").distinct().orderBy("Ticker").first()["Ticker"]
    alone = enrich(bars.where(F.col("Ticker") == one), keep_bar_no=True).toPandas()
    full = enrich(bars, keep_bar_no=True).where(F.col("Ticker") == one).toPandas()
    assert_same_rows(alone.drop(columns=["_series_rows"]), full.drop(columns=["_series_rows"]), ["bar_no"])


def test_appending_later_bars_keeps_earlier_rows(spark, sf001):
    bars = _bars(spark, sf001)
    cut = F.lit("2026-03-01").cast("date")
    early = enrich(bars.where(F.col("TradingDate") < cut), keep_bar_no=True).drop("_series_rows").toPandas()
    full = enrich(bars, keep_bar_no=True).where(F.col("TradingDate") < cut).drop("_series_rows").toPandas()
    assert_same_rows(early, full, ["Ticker", "bar_no"])


def test_bounds_and_identities(spark, sf001):
    out = enrich(_bars(spark, sf001))
    rsi, k, wr = "crma_ta_mom_c_rsi_14d", "crma_ta_mom_c_stochk_14d", "crma_ta_mom_c_wr_14d"
    bad_rsi = out.where((F.col(rsi) < 0) | (F.col(rsi) > 100)).count()
    bad_wr = out.where(F.abs(F.col(wr) - (F.col(k) - 100)) > 1e-9).count()
    assert bad_rsi == 0 and bad_wr == 0


def test_null_tickers_dropped_and_rows_kept(spark, sf001):
    bars = _bars(spark, sf001)
    out = enrich(bars)
    assert out.count() == bars.where(F.col("Ticker").isNotNull()).count()
    assert out.columns[: len(bars.columns) - 1] == [c for c in bars.columns if c != "_pos"]
    assert out.columns[-17:] == list(DEFAULT_CODES)


def test_empty_input_keeps_full_schema(spark, sf001):
    bars = _bars(spark, sf001).where(F.lit(False))
    out = enrich(bars)
    assert out.count() == 0 and out.columns[-17:] == list(DEFAULT_CODES)


def test_plan_windows_over_bars_are_keyed_on_chunks(spark, sf001):
    """Every window ordered by bar position is partitioned by (ticker, chunk), never the ticker alone."""
    plan = enrich(_bars(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    specs = [part.split("specifiedwindowframe")[0] for part in plan.split("windowspecdefinition(")[1:]]
    over_bars = [sp for sp in specs if "bar_no" in sp]
    assert over_bars and all("_chunk" in sp for sp in over_bars)


def test_enriching_an_enriched_table_overwrites_in_place(spark, sf001):
    once = enrich(_bars(spark, sf001))
    twice = enrich(once)
    assert twice.columns == once.columns
    assert_same_rows(twice.toPandas(), once.toPandas(), ["Ticker", "TradingDate", "Close", "Volume", *DEFAULT_CODES[:1]])
