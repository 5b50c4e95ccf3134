"""Enrichment in loads equals one run over all bars."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.operators.enrich import enrich
from candela.operators.onwards import enrich_onwards
from candela.sources.bars import read_bars
from candela.specs import DEFAULT_SPECS, spec
from compare import assert_same_rows


@pytest.mark.parametrize(("tables", "chunk_rows"), [("sf0.001", 1 << 20), ("sf0.001", 90), ("odd", 1 << 20)])
def test_loads_equal_one_run(spark, data_dir, scratch, tables, chunk_rows):
    bars = read_bars(spark, os.path.join(data_dir, tables, "daily_bars.parquet")).drop("Meta").where("Ticker IS NOT NULL")
    cuts = ["2025-01-01", "2025-01-15", "2025-06-01", "2025-06-03", "2026-02-01", "2027-01-01"]
    states, loads = None, []
    for start, end in zip(cuts, cuts[1:]):
        rows, states = enrich_onwards(bars.where((F.col("TradingDate") >= start) & (F.col("TradingDate") < end)), states, chunk_rows=chunk_rows)
        loads.append(rows.toPandas())
        states.write.parquet(f"{scratch}/{end}")
        states = spark.read.parquet(f"{scratch}/{end}")
    assert_same_rows(pd.concat(loads), enrich(bars).toPandas(), rel=1e-7)
    sizes = states.select("bars", F.size("tail").alias("kept")).collect()
    assert sum(r.bars for r in sizes) == bars.count() and max(r.kept for r in sizes) < 30


def test_specs_on_outputs_are_refused(spark, data_dir):
    bars = read_bars(spark, os.path.join(data_dir, "sf0.001", "daily_bars.parquet"))
    chained = [*DEFAULT_SPECS[:1], spec("sma", ["crma_ta_mom_c_rsi_14d"], "smooth_rsi", window=3)]
    with pytest.raises(ValueError, match="continued"):
        enrich_onwards(bars, specs=chained)
