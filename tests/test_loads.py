"""Monthly loads: appended whole, repeatable, and corrected from the changed month on."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from candela.operators.enrich import enrich
from candela.plans.loads import append_load, correct_loads, months, of_month, read_loads
from candela.sources.bars import read_bars
from compare import assert_same_rows


def _files(table, month):
    return sorted(os.listdir(f"{table}/load_month={month}"))


def test_loads_and_corrections_equal_one_run(spark, data_dir, scratch):
    bars = read_bars(spark, os.path.join(data_dir, "sf0.001", "daily_bars.parquet")).drop("Meta")
    found = months(bars)[:3]
    bars = bars.where(F.trunc("TradingDate", "month") <= found[-1])
    table = f"{scratch}/table"
    for month in (found[0], found[2]):
        append_load(of_month(bars, month), table, month)
    with pytest.raises(ValueError, match="comes before"):
        append_load(of_month(bars, found[1]), table, found[1])

    # A day of the second month comes late: the third month is computed again, the first one's files stay.
    table = f"{scratch}/corrected"
    day = of_month(bars, found[1]).agg(F.min("TradingDate")).first()[0]
    late = F.col("TradingDate") == day
    for month in found:
        append_load(of_month(bars.where(~late), month), table, month)
    first = _files(table, found[0])
    append_load(of_month(bars, found[0]), table, found[0])
    correct_loads(bars, table, day)
    assert _files(table, found[0]) == first
    assert_same_rows(read_loads(spark, table).drop("load_month").toPandas(), enrich(bars).toPandas(), rel=1e-7)
