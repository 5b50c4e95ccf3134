"""Missing market days against plain SQL, and on a few rows."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import pytest

from candela.plans.coverage import TRADING_GAP_REPORT_SQL, trading_gap_report, trading_gaps


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_gaps_match_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW daily_bars AS SELECT * FROM '{folder}/daily_bars.parquet'")
        want = db.execute(TRADING_GAP_REPORT_SQL).fetchall()
    got = [tuple(r) for r in trading_gap_report(spark, folder).collect()]
    assert want and sorted(map(str, got)) == sorted(map(str, want))


def test_days_without_any_bar_are_no_gap(spark):
    day = lambda d: date(2024, 1, d)
    rows = [("a", day(1)), ("a", day(1)), ("a", day(8)), ("b", day(1)), ("b", day(2)), ("b", day(5)), ("b", day(8)), (None, day(3)), ("c", day(9))]
    got = trading_gaps(spark.createDataFrame(rows, "Ticker string, TradingDate date")).collect()
    assert [tuple(r) for r in got] == [("a", day(2), day(5), 2, day(1), day(8))]
