"""Beta, the momentum portfolio and the event study against plain SQL."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest

from candela.plans.portfolio import MARKET_BETA_60_SQL, MOMENTUM_PORTFOLIO_SQL, backtest_momentum_portfolio, market_beta, market_beta_60
from candela.plans.studies import BAND_STUDY_SQL, signal_event_study
from compare import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    ("query", "sql", "key"),
    [(market_beta_60, MARKET_BETA_60_SQL, ["Ticker", "TradingDate"]), (backtest_momentum_portfolio, MOMENTUM_PORTFOLIO_SQL, ["month"])],
)
def test_matches_sql(spark, data_dir, tables, query, sql, key):
    folder = os.path.join(data_dir, tables)
    assert_same_rows(query(spark, folder).toPandas(), duck(folder).execute(sql).df(), key, rel=1e-6)


def test_closes_that_do_not_move(spark):
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(9)]
    bars = spark.createDataFrame([("FLAT", day, 5.0) for day in days], "Ticker string, TradingDate date, Close double")
    levels = spark.createDataFrame([(day, 100.0 + i % 3, i) for i, day in enumerate(days)], "TradingDate date, Close double, _pos long")
    last = market_beta(bars, levels, days=5).orderBy("TradingDate").collect()[-1]
    assert last.beta_5 == 0 and last.corr_5 is None


def test_event_study(spark, sf001):
    got = signal_event_study(spark, sf001).toPandas()
    assert len(got) == 21 and set(got.horizon) == {1, 5, 20}
    bands = got[got.signal.isin(["all", "band_above", "band_below"])]
    assert_same_rows(bands, duck(sf001).execute(BAND_STUDY_SQL).df(), ["signal", "horizon"], rel=1e-6)
    assert (got.events > 0).all() and got.share_up.between(0, 1).all()
