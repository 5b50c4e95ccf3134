"""Queries against their plain-SQL statements, run by DuckDB over the same files."""

from __future__ import annotations

import pytest

from candela.plans import indicator_queries as iq
from compare import assert_same_rows, duck

KEYED = {
    "rsi_14": (iq.rsi_14, iq.RSI_14_SQL),
    "stochastic_14_3": (iq.stochastic_14_3, iq.STOCHASTIC_14_3_SQL),
    "williams_r_14": (iq.williams_r_14, iq.WILLIAMS_R_14_SQL),
    "roc_12": (iq.roc_12, iq.ROC_12_SQL),
    "obv": (iq.obv, iq.OBV_SQL),
    "cmf_20": (iq.cmf_20, iq.CMF_20_SQL),
    "adi": (iq.adi, iq.ADI_SQL),
    "eom_14": (iq.eom_14, iq.EOM_14_SQL),
    "vwap_20": (iq.vwap_20, iq.VWAP_20_SQL),
    "bollinger_20_2": (iq.bollinger_20_2, iq.BOLLINGER_20_2_SQL),
    "atr_14": (iq.atr_14, iq.ATR_14_SQL),
    "macd_12_26_9": (iq.macd_12_26_9, iq.MACD_12_26_9_SQL),
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_indicator_matches_sql(spark, sf001, name):
    fn, sql = KEYED[name]
    got = fn(spark, sf001).toPandas()
    want = duck(sf001).execute(sql).df()
    assert_same_rows(got, want, ["Ticker", "bar_no"], rel=1e-9)
