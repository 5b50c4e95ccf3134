"""Hand-built ramp, flat and zigzag series with values worked out from the definitions."""

from __future__ import annotations

import datetime

import pytest

from candela.operators.enrich import enrich

D0 = datetime.date(2025, 1, 1)


def _series(spark):
    rows = []
    for i in range(1, 41):
        day = D0 + datetime.timedelta(days=i)
        c = 100.0 + i
        rows.append(("RAMP", day, c, c + 1, c - 3, c, 1000))
        rows.append(("FLAT", day, 50.0, 50.0, 50.0, 50.0, 1000))
        z = 10.0 if i % 2 else 12.0
        rows.append(("ZIG", day, z, z + 1, z - 1, z, 100 * i))
    schema = "Ticker string, TradingDate date, Open double, High double, Low double, Close double, Volume bigint"
    return spark.createDataFrame(rows, schema)


EXPECTED_ROW_40 = {
    "RAMP": {
        "crma_ta_mom_c_rsi_14d": 100.0,
        "crma_ta_mom_c_stochk_14d": 94.117647,
        "crma_ta_mom_c_stochd_14d": 94.117647,
        "crma_ta_mom_c_wr_14d": -5.882353,
        "crma_ta_mom_c_macd_12_26": 6.386727,
        "crma_ta_mom_c_macds_9d": 6.143887,
        "crma_ta_mom_c_macdh_12_26_9": 0.242840,
        "crma_ta_mom_c_roc_12d": 9.375,
        "crma_ta_vol_c_obv": 40000,
        "crma_ta_vol_cmf_20d": 0.5,
        "crma_ta_vol_adi": 20000.0,
        "crma_ta_vol_eom_14d": 400000.0,
        "crma_ta_vol_vwap_20d": 129.833333,
        "crma_ta_vlt_c_bbh_20d": 142.032563,
        "crma_ta_vlt_c_bbl_20d": 118.967437,
        "crma_ta_vlt_c_bbw_20d": 17.674425,
        "crma_ta_vlt_c_atr_14d": 4.0,
    },
    "FLAT": {
        "crma_ta_mom_c_rsi_14d": 100.0,
        "crma_ta_mom_c_stochk_14d": None,
        "crma_ta_mom_c_stochd_14d": None,
        "crma_ta_mom_c_wr_14d": None,
        "crma_ta_mom_c_macd_12_26": 0.0,
        "crma_ta_mom_c_roc_12d": 0.0,
        "crma_ta_vol_c_obv": 40000,
        "crma_ta_vol_cmf_20d": 0.0,
        "crma_ta_vol_adi": 0.0,
        "crma_ta_vol_vwap_20d": 50.0,
        "crma_ta_vlt_c_bbw_20d": 0.0,
        "crma_ta_vlt_c_atr_14d": 0.0,
    },
    "ZIG": {
        "crma_ta_mom_c_rsi_14d": 52.069754,
        "crma_ta_mom_c_stochk_14d": 75.0,
        "crma_ta_mom_c_stochd_14d": 58.333333,
        "crma_ta_mom_c_wr_14d": -25.0,
        "crma_ta_mom_c_macd_12_26": 0.091316,
        "crma_ta_mom_c_macds_9d": 0.070803,
        "crma_ta_mom_c_macdh_12_26_9": 0.020512,
        "crma_ta_mom_c_roc_12d": 0.0,
        "crma_ta_vol_c_obv": 2200,
        "crma_ta_vol_vwap_20d": 11.016393,
        "crma_ta_vlt_c_bbh_20d": 13.0,
        "crma_ta_vlt_c_bbl_20d": 9.0,
        "crma_ta_vlt_c_bbw_20d": 36.363636,
        "crma_ta_vlt_c_atr_14d": 2.989599,
    },
}


@pytest.mark.parametrize("chunk_rows", [1 << 20, 16])
def test_row_40_values(spark, chunk_rows):
    out = enrich(_series(spark), keep_bar_no=True, chunk_rows=chunk_rows).where("bar_no = 40").collect()
    got = {r["Ticker"]: r.asDict() for r in out}
    for ticker, expected in EXPECTED_ROW_40.items():
        for col, want in expected.items():
            have = got[ticker][col]
            if want is None:
                assert have is None, (ticker, col, have)
            else:
                assert have == pytest.approx(want, abs=5e-6), (ticker, col, have, want)


def test_warmup_rows_are_blank(spark):
    out = enrich(_series(spark), keep_bar_no=True).where("Ticker = 'RAMP'").orderBy("bar_no").collect()
    first = {c: next((r["bar_no"] for r in out if r[c] is not None), None) for c in out[0].asDict() if c.startswith("crma_")}
    assert first["crma_ta_mom_c_rsi_14d"] == 14
    assert first["crma_ta_mom_c_stochd_14d"] == 16
    assert first["crma_ta_mom_c_macd_12_26"] == 26
    assert first["crma_ta_mom_c_macds_9d"] == 34
    assert first["crma_ta_mom_c_roc_12d"] == 13
    assert first["crma_ta_vol_c_obv"] == 1
    assert first["crma_ta_vol_eom_14d"] == 14
    assert first["crma_ta_vlt_c_atr_14d"] == 14
