"""What prices did after the indicators' trading signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from candela.functions.columns import no_nan
from candela.operators.enrich import enrich
from candela.plans.portfolio import CURRENT_DAILY
from candela.plans.signals import HISTOGRAM, KEY, TIME, current_daily_bars
from candela.specs import DEFAULT_SPECS

RSI, UPPER, LOWER = "crma_ta_mom_c_rsi_14d", "crma_ta_vlt_c_bbh_20d", "crma_ta_vlt_c_bbl_20d"
HORIZONS = (1, 5, 20)


def event_study(bars: DataFrame, signals: dict[str, F.Column], horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Per signal and horizon, the mean return after it and the share of rises.

    ``bars`` has one row per ticker and day; ``signals`` are conditions over its columns.
    A return counts if the close on the signal's bar and that many bars later are
    positive. Every signal has a row for every horizon, also without events. The
    bars are read once and only sums leave a partition.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    close = no_nan(F.col("Close"))
    ahead = {f"_after_{k}": F.lead(close, k).over(series) for k in horizons}
    rows = bars.withColumns({**ahead, **{f"_is_{name}": when for name, when in signals.items()}})
    found = []
    for name in signals:
        for k in horizons:
            later = F.col(f"_after_{k}")
            growth = F.when(F.col(f"_is_{name}") & (close > 0) & (later > 0), later / close - 1)
            found += [F.count(growth).alias(f"{name}_{k}_n"), F.avg(growth).alias(f"{name}_{k}_mean"), F.avg((growth > 0).cast("double")).alias(f"{name}_{k}_up")]
    lines = [
        F.struct(
            F.lit(name).alias("signal"),
            F.lit(k).alias("horizon"),
            F.col(f"{name}_{k}_n").alias("events"),
            F.col(f"{name}_{k}_mean").alias("mean_return"),
            F.col(f"{name}_{k}_up").alias("share_up"),
        )
        for name in signals
        for k in horizons
    ]
    return rows.agg(*found).select(F.inline(F.array(*lines)))


def signal_event_study(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closes 1, 5 and 20 bars after MACD crossings, band breaks and extreme RSI, beside those after every bar."""
    used = [s for s in DEFAULT_SPECS if s.indicator in ("rsi", "macd", "bollinger")]
    series = Window.partitionBy(KEY).orderBy(TIME)
    bars = enrich(current_daily_bars(spark, sf_dir), used).withColumns({"_rsi": F.lag(RSI).over(series), "_hist": F.lag(HISTOGRAM).over(series)})
    close = no_nan(F.col("Close"))
    signals = {
        "macd_up": (F.col("_hist") < 0) & (F.col(HISTOGRAM) >= 0),
        "macd_down": (F.col("_hist") >= 0) & (F.col(HISTOGRAM) < 0),
        "band_above": close > F.col(UPPER),
        "band_below": close < F.col(LOWER),
        "rsi_low": (F.col("_rsi") >= 30) & (F.col(RSI) < 30),
        "rsi_high": (F.col("_rsi") <= 70) & (F.col(RSI) > 70),
        "all": F.lit(True),
    }
    return event_study(bars, signals)


# The part of the study that plain SQL states briefly: closes after band breaks and after every bar.
BAND_STUDY_SQL = f"""
WITH {CURRENT_DAILY},
bands AS (
  SELECT *, row_number() OVER w AS bar, count(close) OVER r AS n, avg(close) OVER r AS mid, stddev_pop(close) OVER r AS sd,
         [lead(close, 1) OVER w, lead(close, 5) OVER w, lead(close, 20) OVER w] AS later
  FROM daily WINDOW w AS (PARTITION BY Ticker ORDER BY TradingDate), r AS (PARTITION BY Ticker ORDER BY TradingDate ROWS 19 PRECEDING)
),
events AS (
  SELECT 'all' AS signal, close, later FROM bands
  UNION ALL SELECT 'band_above', close, later FROM bands WHERE n = 20 AND close > mid + 2 * sd
  UNION ALL SELECT 'band_below', close, later FROM bands WHERE n = 20 AND close < mid - 2 * sd
),
returns AS (
  SELECT signal, [1, 5, 20][i] AS horizon, later[i] / close - 1 AS growth
  FROM events, (SELECT unnest([1, 2, 3]) AS i) WHERE close > 0 AND later[i] > 0
)
SELECT signal, horizon, count(*) AS events, avg(growth) AS mean_return, avg(CAST(growth > 0 AS DOUBLE)) AS share_up
FROM returns GROUP BY 1, 2
"""
