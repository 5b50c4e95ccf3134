"""Trading signals: a backtest of the MACD rule, and daily bars beside their weekly trend.

Both work on one row per ticker and day. A series then has at most as many rows
as the calendar has days, so windows keyed on the ticker stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from candela.functions.columns import no_nan
from candela.operators.cleaning import latest_versions, resample
from candela.operators.enrich import enrich
from candela.sources.bars import POS, read_bars, table_path
from candela.specs import DEFAULT_CODES, DEFAULT_SPECS

KEY, TIME = "Ticker", "TradingDate"
HISTOGRAM = "crma_ta_mom_c_macdh_12_26_9"


def current_daily_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last delivered row of every ticker and day."""
    return latest_versions(read_bars(spark, table_path(sf_dir, "daily_bars")), version_col=POS)


def backtest(bars: DataFrame, signal: str) -> DataFrame:
    """Per ticker, the growth from holding it after bars whose ``signal`` is above 0.

    Needs one row per ticker and day. A bar whose close is missing or not
    positive changes nothing; the next one is compared with the last good close.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    close = no_nan(F.col("Close"))
    rows = bars.select(KEY, TIME, F.when(close > 0, close).alias("close"), F.coalesce(F.lag(signal).over(series) > 0, F.lit(False)).alias("held"))
    rows = rows.withColumns(
        {
            "growth": F.coalesce(F.col("close") / F.last("close", ignorenulls=True).over(before), F.lit(1.0)),
            "entry": F.col("held") & ~F.coalesce(F.lag("held").over(series), F.lit(False)),
        }
    )
    rows = rows.withColumns(
        {
            "equity": F.coalesce(F.product(F.when(F.col("held"), F.col("growth"))).over(so_far), F.lit(1.0)),
            "holding": F.product("growth").over(so_far),
        }
    )
    rows = rows.withColumn("peak", F.greatest(F.lit(1.0), F.max("equity").over(so_far)))
    return rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if("held").alias("held_bars"),
        F.count_if("entry").alias("entries"),
        F.max_by("equity", TIME).alias("strategy_growth"),
        F.max_by("holding", TIME).alias("hold_growth"),
        F.max(1 - F.col("equity") / F.col("peak")).alias("max_drawdown"),
    )


def backtest_macd_strategy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holding each stock while its MACD histogram is positive, against always holding it."""
    macd = [s for s in DEFAULT_SPECS if s.indicator == "macd"]
    return backtest(enrich(current_daily_bars(spark, sf_dir), macd), HISTOGRAM)


def with_weekly_trend(daily: DataFrame) -> DataFrame:
    """Daily indicators, and under ``wk_`` those of the last week completed before the bar's own."""
    weekly = enrich(resample(daily, "week"))
    earlier = F.lag(F.struct(F.col(TIME).alias("week_start"), *DEFAULT_CODES)).over(Window.partitionBy(KEY).orderBy(TIME))
    trend = weekly.select(KEY, F.col(TIME).alias("week"), earlier.alias("trend"))
    rows = enrich(daily).withColumn("week", F.trunc(TIME, "week")).join(trend, [KEY, "week"], "left")
    return rows.select(
        KEY,
        TIME,
        no_nan(F.col("Close")).alias("Close"),
        *DEFAULT_CODES,
        "trend.week_start",
        *[F.col(f"trend.{c}").alias(f"wk_{c}") for c in DEFAULT_CODES],
    )


def enrich_multi_timeframe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily bars with daily indicators and those of the last completed week."""
    return with_weekly_trend(current_daily_bars(spark, sf_dir))
