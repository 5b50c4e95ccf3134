"""Tickers against the market: their beta to an index, and a portfolio picked by momentum.

Both work on one row per ticker and day, so a window keyed on the ticker holds at
most as many rows as the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from candela.functions.columns import no_nan
from candela.operators.enrich import enrich
from candela.plans.signals import KEY, TIME, current_daily_bars
from candela.sources.bars import POS, read_bars, table_path
from candela.specs import DEFAULT_SPECS

ROC = "crma_ta_mom_c_roc_12d"


def _positive(name: str) -> F.Column:
    value = no_nan(F.col(name))
    return F.when(value > 0, value)


def index_closes(levels: DataFrame) -> DataFrame:
    """The last positive level of each calendar day; of equal times, the one last in the file."""
    good = levels.select(F.to_date(TIME).alias("day"), F.struct(TIME, POS).alias("at"), _positive("Close").alias("level"))
    return good.where(F.col("level").isNotNull()).groupBy("day").agg(F.max_by("level", "at").alias("level"))


def market_beta(bars: DataFrame, levels: DataFrame, days: int = 60) -> DataFrame:
    """Beta and correlation of each ticker's returns with the index over its last ``days`` returns.

    ``bars`` has one row per ticker and day. Bars without a positive close or on days
    without an index level are left out, and returns span such gaps.
    """
    series = Window.partitionBy(KEY).orderBy(TIME)
    recent = series.rowsBetween(1 - days, 0)
    own = bars.select(KEY, F.col(TIME).alias("day"), _positive("Close").alias("close")).where(F.col("close").isNotNull())
    rows = own.join(index_closes(levels), "day").withColumnRenamed("day", TIME)
    rows = rows.select(
        KEY,
        TIME,
        (F.col("close") / F.lag("close").over(series) - 1).alias("ticker_return"),
        (F.col("level") / F.lag("level").over(series) - 1).alias("index_return"),
    )
    whole = F.count("index_return").over(recent) == days
    moves = {c: F.min(c).over(recent) < F.max(c).over(recent) for c in ("ticker_return", "index_return")}
    together = F.covar_pop("ticker_return", "index_return").over(recent)
    beta = F.try_divide(together, F.var_pop("index_return").over(recent))
    # Windows are computed for every row, also where returns don't vary; corr() would fail there.
    corr = F.try_divide(together, F.stddev_pop("ticker_return").over(recent) * F.stddev_pop("index_return").over(recent))
    return rows.withColumns(
        {
            f"beta_{days}": F.when(whole & moves["index_return"], beta),
            f"corr_{days}": F.when(whole & moves["index_return"] & moves["ticker_return"], corr),
        }
    )


def market_beta_60(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How strongly each ticker moved with the index over its last 60 days."""
    return market_beta(current_daily_bars(spark, sf_dir), read_bars(spark, table_path(sf_dir, "index_levels")))


def momentum_portfolio(bars: DataFrame, rank_by: str) -> DataFrame:
    """Each month's return from holding last month's best tenth by ``rank_by``, against holding all tickers.

    ``bars`` has one row per ticker and day. A ticker takes part if it had a positive
    close and a rank in the month before; without a close in the month it returns 0.
    Tickers are ranked within a month and months are multiplied in order, so the
    largest sorts hold as many rows as there are tickers, or months.
    """
    close = _positive("Close")
    monthly = bars.groupBy(KEY, F.trunc(TIME, "month").alias("before")).agg(
        F.max_by(rank_by, TIME).alias("rank_by"), F.max_by(close, F.when(close.isNotNull(), F.col(TIME))).alias("close")
    )
    later = F.lead(F.struct("before", "close")).over(Window.partitionBy(KEY).orderBy("before"))
    month = F.add_months("before", 1)
    picks = monthly.withColumn("later", later).where(F.col("close").isNotNull() & F.col("rank_by").isNotNull()).select(
        KEY,
        month.alias("month"),
        "rank_by",
        F.coalesce(F.when(F.col("later.before") == month, F.col("later.close") / F.col("close") - 1), F.lit(0.0)).alias("growth"),
    )
    picks = picks.join(monthly.select(F.col("before").alias("month")).distinct(), "month", "left_semi")
    place = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("rank_by"), KEY))
    size = F.count(F.lit(1)).over(Window.partitionBy("month"))
    picks = picks.withColumn("held", place <= F.ceil(size / 10))
    by_month = picks.groupBy("month").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if("held").alias("held"),
        F.avg(F.when(F.col("held"), F.col("growth"))).alias("portfolio_return"),
        F.avg("growth").alias("market_return"),
    )
    return by_month.withColumn("equity", F.product(1 + F.col("portfolio_return")).over(Window.orderBy("month")))


def backtest_momentum_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Holding the tenth of all tickers with the highest rate of change, picked anew each month."""
    roc = [s for s in DEFAULT_SPECS if s.indicator == "roc"]
    return momentum_portfolio(enrich(current_daily_bars(spark, sf_dir), roc), ROC)


# Reference answers in plain SQL (DuckDB dialect, views named after the tables).

CURRENT_DAILY = """
daily AS (
  SELECT Ticker, TradingDate, CASE WHEN NOT isnan(Close) THEN Close END AS close
  FROM (SELECT *, row_number() OVER () AS pos FROM daily_bars) WHERE Ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Ticker, TradingDate ORDER BY pos DESC) = 1
)"""

MARKET_BETA_60_SQL = f"""
WITH {CURRENT_DAILY},
market AS (
  SELECT CAST(TradingDate AS DATE) AS day, max_by(Close, (TradingDate, pos)) AS level
  FROM (SELECT *, row_number() OVER () AS pos FROM index_levels) WHERE Close > 0 AND NOT isnan(Close) GROUP BY 1
),
steps AS (
  SELECT Ticker, TradingDate, close / lag(close) OVER w - 1 AS ticker_return, level / lag(level) OVER w - 1 AS index_return,
         row_number() OVER w AS number
  FROM daily JOIN market ON day = TradingDate WHERE close > 0 WINDOW w AS (PARTITION BY Ticker ORDER BY TradingDate)
)
SELECT Ticker, TradingDate, ticker_return, index_return,
       CASE WHEN number > 60 AND min(index_return) OVER r < max(index_return) OVER r
            THEN covar_pop(ticker_return, index_return) OVER r / var_pop(index_return) OVER r END AS beta_60,
       CASE WHEN number > 60 AND min(index_return) OVER r < max(index_return) OVER r
             AND min(ticker_return) OVER r < max(ticker_return) OVER r THEN corr(ticker_return, index_return) OVER r END AS corr_60
FROM steps WINDOW r AS (PARTITION BY Ticker ORDER BY TradingDate ROWS 59 PRECEDING)
"""

MOMENTUM_PORTFOLIO_SQL = f"""
WITH {CURRENT_DAILY},
ranked AS (
  SELECT *, (close - lag(close, 12) OVER w) / nullif(lag(close, 12) OVER w, 0) * 100 AS roc
  FROM daily WINDOW w AS (PARTITION BY Ticker ORDER BY TradingDate)
),
monthly AS (
  SELECT Ticker, date_trunc('month', TradingDate) AS month, arg_max_null(roc, TradingDate) AS roc,
         max_by(close, TradingDate) FILTER (WHERE close > 0) AS close
  FROM ranked GROUP BY 1, 2
),
picks AS (
  SELECT p.Ticker, p.month + INTERVAL 1 MONTH AS month, p.roc, coalesce(m.close / p.close - 1, 0) AS growth
  FROM monthly p LEFT JOIN monthly m ON m.Ticker = p.Ticker AND m.month = p.month + INTERVAL 1 MONTH
  WHERE p.close IS NOT NULL AND p.roc IS NOT NULL AND p.month + INTERVAL 1 MONTH IN (SELECT month FROM monthly)
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY roc DESC, Ticker) <= ceil(count(*) OVER (PARTITION BY month) / 10.0) AS held
  FROM picks
),
returns AS (
  SELECT CAST(month AS DATE) AS month, count(*) AS candidates, count(*) FILTER (WHERE held) AS held,
         avg(growth) FILTER (WHERE held) AS portfolio_return, avg(growth) AS market_return
  FROM placed GROUP BY 1
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS equity FROM returns
"""
