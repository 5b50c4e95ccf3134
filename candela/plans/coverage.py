"""Market days on which a ticker has no bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from candela.sources.bars import read_bars, table_path

KEY, TIME = "Ticker", "TradingDate"


def trading_gaps(bars: DataFrame) -> DataFrame:
    """Every longest run of market days between a ticker's first and last bar on which it has none.

    Market days are the days on which any ticker has a bar. Only their calendar is
    sorted in one task; its length is bound by the years that the bars cover.
    """
    days = bars.where(F.col(KEY).isNotNull()).select(KEY, TIME).distinct()
    by_day = Window.orderBy(TIME)
    calendar = days.select(TIME).distinct().select(
        TIME, F.row_number().over(by_day).alias("number"), F.lag(TIME).over(by_day).alias("day_before"), F.lead(TIME).over(by_day).alias("day_after")
    )
    last = F.lag(F.struct(TIME, "number", "day_after")).over(Window.partitionBy(KEY).orderBy(TIME))
    rows = days.join(calendar, TIME).withColumn("last", last)
    return rows.where(F.col("number") - F.col("last.number") > 1).select(
        KEY,
        F.col("last.day_after").alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        (F.col("number") - F.col("last.number") - 1).cast("long").alias("missing_days"),
        F.col(f"last.{TIME}").alias("last_bar"),
        F.col(TIME).alias("next_bar"),
    )


def trading_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gaps in the daily bars, to be filled or known before enrichment: indicators count bars, not days."""
    return trading_gaps(read_bars(spark, table_path(sf_dir, "daily_bars")))


TRADING_GAP_REPORT_SQL = """
WITH days AS (SELECT DISTINCT Ticker, TradingDate AS day FROM daily_bars WHERE Ticker IS NOT NULL),
market AS (SELECT DISTINCT day FROM days),
steps AS (SELECT Ticker, day AS last_bar, lead(day) OVER (PARTITION BY Ticker ORDER BY day) AS next_bar FROM days)
SELECT Ticker, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days, last_bar, next_bar
FROM steps JOIN market ON day > last_bar AND day < next_bar
GROUP BY Ticker, last_bar, next_bar
"""
