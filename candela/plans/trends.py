"""Trend indicators beyond the default set, for every one-second bar of every ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candela.operators.running import negative_volume_index as add_nvi, weighted_moving_averages
from candela.operators.sequence import BAR, DEFAULT_CHUNK_ROWS, sequence_bars
from candela.operators.user_series import ParabolicSar, SeriesIndicator, add_series_indicators
from candela.sources.bars import POS, read_bars, table_path

KEY, TIME = "Ticker", "TradingDate"


def _second_bars(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    return read_bars(spark, table_path(sf_dir, "second_bars")).select(KEY, TIME, *columns, POS)


def weighted_moving_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linearly weighted averages of the close over 20 and 2,000 bars."""
    bars = _second_bars(spark, sf_dir, "Close")
    return weighted_moving_averages(bars, {"wma_20": 20, "wma_2000": 2000}).select(KEY, TIME, BAR, "wma_20", "wma_2000")


def negative_volume_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The index that follows the price only on bars with falling volume."""
    return add_nvi(_second_bars(spark, sf_dir, "Close", "Volume")).select(KEY, TIME, BAR, "nvi")


def parabolic_sar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The trailing stop and the trend that it follows, up or down."""
    bars = _second_bars(spark, sf_dir, "High", "Low", "Close").where(F.col(KEY).isNotNull())
    numbered, _ = sequence_bars(bars, KEY, [TIME], POS, DEFAULT_CHUNK_ROWS)
    prices = ("High", "Low", "Close")
    both = [SeriesIndicator("sar", prices, ParabolicSar), SeriesIndicator("side", prices, lambda: ParabolicSar(side=True))]
    trend = F.when(F.col("side") > 0, "up").when(F.col("side") < 0, "down")
    return add_series_indicators(numbered, both, KEY, (BAR,)).select(KEY, TIME, BAR, "sar", trend.alias("trend"))
