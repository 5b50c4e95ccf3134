"""Indicators over running totals that no trailing window gives at a fair price.

A long weighted window costs as much per bar as a short one, and products with
conditional steps run on across chunks. Everything is a Spark window over
(series, chunk), so a ticker of any length spreads over many tasks; what a chunk
needs to know of earlier ones comes from a table with a row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from candela.functions.columns import as_number
from candela.operators.sequence import BAR, CHUNK, CTX, DEFAULT_CHUNK_ROWS, NROWS, chunk_layout, group_cols, sequence_bars, series_window
from candela.sources.bars import POS, with_position


def _numbered(bars: DataFrame, key: str, order: tuple[str, ...], chunk_rows: int, lookback: int) -> tuple[DataFrame, bool]:
    """Chunked bars, and whether a series spans several chunks."""
    numbered, longest = sequence_bars(with_position(bars).where(F.col(key).isNotNull()), key, list(order), POS, chunk_rows)
    return chunk_layout(numbered, chunk_rows, lookback), longest > chunk_rows


def weighted_moving_averages(bars: DataFrame, windows: dict[str, int], column: str = "Close", key: str = "Ticker", order: tuple[str, ...] = ("TradingDate",), chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add linearly weighted averages; the current bar weighs ``n``, the oldest of the window 1.

    ``windows`` maps output columns to their ``n``. A value is NULL for the first
    ``n - 1`` bars of a series and where the window has a missing value. Also
    adds ``bar_no``. Rows without a key are dropped.

    A series is cut into blocks of ``n`` bars. A window is then the end of one
    block and the start of the next, and both are running sums: the cost per bar
    doesn't grow with ``n``, and no large totals cancel out.
    """
    lookback = 2 * max(windows.values())
    chunk_rows = max(chunk_rows, 4 * lookback)
    rows, _ = _numbered(bars, key, order, chunk_rows, lookback)
    rows = rows.withColumn("_x", as_number(bars, column))
    series, value = series_window(key), F.coalesce("_x", F.lit(0.0))
    for name, n in windows.items():
        place = (F.col(BAR) - 1) % n
        block = Window.partitionBy(*group_cols(key), F.floor((F.col(BAR) - 1) / n)).orderBy(BAR)
        so_far, whole = block.rowsBetween(Window.unboundedPreceding, 0), block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        terms = {"sum": value, "placed": place * value, "known": F.col("_x").isNotNull().cast("long")}
        rows = rows.withColumns({f"_{t}": F.sum(v).over(so_far) for t, v in terms.items()} | {f"_all_{t}": F.sum(v).over(whole) for t, v in terms.items()})
        rest = {t: F.coalesce(F.lag(F.col(f"_all_{t}") - F.col(f"_{t}"), n).over(series), F.lit(0)) for t in terms}
        total = (rest["placed"] - place * rest["sum"]) + ((n - place) * F.col("_sum") + F.col("_placed"))
        full = (F.col(BAR) >= n) & (rest["known"] + F.col("_known") == n)
        rows = rows.withColumn(name, F.when(full, total / (n * (n + 1) / 2))).drop(*[f"_{t}" for t in terms], *[f"_all_{t}" for t in terms])
    return rows.where(~F.col(CTX)).drop("_x", CTX, CHUNK, NROWS)


def negative_volume_index(bars: DataFrame, name: str = "nvi", start: float = 1000.0, key: str = "Ticker", order: tuple[str, ...] = ("TradingDate",), chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add the index that follows the close only on bars with less volume than the bar before.

    There it changes in the ratio of the close to the latest positive close
    before; where one of them or a volume is missing, or the close isn't
    positive, it stays. Also adds ``bar_no``. Rows without a key are dropped.
    """
    rows, several = _numbered(bars, key, order, chunk_rows, 1)
    close = as_number(bars, "Close")
    series, chunk = series_window(key), group_cols(key)
    before, so_far = series.rowsBetween(Window.unboundedPreceding, -1), series.rowsBetween(Window.unboundedPreceding, 0)
    earlier_chunks = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_close", F.when(close > 0, close)).withColumn("_volume", as_number(bars, "Volume"))
    rows = rows.withColumns({"_last": F.last("_close", ignorenulls=True).over(before), "_less": F.col("_volume") < F.lag("_volume").over(series)})
    if several:
        known = F.max_by("_close", F.when(F.col("_close").isNotNull(), F.col(BAR)))
        lasts = rows.where(~F.col(CTX)).groupBy(*chunk).agg(known.alias("_known"))
        lasts = lasts.select(*chunk, F.last("_known", ignorenulls=True).over(earlier_chunks).alias("_carried"))
        rows = rows.join(lasts, chunk).withColumn("_last", F.coalesce("_last", "_carried")).drop("_carried")
    step = F.when(~F.col(CTX) & F.col("_less"), F.col("_close") / F.col("_last"))
    rows = rows.withColumn("_step", F.coalesce(step, F.lit(1.0))).withColumn(name, F.lit(start) * F.product("_step").over(so_far))
    if several:
        steps = rows.groupBy(*chunk).agg(F.product("_step").alias("_steps"))
        steps = steps.select(*chunk, F.coalesce(F.product("_steps").over(earlier_chunks), F.lit(1.0)).alias("_so_far"))
        rows = rows.join(steps, chunk).withColumn(name, F.col(name) * F.col("_so_far")).drop("_so_far")
    return rows.where(~F.col(CTX)).drop("_close", "_volume", "_last", "_less", "_step", CTX, CHUNK, NROWS)
