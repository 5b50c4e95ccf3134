"""Raw-bar hygiene: current versions, validation, quarantine, resampling, delivery delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from candela.functions.columns import no_nan
from candela.operators.sequence import CHUNK, CTX, NROWS, chunk_layout, last_chunk, sequence_bars, series_window

PRICES = ("Open", "High", "Low", "Close")

# Validation checks in the order they are applied; a row's reason is the first that fails.
CHECK_ORDER = ("null_ticker", "missing_price", "missing_volume", "high_below_low", "nonpositive_close")


def _num(c: str):
    return no_nan(F.col(c))


def latest_versions(
    df: DataFrame, key: str = "Ticker", time_col: str = "TradingDate", version_col: str = "ReceivedAt", pos: str = "_pos"
) -> DataFrame:
    """One row per (key, time): the version delivered last; NULL keys dropped.

    Delivery order is the version column, then the position ``pos`` when the
    frame has one (a later position was delivered later). ``max_by`` combines
    map-side, so a key with many redeliveries never gathers in one task.
    Columns pass through unchanged (NaN stays NaN); ``pos`` is dropped.
    """
    cols = [c for c in df.columns if c != pos]
    rest = [c for c in cols if c not in (key, time_col)]
    order = F.struct(F.col(version_col), F.col(pos)) if pos in df.columns else F.col(version_col)
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, time_col)
        .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), order).alias("_v"))
    )
    return picked.select(key, time_col, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*cols)


def quarantine_reason(df: DataFrame, key: str = "Ticker") -> DataFrame:
    """Add ``reason``: the first failing validation check, NULL for a usable bar."""
    missing_price = F.lit(False)
    for c in PRICES:
        missing_price = missing_price | _num(c).isNull()
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_ticker"))
        .when(missing_price, F.lit("missing_price"))
        .when(F.col("Volume").isNull(), F.lit("missing_volume"))
        .when(_num("High") < _num("Low"), F.lit("high_below_low"))
        .when(_num("Close") <= 0, F.lit("nonpositive_close"))
    )
    return df.withColumn("reason", reason)


def quality_report(df: DataFrame, key: str = "Ticker", time_col: str = "TradingDate") -> DataFrame:
    """Per key (NULL key included) counts of suspect rows.

    Rows are gathered by key and time, then counted per distinct row, per time and per
    key. So a key with many rows spreads over many tasks, and no row is held twice.
    """
    clean = df.select(*[(no_nan(F.col(c)).alias(c) if c in PRICES else F.col(c)) for c in df.columns])
    H, L, C, V = F.col("High"), F.col("Low"), F.col("Close"), F.col("Volume")
    missing_price = F.lit(False)
    for c in PRICES:
        missing_price = missing_price | F.col(c).isNull()
    suspect = {
        "missing_price": missing_price,
        "missing_volume": V.isNull(),
        "zero_volume": V == 0,
        "high_below_low": H < L,
        "close_outside": (H >= L) & ((C < L) | (C > H)),
        "nonpositive_close": C <= 0,
    }

    def totals(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    distinct = clean.repartition(key, time_col).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows"))
    distinct = distinct.withColumns({name: F.when(found, F.col("rows")).otherwise(0) for name, found in suspect.items()})
    distinct = distinct.withColumn("exact_repeats", F.col("rows") - 1)
    times = distinct.groupBy(key, time_col).agg(*totals("rows", "exact_repeats", *suspect))
    return times.groupBy(key).agg(
        *totals("rows", "exact_repeats"), (F.sum("rows") - F.count(time_col)).alias("repeated_keys"), *totals(*suspect)
    )


def _period_start(df: DataFrame, unit: str, time_col: str) -> Column:
    """Start of the minute or other unit; times without a zone never pass through the session's."""
    t = F.col(time_col)
    if df.schema[time_col].dataType == DateType():
        return F.trunc(t, unit)
    if df.schema[time_col].dataType != TimestampNTZType() or unit != "minute":
        return F.date_trunc(unit, t).cast(df.schema[time_col].dataType)
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.extract(F.lit("second"), t))


def _seconds_between(later: Column, earlier: Column) -> Column:
    difference = later.cast("timestamp_ntz") - earlier.cast("timestamp_ntz")
    return difference.cast("interval second").cast("decimal(20,6)").cast("double")


def resample(df: DataFrame, unit: str = "minute", key: str = "Ticker", time_col: str = "TradingDate") -> DataFrame:
    """Aggregate bars into coarser bars per key: first open, last close, extremes, sums.

    Open and Close come from the earliest and latest source bar of each
    period, even when that value is missing; High and Low skip missing values.
    """
    period = _period_start(df, unit, time_col)
    totals = [c for c in ("Volume", "Trades") if c in df.columns]
    return (
        df.withColumn("_period", period)
        .groupBy(key, "_period")
        .agg(
            F.min_by(_num("Open"), F.col(time_col)).alias("Open"),
            F.max(_num("High")).alias("High"),
            F.min(_num("Low")).alias("Low"),
            F.max_by(_num("Close"), F.col(time_col)).alias("Close"),
            *[F.sum(c).cast("long").alias(c) for c in totals],
        )
        .withColumnRenamed("_period", time_col)
        .select(key, time_col, "Open", "High", "Low", "Close", *totals)
    )


def late_arrivals(
    df: DataFrame,
    key: str = "Ticker",
    time_col: str = "TradingDate",
    received_col: str = "ReceivedAt",
    pos: str = "_pos",
    late_seconds: float = 60.0,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Per key: rows, late rows, largest delay and out-of-order deliveries.

    A row is out of order when an earlier delivery of its key carried a later
    bar time. The running maximum over delivery order is computed on the
    chunked layout (chunk maxima plus a prefix over earlier chunks), so a key
    with a large share of rows is not one task.
    """
    rows = df.where(F.col(key).isNotNull())
    delay = _seconds_between(F.col(received_col), F.col(time_col))
    rows = rows.withColumn("_delay", delay).withColumn("_t", F.col(time_col))
    numbered, _ = sequence_bars(rows.select(key, received_col, pos, "_delay", "_t"), key, [received_col], pos, chunk_rows)
    lay = chunk_layout(numbered, chunk_rows, 0)
    w_before = series_window(key).rowsBetween(Window.unboundedPreceding, -1)
    lay = lay.withColumn("_max_before", F.max("_t").over(w_before)).where(~F.col(CTX))
    chunk_max = (
        lay.where(F.col(CHUNK) < last_chunk(chunk_rows))
        .groupBy(key, NROWS, CHUNK)
        .agg(F.max("_t").alias("_cmax"))
    )
    prior = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    offsets = chunk_max.select(key, NROWS, (F.col(CHUNK) + 1).alias(CHUNK), F.max("_cmax").over(prior).alias("_prev_max"))
    lay = lay.join(offsets, [key, NROWS, CHUNK], "left")
    seen_max = F.greatest(F.col("_max_before"), F.col("_prev_max"))
    lay = lay.withColumn("_ooo", F.when(F.col("_t") < seen_max, 1).otherwise(0))
    return lay.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_delay") > late_seconds, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("_delay").cast("double").alias("max_delay_seconds"),
        F.sum("_ooo").cast("long").alias("out_of_order"),
    )

