"""Load reports, screens and rankings over bar and enriched tables.

All of these are aggregations with map-side combining, filters, or rankings
built on the skew-safe numbering of ``operators.sequence``; none of them keys
a window on a whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from candela.operators.sequence import BAR, DEFAULT_CHUNK_ROWS, NROWS, sequence_bars
from candela.specs import INDICATOR_PREFIX

WARM_ROWS = 34  # series length at which every default indicator can hold a value


def load_summary(df: DataFrame, key: str | None = "Ticker", time_col: str = "TradingDate", indicator_columns: int | None = None) -> DataFrame:
    """One row: rows, min/max time, exact distinct keys and indicator column count."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if time_col in df.columns:
        aggs += [F.min(time_col).alias("min_date"), F.max(time_col).alias("max_date")]
    if key and key in df.columns:
        aggs.append(F.count_distinct(F.col(key)).alias("tickers"))
    n_ind = indicator_columns if indicator_columns is not None else sum(c.startswith(INDICATOR_PREFIX) for c in df.columns)
    return df.agg(*aggs).withColumn("indicator_columns", F.lit(n_ind).cast("int"))


def load_summary_by_ticker(df: DataFrame, key: str = "Ticker", time_col: str = "TradingDate") -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(time_col).alias("first_date"),
            F.max(time_col).alias("last_date"),
            F.count_distinct(time_col).alias("distinct_dates"),
        )
        .withColumn("warm", F.col("rows") >= WARM_ROWS)
    )


def null_coverage(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many rows hold a value and how many are NULL."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', {i + 1}, _nn{i}" for i, c in enumerate(columns))
    stacked = one.selectExpr("_rows", f"stack({len(columns)}, {pairs}) as (column_name, position, non_null)")
    return stacked.select(
        "column_name",
        F.col("position").cast("int").alias("position"),
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).cast("long").alias("null_rows"),
    )


def last_bars(enriched: DataFrame) -> DataFrame:
    """Each series' last row; ``enriched`` carries ``bar_no`` and ``_series_rows``."""
    return enriched.where(F.col(BAR) == F.col(NROWS))


def previous_value(df: DataFrame, key: str, col: str, alias: str) -> DataFrame:
    """Attach the value of ``col`` on the previous bar of the same series.

    A join on (key, bar_no) rather than a lag keyed on the series, so a long
    series is spread over many tasks.
    """
    prev = df.select(F.col(key), (F.col(BAR) + 1).alias(BAR), F.col(col).alias(alias))
    return df.join(prev, [key, BAR], "left")


def rank_desc_within(df: DataFrame, group: str, value: str, pos: str = "_pos") -> DataFrame:
    """Competition rank of ``value`` (descending) and group size, per ``group``.

    ``rank`` = 1 + rows of the group with a strictly larger value. The
    numbering switches to the range layout when a group outgrows a chunk, so
    one large group is spread over many tasks; equal values take the smallest
    position of their run.
    """
    neg = "_neg_value"
    df = df.drop(BAR, NROWS).withColumn(neg, -F.col(value))
    numbered, _ = sequence_bars(df, group, [neg], pos, DEFAULT_CHUNK_ROWS)
    first = numbered.groupBy(group, neg).agg(F.min(BAR).alias("rank"))
    out = numbered.join(first, [group, neg]).withColumnRenamed(NROWS, "day_count")
    return out.drop(neg, BAR)


def top_n(df: DataFrame, value: str, n: int, tie: str) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties by ``tie`` ascending, ranked 1..n."""
    top = df.orderBy(F.col(value).desc(), F.col(tie).asc()).limit(n)
    w = Window.orderBy(F.col(value).desc(), F.col(tie).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def heavy_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counting per key combines map-side, so the shuffle carries one row per key
    and partition; the total is a one-row aggregate.
    """
    rows = df.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    total = rows.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    shares = counts.join(F.broadcast(total), "_one").select(key, (F.col("_n") / F.col("_total")).alias("share"))
    return shares.where(F.col("share") >= min_share)
