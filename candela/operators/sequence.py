"""Series layout: bar numbers, chunks and running totals that scale past one task.

A series is every row of one key value, ordered by time and then file
position. Keying a window on the series alone would put a whole series into
one task, and a single ticker can hold a large share of all rows. Instead:

1. ``number_bars`` range-partitions on the full sort key (key, time,
   position). Spark samples the range bounds, so a hot key is spread over many
   partitions and repeated rows are split by their position. Each partition
   counts its rows per key; a prefix sum over that small table gives every
   row its 1-based ``bar_no`` inside its series.
2. ``chunk_layout`` cuts each series into chunks of at most ``chunk_rows``
   bars and copies the last ``lookback`` bars of a chunk into the next one as
   context rows, so trailing windows are exact inside each chunk. Windows are
   then keyed on (series, chunk): bounded groups, one hash exchange.
3. ``add_running_sums`` adds running totals: a sum inside each chunk plus the
   total of the earlier chunks, from a per-chunk table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candela.session import pin, shuffle_partitions

BAR = "bar_no"
NROWS = "_series_rows"
CHUNK = "_chunk"
CTX = "_ctx"
_SEG = "_seg"
_MID = "_mid"

DEFAULT_CHUNK_ROWS = 1 << 20


def number_bars(
    df: DataFrame, key: str, order: list[str], pos: str, partitions: int | None = None, stats: dict | None = None
) -> DataFrame:
    """Add ``bar_no`` (1-based position in its series) and ``_series_rows``.

    ``key`` must be non-NULL. Ties on ``order`` are broken by ``pos``, which
    must be unique, so the numbering is deterministic and survives recomputation.
    When ``stats`` is given it receives ``max_series_rows``, read from the
    small per-partition count table.
    """
    # At least as many ranges as input splits, so each range stays about one
    # split's size however small the configured shuffle width is.
    nparts = partitions or max(shuffle_partitions(df.sparkSession), df.rdd.getNumPartitions())
    sort_cols = [key, *order, pos]
    lay = df.repartitionByRange(nparts, *sort_cols).sortWithinPartitions(*sort_cols)
    # Partition id and the in-partition counter are fixed by the sorted layout.
    lay = lay.withColumn(_SEG, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    lay = pin(lay)
    segs = lay.groupBy(_SEG, key).agg(F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_m0"))
    before = Window.partitionBy(key).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    segs = segs.select(
        _SEG,
        key,
        "_m0",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(Window.partitionBy(key)).alias(NROWS),
    )
    if stats is not None:
        stats["max_series_rows"] = segs.agg(F.max(NROWS)).first()[0] or 0
    out = lay.join(segs, [_SEG, key])
    out = out.withColumn(BAR, F.col("_off") + F.col(_MID) - F.col("_m0") + F.lit(1))
    return out.drop(_SEG, _MID, "_m0", "_off")


def longest_series(df: DataFrame, key: str) -> int:
    """Rows of the longest series: one count per key, combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0


def number_short_bars(df: DataFrame, key: str, order: list[str], pos: str) -> DataFrame:
    """``bar_no`` and ``_series_rows`` by windows keyed on the series.

    Only for series known to fit one chunk: each window partition then holds
    a bounded number of rows, and the hash layout on the key also serves the
    later (key, chunk) windows and kernels without another exchange.
    """
    ordered = Window.partitionBy(key).orderBy(*order, pos)
    return df.withColumn(BAR, F.row_number().over(ordered).cast("long")).withColumn(
        NROWS, F.count(F.lit(1)).over(Window.partitionBy(key))
    )


def sequence_bars(
    df: DataFrame, key: str, order: list[str], pos: str, chunk_rows: int, partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Number bars with the cheapest layout that keeps every task bounded.

    Returns the numbered frame and the longest series length. Series that
    all fit one chunk are numbered by a window keyed on the series; otherwise
    the range-partitioned numbering spreads long series over many tasks.
    """
    longest = longest_series(df, key)
    return number_series(df, key, order, pos, chunk_rows, longest, partitions), longest


def number_series(
    df: DataFrame, key: str, order: list[str], pos: str, chunk_rows: int, longest: int, partitions: int | None = None
) -> DataFrame:
    """Number bars whose longest series has ``longest`` rows; see ``sequence_bars``."""
    if longest <= chunk_rows:
        return number_short_bars(df, key, order, pos)
    return number_bars(df, key, order, pos, partitions)


def by_length(df: DataFrame, key: str, chunk_rows: int) -> list[tuple[DataFrame, int]]:
    """Rows of series that fit one chunk and rows of longer ones, each with its longest series' length.

    Long series cost several more passes, which the others then don't take part in.
    There is at most one long series per ``chunk_rows`` rows, so their keys are few.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    is_long = F.col("_n") > chunk_rows
    found = counts.agg(F.max(F.when(~is_long, F.col("_n"))), F.max("_n"), F.collect_list(F.when(is_long, F.col(key)))).first()
    short, longest, keys = found
    if not keys or short is None:
        return [(df, longest or 0)]
    return [(df.where(~F.col(key).isin(keys)), short), (df.where(F.col(key).isin(keys)), longest)]


def group_cols(key: str) -> list[str]:
    """Grouping of chunked work. ``_series_rows`` is constant per series; it is
    part of the key so filters on it pass below the windows."""
    return [key, NROWS, CHUNK]


def last_chunk(chunk_rows: int) -> Column:
    return F.floor((F.col(NROWS) - 1) / F.lit(chunk_rows))


def chunk_layout(df: DataFrame, chunk_rows: int, lookback: int) -> DataFrame:
    """Add ``_chunk`` and context copies of the ``lookback`` bars before each chunk."""
    if lookback >= chunk_rows:
        raise ValueError(f"lookback {lookback} must be below chunk size {chunk_rows}")
    idx = F.col(BAR) - 1
    chunk = F.floor(idx / F.lit(chunk_rows))
    if lookback > 0:
        tail = (idx % F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
        copies = F.when(tail & (chunk < last_chunk(chunk_rows)), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    else:
        copies = F.array(F.lit(0))
    return (
        df.withColumn("_copy", F.explode(copies))
        .withColumn(CHUNK, chunk + F.col("_copy"))
        .withColumn(CTX, F.col("_copy") == 1)
        .drop("_copy")
    )


def series_window(key: str) -> Window:
    return Window.partitionBy(*group_cols(key)).orderBy(BAR)


def add_running_sums(
    df: DataFrame, key: str, terms: dict[str, Column], chunk_rows: int, single_chunk: bool = False
) -> DataFrame:
    """Add running totals from row 1 of each series; drops the context rows.

    ``terms`` maps output names to per-row terms (NULL counts as 0); a total that
    overflows is NULL from there on in its series. ``df``
    must be chunked and carry its context rows. With ``single_chunk`` (no
    series spans chunks) the earlier-chunk offsets are skipped.
    """
    if not terms:
        return df.where(~F.col(CTX))
    run = series_window(key).rowsBetween(Window.unboundedPreceding, 0)
    tnames = {name: f"_term_{name}" for name in terms}
    df = df.withColumns({tnames[name]: F.when(~F.col(CTX), F.coalesce(term, F.lit(0))).otherwise(F.lit(0)) for name, term in terms.items()})
    df = df.withColumns({name: F.try_sum(tnames[name]).over(run) for name in terms})
    df = df.where(~F.col(CTX))
    if single_chunk:
        return df.drop(*tnames.values())
    gcols = group_cols(key)
    # Totals of every chunk that has a successor; the last chunk needs none.
    totals = (
        df.where(F.col(CHUNK) < last_chunk(chunk_rows))
        .groupBy(*gcols)
        .agg(*[F.try_sum(tnames[n]).alias(f"_tot_{n}") for n in terms])
    )
    prior = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, 0)
    offsets = totals.select(
        key,
        NROWS,
        (F.col(CHUNK) + 1).alias(CHUNK),
        *[F.when(F.count(f"_tot_{n}").over(prior) == F.count(CHUNK).over(prior), F.try_sum(f"_tot_{n}").over(prior)).alias(f"_off_{n}") for n in terms],
    )
    df = df.join(offsets, gcols, "left")
    for n in terms:
        df = df.withColumn(n, F.when(F.col(CHUNK) == 0, F.col(n)).otherwise(F.try_add(n, f"_off_{n}")))
    return df.drop(*tnames.values(), *[f"_off_{n}" for n in terms])
