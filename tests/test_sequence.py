"""Bar numbering under skew: one key with a third of the rows, many identical copies."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from candela.operators import sequence
from candela.operators.cleaning import quality_report
from candela.operators.enrich import enrich
from candela.operators.sequence import BAR, NROWS, number_bars, sequence_bars
from candela.specs import spec


def _skewed(spark):
    # Made-up bars: "HOT" holds a third of all rows, half of them copies of one bar.
    base = datetime.datetime(2025, 1, 1)
    rows = []
    for i in range(6000):
        rows.append(("HOT", base if i % 2 else base + datetime.timedelta(seconds=i), 1.0, i))
    for i in range(12000):
        rows.append((f"K{i % 40}", base + datetime.timedelta(seconds=i), 2.0, 6000 + i))
    return spark.createDataFrame(rows, "Ticker string, TradingDate timestamp, Close double, _pos long")


def test_range_numbering_is_dense_and_ordered(spark):
    df = _skewed(spark)
    out = number_bars(df, "Ticker", ["TradingDate"], "_pos", partitions=8)
    per_key = out.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("n"), F.min(BAR).alias("lo"), F.max(BAR).alias("hi"), F.countDistinct(BAR).alias("d"),
        F.max(NROWS).alias("rows"),
    )
    assert per_key.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")) | (F.col("rows") != F.col("n"))).count() == 0
    hot = out.where(F.col("Ticker") == "HOT").orderBy(BAR).select("TradingDate", "_pos").collect()
    keys = [(r["TradingDate"], r["_pos"]) for r in hot]
    assert keys == sorted(keys)


def test_hot_key_spreads_over_partitions(spark):
    df = _skewed(spark)
    laid = df.repartitionByRange(8, "Ticker", "TradingDate", "_pos").withColumn("_p", F.spark_partition_id())
    parts = laid.where(F.col("Ticker") == "HOT").select("_p").distinct().count()
    assert parts >= 2


def test_layout_choice_follows_longest_series(spark):
    df = _skewed(spark)
    _, longest = sequence_bars(df, "Ticker", ["TradingDate"], "_pos", chunk_rows=1000)
    assert longest == 6000


def test_only_long_series_are_numbered_by_ranges(spark, monkeypatch):
    ranged = []

    def recorded(df, key, *rest):
        ranged.extend(row[0] for row in df.select(key).distinct().collect())
        return number_bars(df, key, *rest)

    monkeypatch.setattr(sequence, "number_bars", recorded)
    sizes = {"long": 500, "short": 30, "shorter": 7}
    rows = [(ticker, n, 10.0 + n % 7) for ticker, size in sizes.items() for n in range(size)]
    bars = spark.createDataFrame(rows, "Ticker string, TradingDate int, Close double")
    found = enrich(bars, [spec("ema", ["Close"], "average", window=5)], chunk_rows=100, keep_bar_no=True)
    assert ranged == ["long"]
    assert {(r.Ticker, r.TradingDate + 1) for r in found.collect()} == {(r.Ticker, r.bar_no) for r in found.collect()}
    assert found.count() == sum(sizes.values())


def test_quality_report_counts_each_row_once(spark):
    seen = [("A", 1, 5.0), ("A", 1, 5.0), ("A", 1, None), ("A", 2, -1.0), (None, 1, 5.0)]
    bars = spark.createDataFrame([(*row, 7) for row in seen], "Ticker string, TradingDate int, Close double, Volume long")
    report = quality_report(bars.withColumns({name: F.col("Close") for name in ("Open", "High", "Low")}))
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()
    found = {r.Ticker: (r.rows, r.exact_repeats, r.repeated_keys, r.missing_price, r.nonpositive_close) for r in report.collect()}
    assert found == {"A": (4, 1, 2, 1, 1), None: (1, 0, 0, 0, 0)}
