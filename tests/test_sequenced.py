"""Enrichment of a sequenced feed against a replay of its definition."""

from __future__ import annotations

import datetime
import os
from collections import defaultdict

import model
from candela.specs import DEFAULT_CODES
from candela.streaming.sequenced import PERIOD_BARS, DeliveredSeries, start_enrich_delivered


def plain(v):
    return None if v is None or v != v else v


def check_against_replay(delivered, emitted):
    """``delivered``: one ticker's rows by position; ``emitted``: position -> (bar_no, values)."""
    for i, row in enumerate(delivered):
        history = sorted(delivered[: i + 1], key=lambda r: (r["TradingDate"], r["FeedOffset"]))
        at = history.index(row)
        want = model.default_indicators(history[: at + 1])
        bar_no, values = emitted[row["FeedOffset"]]
        assert bar_no == at + 1
        for code, value in zip(DEFAULT_CODES, values):
            assert model.close_enough(plain(value), want[code][at], rel=1e-9), (row, code, value, want[code][at])


def test_feed_in_any_batches_matches_a_replay(spark, data_dir, tmp_path):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bar_feed.parquet"))
    rows = feed.orderBy("FeedOffset").collect()
    cuts, out = [0, 1, len(rows) // 3, len(rows)], f"{tmp_path}/out"
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = feed.where(feed.FeedOffset.between(rows[start].FeedOffset, rows[end - 1].FeedOffset))
        part.orderBy(feed.FeedOffset.desc()).write.parquet(f"{tmp_path}/feed/{number}")
        start_enrich_delivered(spark.readStream.schema(feed.schema).parquet(f"{tmp_path}/feed/*"), out, f"{tmp_path}/checkpoint", ["FeedOffset"]).awaitTermination()
    got = {row.FeedOffset: tuple(row) for row in spark.read.parquet(out).collect()}
    width = len(feed.columns)
    by_ticker = defaultdict(list)
    for row in rows:
        if row.Ticker is not None:
            assert repr(got[row.FeedOffset][:width]) == repr(tuple(row))
            by_ticker[row.Ticker].append({k: plain(v) for k, v in row.asDict().items()})
    assert len(got) == spark.read.parquet(out).count() == sum(map(len, by_ticker.values()))
    for delivered in by_ticker.values():
        check_against_replay(delivered, {k: (v[width], v[width + 1 :]) for k, v in got.items()})


def _delivered(batch: int) -> tuple[list, int]:
    """Values after each of 300 made-up bars, some of them late, and how many periods were written."""
    start, stored, saved, found, written = datetime.datetime(2025, 1, 1), {}, None, [], 0
    for begin in range(0, 300, batch):
        series = DeliveredSeries(stored.get, saved)
        for n in range(begin, begin + batch):
            late = datetime.timedelta(days=10) if n % 50 == 49 else datetime.timedelta()
            close = 10.0 + n * 7 % 11
            running = series.add(start + datetime.timedelta(hours=9 * n) - late, close + 1, close - 1, close, 100 + n)
            found.append((running.count, *running.values()))
        stored.update({period: tuple(kept) for period, kept in series.days.items()})
        written += len(series.days)
        saved = series.stored()
    return found, written


def test_days_with_few_bars_share_a_stored_period():
    _, written = _delivered(300)
    assert written <= 300 // PERIOD_BARS + 1  # the bars lie on more than 100 days


def test_series_go_on_from_their_stored_state():
    assert _delivered(10)[0] == _delivered(300)[0]
