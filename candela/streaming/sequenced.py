"""Streaming enrichment of bars as they are delivered.

Every arriving bar is emitted once, with the default indicators over the bars of
its ticker delivered up to it, in time order. Spark keeps each ticker's bars as
state, one entry per period, with the indicators' state at the period's end. A period
is a day, or several where a ticker has few bars. A bar in time order costs one step. A
late bar starts from the end of the period before it, and the next bar runs on from
there, so the cost follows how late a bar is and not how long its ticker's history is.
There is no limit to the delay.
"""

from __future__ import annotations

import pickle
import sys
from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from math import fsum, sqrt
from statistics import fmean
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from candela.functions.recurrence import EmaJob, RunningAverage
from candela.specs import DEFAULT_CODES, DEFAULT_SPECS

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PARTITIONS = "spark.sql.shuffle.partitions"
LONGEST_WINDOW = 20
PERIOD_BARS = 64


class Bar(NamedTuple):
    """A bar with its sort key first; missing and NaN values are None."""

    at: tuple
    high: float | None
    low: float | None
    close: float | None
    volume: int | float | None


def _with(function: Callable, *values):
    """The function's value, or None where an input is missing or a division is by zero."""
    try:
        return None if None in values else function(*values)
    except ZeroDivisionError:
        return None


def _flow(bar: Bar) -> float | None:
    """Volume weighted by where the close lies between low and high."""
    place = _with(lambda h, l, c: ((c - l) - (h - c)) / (h - l), bar.high, bar.low, bar.close)
    return _with(lambda v: (place or 0.0) * v, bar.volume)


def _window(bars: list[Bar], size: int, value: Callable[[Bar], float | None]) -> list[float] | None:
    """The last ``size`` values, or None if there are fewer or one is missing."""
    values = [value(bar) for bar in bars[-size:]]
    return values if len(values) == size and None not in values else None


def _worth(bar: Bar) -> float | None:
    return _with(lambda h, l, c, v: (h + l + c) / 3.0 * v, *bar[1:])


def _place(bars: list[Bar]) -> float | None:
    """Where the last close lies in the range of the last 14 bars, in percent."""
    return _with(lambda h, l, c: 100.0 * (c - l) / (h - l), *_range(bars, 14), bars[-1].close)


def _range(bars: list[Bar], size: int) -> tuple[float | None, float | None]:
    """Highest high and lowest low of a complete window."""
    highs, lows = [b.high for b in bars[-size:]], [b.low for b in bars[-size:]]
    complete = len(highs) == size and None not in highs and None not in lows
    return (max(highs), min(lows)) if complete else (None, None)


def _spread(values: list[float]) -> float:
    """Population standard deviation; exactly 0 where all values are equal."""
    moved = [value - values[0] for value in values]
    middle = fmean(moved)
    return sqrt(fsum((value - middle) ** 2 for value in moved) / len(moved))


class RunningIndicators:
    """The default indicators of one series, which takes its bars in order."""

    def __init__(self):
        self.count, self.volume_balance, self.flow, self.broken = 0, 0, 0.0, False
        self.last: deque[Bar] = deque(maxlen=LONGEST_WINDOW + 1)
        self.ranges: deque = deque(maxlen=14)
        # Of the last bars, so that a window's values aren't computed anew for every bar.
        self.flows, self.worths = (deque(maxlen=LONGEST_WINDOW) for _ in range(2))
        self.places: deque = deque(maxlen=3)
        self.gain, self.loss = (RunningAverage(EmaJob("", 1 / 14, "", form="wilder", window=14)) for _ in range(2))
        self.fast, self.slow, self.signal = (RunningAverage(EmaJob("", 2 / (n + 1), "", n)) for n in (12, 26, 9))
        self.true_range = RunningAverage(EmaJob("", 1 / 14, "", form="atr", window=14))
        self.current: dict[str, float | None] = {}

    def stored(self) -> bytes:
        """The state as plain values, so that later versions of this class can read it."""
        plain = {name: value for name, value in vars(self).items() if not isinstance(value, (deque, RunningAverage))}
        averages = {name: (a.y, a.started, a.gap, a.seen) for name, a in vars(self).items() if isinstance(a, RunningAverage)}
        return pickle.dumps((plain, averages, list(map(tuple, self.last)), list(self.ranges)))

    @classmethod
    def restored(cls, data: bytes) -> RunningIndicators:
        self = cls()
        plain, averages, last, ranges = pickle.loads(data)
        vars(self).update(plain)
        for name, (y, started, gap, seen) in averages.items():
            vars(getattr(self, name)).update(y=y, started=started, gap=gap, seen=seen)
        self.last.extend(Bar(*values) for values in last)
        self.ranges.extend(ranges)
        bars = list(self.last)
        self.flows.extend(map(_flow, bars))
        self.worths.extend(map(_worth, bars))
        self.places.extend(_place(bars[:end]) for end in range(max(len(bars) - 2, 1), len(bars) + 1))
        return self

    def add(self, bar: Bar) -> None:
        before = self.last[-1] if self.last else Bar((), None, None, None, None)
        self.count += 1
        self.last.append(bar)
        change = _with(lambda a, b: b - a, before.close, bar.close) or 0.0
        self.volume_balance += (-1 if change < 0 else 1) * (bar.volume or 0)
        self.flows.append(_flow(bar))
        self.worths.append(_worth(bar))
        self.places.append(_place(list(self.last)))
        self.flow += self.flows[-1] or 0.0
        gain, loss = self.gain(max(change, 0.0)), self.loss(max(-change, 0.0))
        line = _with(lambda f, s: f - s, self.fast(bar.close), self.slow(bar.close))
        moves = [_with(lambda a, b: abs(a - b), a, b) for a, b in ((bar.high, before.close), (bar.low, before.close))]
        moves = [m for m in (_with(lambda h, l: h - l, bar.high, bar.low), *moves) if m is not None]
        self.ranges.append(max(moves, default=None))
        start = [r for r in self.ranges if r is not None]
        value = self.ranges[-1] if self.count > 14 else fmean(start) if self.count == 14 and start else None
        # One missing range leaves all later averages undefined.
        self.broken |= self.count >= 14 and value is None
        self.current = {"gain": gain, "loss": loss, "line": line, "signal": self.signal(line), "range": self.true_range(value)}

    def values(self) -> list[float | int | None]:
        """The indicators at the last bar, in the order of the default columns."""
        bars, now, a = list(self.last), self.last[-1], self.current
        high, low = _range(bars, 14)
        places = list(self.places)
        volumes, closes = (_window(bars, 20, lambda b, f=f: getattr(b, f)) for f in ("volume", "close"))
        worth = self.worths if len(self.worths) == 20 and None not in self.worths else None
        middle, spread = (fmean(closes), _spread(closes)) if closes else (None, None)
        before = bars[-2] if len(bars) > 1 else Bar((), None, None, None, None)
        found = {
            "rsi": 100.0 if a["loss"] == 0 else 100.0 - 100.0 / (1.0 + a["gain"] / a["loss"]),
            "stoch": places[-1],
            "stoch_signal": fmean(places) if len(places) == 3 and None not in places else None,
            "williams_r": _with(lambda h, l, c: -100.0 * (h - c) / (h - l), high, low, now.close),
            "macd": a["line"],
            "macd_signal": a["signal"],
            "macd_diff": _with(lambda x, y: x - y, a["line"], a["signal"]),
            "roc": _with(lambda c, p: (c - p) / p * 100.0, now.close, bars[-13].close) if len(bars) > 12 else None,
            "on_balance_volume": None if now.volume is None else self.volume_balance,
            "chaikin_money_flow": _with(lambda v: sum(self.flows) / sum(v), volumes),
            "acc_dist_index": None if now.volume is None else self.flow,
            "ease_of_movement": _with(lambda h, l, hp, lp, v: ((h - hp) + (l - lp)) * (h - l) / (2.0 * v) * 1e8, now.high, now.low, before.high, before.low, now.volume),
            "volume_weighted_average_price": _with(lambda w, v: sum(w) / sum(v), worth, volumes),
            "bollinger_hband": _with(lambda m, s: m + 2.0 * s, middle, spread),
            "bollinger_lband": _with(lambda m, s: m - 2.0 * s, middle, spread),
            "bollinger_wband": _with(lambda m, s: 4.0 * s / m * 100.0, middle, spread),
            "average_true_range": None if self.broken else a["range"],
        }
        return [found[method] if self.count >= spec.warmup else None for spec in DEFAULT_SPECS for method, _ in spec.outputs()]


class DeliveredSeries:
    """One series' bars by period, with the indicators run up to the bar emitted last.

    Periods go by their first day. ``load`` returns a stored one as (bars, indicators
    at its end), and no entry is written for every day with a bar or two. All before
    the current ``place`` have indicators that include every bar so far.
    """

    def __init__(self, load: Callable[[int], tuple[list[Bar], bytes]], stored: bytes | None = None):
        self.load, self.days = load, {}
        self.arrived, self.order, self.place, self.running = 0, [], None, RunningIndicators()
        if stored:
            self.arrived, self.order, self.place, running = pickle.loads(stored)
            self.running = RunningIndicators.restored(running)

    def stored(self) -> bytes:
        return pickle.dumps((self.arrived, self.order, self.place, self.running.stored()))

    def _day(self, day: int) -> list:
        if day not in self.days:
            self.days[day] = list(self.load(day))
        return self.days[day]

    def _period(self, time: date) -> int:
        """First day of the period that takes a bar; the newest one ends with a day once it has enough bars."""
        day = time.toordinal()
        known = bisect_right(self.order, day)
        if known and known < len(self.order):
            return self.order[known - 1]
        if known:
            bars = self._day(self.order[-1])[0]
            if len(bars) < PERIOD_BARS or day <= bars[-1].at[0].toordinal():
                return self.order[-1]
        insort(self.order, day)
        self.days[day] = [[], b""]
        return day

    def add(self, time: date, *values: float | None) -> RunningIndicators:
        """Put the next delivered bar in its place and return the indicators there."""
        bar = Bar((time, self.arrived), *values)
        self.arrived += 1
        day = self._period(time)
        known = bisect_left(self.order, day)
        bars = self._day(day)[0]
        at = bisect_left(bars, bar.at, key=lambda b: b.at)
        bars.insert(at, bar)
        if self.place is None or (day, at) < self.place:
            self.running = RunningIndicators.restored(self._day(self.order[known - 1])[1]) if known else RunningIndicators()
            self.place = (day, 0)
        while self.place[0] < day:
            today, done = self.place
            for passed in self._day(today)[0][done:]:
                self.running.add(passed)
            self.days[today][1] = self.running.stored()
            self.place = (self.order[bisect_left(self.order, today) + 1], 0)
        for passed in bars[self.place[1] : at + 1]:
            self.running.add(passed)
        self.place = (day, at + 1)
        return self.running


class _Enricher(StatefulProcessor):
    def __init__(self, columns: list[str], time: str, position: Sequence[str]):
        self.columns, self.time, self.position = columns, columns.index(time), [columns.index(c) for c in position]
        self.inputs = [columns.index(c) for c in ("High", "Low", "Close", "Volume")]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", "series binary")
        self.days = handle.getMapState("days", "day int", "bars binary, indicators binary")

    def _load(self, day: int) -> tuple[list[Bar], bytes]:
        bars, indicators = self.days.getValue((day,))
        return [Bar(*values) for values in pickle.loads(bars)], bytes(indicators)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        series = DeliveredSeries(self._load, bytes(self.series.get()[0]) if self.series.exists() else None)
        for row in sorted(map(tuple, rows), key=lambda r: [r[i] for i in self.position]):
            values = (None if v is None or v != v else v for v in (row[i] for i in self.inputs))
            running = series.add(row[self.time], *values)
            yield Row(*self.columns, "bar_no", *DEFAULT_CODES)(*row, running.count, *running.values())
        for day, (bars, indicators) in series.days.items():
            self.days.updateValue((day,), (pickle.dumps(list(map(tuple, bars))), indicators))
        self.series.update((series.stored(),))

    def close(self) -> None:
        pass


def enrich_delivered(stream: DataFrame, position: Sequence[str], key: str = "Ticker", time: str = "TradingDate") -> DataFrame:
    """Add ``bar_no`` and the default indicators to every bar of a stream, as of its delivery.

    Bars count as delivered batch by batch, and within a batch in order of the
    ``position`` columns; of bars with equal times the one delivered first comes
    first. Rows without a key are dropped. Volumes are integers.
    """
    fields = [T.StructField("bar_no", T.LongType())]
    fields += [T.StructField(code, T.LongType() if code == "crma_ta_vol_c_obv" else T.DoubleType()) for code in DEFAULT_CODES]
    schema = T.StructType([*stream.schema.fields, *fields])
    rows = stream.where(F.col(key).isNotNull()).groupBy(key)
    return rows.transformWithState(_Enricher(stream.columns, time, position), schema, "Append", "None")


def start_enrich_delivered(stream: DataFrame, table: str, checkpoint: str, position: Sequence[str] = (), partitions: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append each delivered bar, enriched, to a Parquet table.

    Without ``position`` columns, rows of a batch follow file name and then row order.
    Started again with the same checkpoint the job goes on with what has arrived since.
    ``partitions`` spread the tickers' state; their number stays as it is at the first
    start, by default that of the session's shuffle partitions.
    """
    if position:
        enriched = enrich_delivered(stream, position)
    else:
        placed = stream.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
        enriched = enrich_delivered(placed, ["_file", "_row"]).drop("_file", "_row")
    writer = enriched.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    # A query keeps the settings that it was started with.
    conf = stream.sparkSession.conf
    settings = {PROVIDER: ROCKSDB} | ({PARTITIONS: str(partitions)} if partitions else {})
    before = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        return writer.start(table)
    finally:
        for name, value in before.items():
            conf.set(name, value) if value else conf.unset(name)
