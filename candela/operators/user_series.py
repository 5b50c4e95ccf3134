"""Indicators written by the user that carry state from bar to bar.

An indicator is a class. One object is made per series and called with slices of
the series in order; it returns a value per bar and remembers what it needs. A
series is sorted on disk and streamed through, so its length is not bound by memory.
"""

from __future__ import annotations

import logging
import sys
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F, types as T

from candela.session import materialize
from candela.sources.bars import POS, with_position

log = logging.getLogger(__name__)

# Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FAILED = "_failed_"


@dataclass(frozen=True)
class SeriesIndicator:
    """``make()`` gives a fresh object for a series; it maps input slices to values.

    Inputs arrive as one float array per input column, missing values as NaN.
    Rows 1 to ``warmup - 1`` of every series are NULL in the output.
    """

    column: str
    inputs: tuple[str, ...]
    make: Callable
    warmup: int = 1


class AdaptiveAverage:
    """Average that follows steady moves quickly and noise slowly.

    It starts at the ``window``-th value. Its speed lies between those of
    exponential averages over ``fast`` and ``slow`` bars, by the share of the
    window's total movement that is net movement. Refuses missing values.
    """

    def __init__(self, window: int = 10, fast: int = 2, slow: int = 30):
        self.fast, self.slow = 2 / (fast + 1), 2 / (slow + 1)
        self.last: deque = deque(maxlen=window + 1)
        self.average = np.nan

    def __call__(self, close: np.ndarray) -> np.ndarray:
        if np.isnan(close).any():
            raise ValueError("missing values in the series")
        out = np.full(len(close), np.nan)
        for i, value in enumerate(close.tolist()):
            self.last.append(value)
            if len(self.last) == self.last.maxlen:
                values = list(self.last)
                moved = sum(abs(b - a) for a, b in zip(values, values[1:]))
                share = abs(value - values[0]) / moved if moved else 0.0
                speed = share * (self.fast - self.slow) + self.slow
                self.average += speed * speed * (value - self.average)
            elif len(self.last) == self.last.maxlen - 1:
                self.average = value
            out[i] = self.average
        return out


class ParabolicSar:
    """Parabolic stop and reverse: a stop that closes in on the price and changes sides when it is crossed.

    Takes high, low and close; gives the stop, or with ``side`` 1 while it lies
    below the price and -1 above. Bars with a missing value are left out.
    """

    def __init__(self, side: bool = False, step: float = 0.02, most: float = 0.2):
        self.side, self.step, self.most = side, step, most
        self.seen, self.up, self.speed = 0, True, step
        self.stop = self.extreme = 0.0
        self.before: tuple = ((0.0, 0.0), (0.0, 0.0))

    def __call__(self, high: np.ndarray, low: np.ndarray, close: np.ndarray) -> np.ndarray:
        out = np.full(len(high), np.nan)
        for i in np.flatnonzero(~(np.isnan(high) | np.isnan(low) | np.isnan(close))).tolist():
            self.advance(float(high[i]), float(low[i]), float(close[i]))
            out[i] = (1.0 if self.up else -1.0) if self.side else self.stop
        return out

    def advance(self, high: float, low: float, close: float) -> None:
        self.seen += 1
        if self.seen <= 2:
            self.stop = close
            self.extreme = high if self.seen == 1 else self.extreme
        else:
            # Seen from the side of the trend, a falling market is a rising one with its signs changed.
            sign = 1.0 if self.up else -1.0
            ahead, behind = (high, low) if self.up else (low, high)
            self.stop += self.speed * (self.extreme - self.stop)
            if sign * behind < sign * self.stop:
                self.up, self.stop, self.extreme, self.speed = not self.up, self.extreme, behind, self.step
            else:
                if sign * ahead > sign * self.extreme:
                    self.extreme, self.speed = ahead, min(self.speed + self.step, self.most)
                for bar in self.before:
                    limit = bar[1] if self.up else bar[0]
                    if sign * limit < sign * self.stop:
                        self.stop = limit
                        break
        self.before = (self.before[1], (high, low))


def _runs(keys: pa.Array) -> list[int]:
    """Where each run of equal keys starts, and the end."""
    changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(changes) + 1).tolist(), len(keys)]


def add_series_indicators(df: DataFrame, indicators: list[SeriesIndicator], key: str = "Ticker", order: tuple[str, ...] = ("TradingDate",)) -> DataFrame:
    """Add a double column per indicator; rows without a key are dropped.

    An indicator that raises an error on a series is NULL on that whole series,
    with one warning in the executor's log; all other values stay. An indicator
    needs its series in order, so each series passes through one task.
    """
    df = with_position(df).where(F.col(key).isNotNull())
    fields = [T.StructField(i.column, T.DoubleType()) for i in indicators]
    fields += [T.StructField(FAILED + i.column, T.BooleanType()) for i in indicators]
    at = df.columns.index(key)
    columns = [[df.columns.index(c) for c in i.inputs] for i in indicators]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, row, running = None, 0, []
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.full((len(indicators), batch.num_rows), np.nan)
            failed = np.zeros((len(indicators), batch.num_rows), dtype=bool)
            inputs = [[batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in own] for own in columns]
            starts = _runs(batch.column(at))
            for start, end in zip(starts, starts[1:]):
                name = batch.column(at)[start].as_py()
                if name != current:
                    current, row, running = name, 0, [None] * len(indicators)
                for i, indicator in enumerate(indicators):
                    if running[i] is FAILED:
                        continue
                    try:
                        running[i] = running[i] or indicator.make()
                        values[i, start:end] = running[i](*(x[start:end] for x in inputs[i]))
                    except Exception as error:
                        log.warning("indicator %s fails for %s and is NULL there: %s", indicator.column, name, error)
                        running[i] = FAILED
                        failed[i, start] = True
                    values[i, start : min(end, max(start, start + indicator.warmup - 1 - row))] = np.nan
                row += end - start
            new = [pa.array(v, from_pandas=True) for v in values] + [pa.array(f) for f in failed]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, *(f.name for f in fields)])

    ordered = df.repartition(F.col(key)).sortWithinPartitions(key, *order, POS)
    out = materialize(ordered.mapInArrow(run, T.StructType([*df.schema.fields, *fields])))
    flags = [FAILED + i.column for i in indicators]
    failures = out.where(F.array_contains(F.array(*flags), True)).groupBy(key).agg(*[F.max(f).alias(f) for f in flags])
    out = out.drop(*flags).join(failures, key, "left")
    return out.select(*df.columns, *[F.when(F.coalesce(FAILED + i.column, F.lit(False)), None).otherwise(F.col(i.column)).alias(i.column) for i in indicators])
