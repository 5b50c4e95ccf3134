"""Exponential moving averages over chunked series, exact across chunk borders.

Three update forms are supported:

* ``ema``: starts at the first non-missing value, then ``y + a*(x - y)``; a
  missing value holds ``y``, and the next value after ``g`` missing ones gives
  ``(b*y + a*x)/(b + a)`` with ``b = (1-a)^(g+1)``;
* ``wilder``: ``y*(n-1)/n + x/n`` (the RSI averages);
* ``atr``: ``((n-1)*y + x)/n`` (average true range).

For a fixed pattern of gaps every update is affine in the incoming ``y``, so
a chunk maps its incoming state to its outgoing state with a slope and an
offset. A stage runs in three steps, all keyed on (series, chunk):

1. each chunk that has a successor reports its first observation, its slope and
   offset after that, its leading and trailing gaps and its observation count;
2. per series, the small table of chunk summaries is folded in chunk order and
   gives each chunk's incoming state;
3. each chunk is run from its incoming state, and rows seen before
   ``min_periods`` observations are masked.

A series may continue an earlier one: column ``START`` then holds the earlier
averages on its first row. Where a column ``END`` isn't NULL, the averages after that
row are added to it, to be continued later.

Chunks are streamed in sorted batches, so a task's memory doesn't grow with the
chunk size. Inside a chunk the updates are made one by one in the stated order:
rankings compare these values, and sums in another order would break ties.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from candela.operators.sequence import CHUNK, NROWS, group_cols, last_chunk, series_window
from pyspark import cloudpickle

# Kernels defined here run in Python workers; ship them by value so workers
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_AT = "_at"
_SEED = "_seed"

START = "_start"
END = "_end"
AVERAGES = "array<struct<target:string,y:double,started:boolean,gap:bigint,seen:bigint>>"


@dataclass(frozen=True)
class EmaJob:
    """An average of ``source`` (minus ``minus`` when given) written to ``target``.

    ``source`` and ``minus`` may name targets of earlier jobs of the same
    pass, which lets one kernel pass chain averages (the MACD signal line).
    """

    source: str
    alpha: float
    target: str
    min_periods: int = 0
    minus: str | None = None
    form: str = "ema"
    window: int | None = None

    @property
    def n(self) -> float:
        """The window length of the ``wilder`` and ``atr`` forms, as given (not 1/alpha)."""
        return float(self.window) if self.window is not None else 1.0 / self.alpha


def _step(job: EmaJob, y: float, x: float, gap: int) -> float:
    """One update of a started average by observation ``x`` after ``gap`` missing rows."""
    if job.form == "wilder":
        n = job.n
        return y * (n - 1) / n + x / n
    if job.form == "atr":
        n = job.n
        return ((n - 1) * y + x) / n
    a = job.alpha
    if gap == 0:
        return y + a * (x - y)
    b = (1.0 - a) ** (gap + 1)
    return (b * y + a * x) / (b + a)


def _run(job: EmaJob, xs: list, y: float, started: bool, gap: int) -> tuple[list, float, bool, int]:
    """Run the recurrence over ``xs`` (NaN = missing) from a state; returns outputs and the end state.

    The loops are written out per form (same arithmetic as ``_step``) because
    they run once per row.
    """
    out = []
    append = out.append
    if job.form in ("wilder", "atr"):
        n = job.n
        m = n - 1
        wilder = job.form == "wilder"
        for x in xs:
            if x != x:
                if started:
                    gap += 1
            elif not started:
                y, started, gap = x, True, 0
            else:
                y = y * m / n + x / n if wilder else (m * y + x) / n
                gap = 0
            append(y if started else math.nan)
        return out, y, started, gap
    a = job.alpha
    for x in xs:
        if x != x:
            if started:
                gap += 1
        elif not started:
            y, started, gap = x, True, 0
        elif gap == 0:
            y = y + a * (x - y)
        else:
            b = (1.0 - a) ** (gap + 1)
            y = (b * y + a * x) / (b + a)
            gap = 0
        append(y if started else math.nan)
    return out, y, started, gap


class RunningAverage:
    """An average that takes one value or a stretch of values at a time and keeps its state."""

    def __init__(self, job: EmaJob):
        self.job, self.y, self.started, self.gap, self.seen = job, 0.0, False, 0, 0

    def resume(self, states: list[dict] | None) -> None:
        """Go on from the state saved under this average's target, if there is one."""
        for state in states or []:
            if state["target"] == self.job.target:
                self.y, self.started, self.gap, self.seen = (state[part] for part in ("y", "started", "gap", "seen"))

    def state(self) -> dict:
        return {"target": self.job.target, "y": self.y, "started": self.started, "gap": self.gap, "seen": self.seen}

    def __call__(self, x: float | None) -> float | None:
        if x is None:
            self.gap += self.started
        else:
            self.y = _step(self.job, self.y, x, self.gap) if self.started else x
            self.started, self.gap, self.seen = True, 0, self.seen + 1
        return self.y if self.started and self.seen >= self.job.min_periods else None

    def over(self, x: np.ndarray) -> np.ndarray:
        """The average after each value of a stretch; NaN stands for missing."""
        seen = self.seen + np.cumsum(~np.isnan(x))
        out, self.y, self.started, self.gap = _run(self.job, x.tolist(), self.y, self.started, self.gap)
        self.seen = int(seen[-1]) if len(x) else self.seen
        return np.where(seen < self.job.min_periods, np.nan, out)


def _summary_fields(i: int) -> list[T.StructField]:
    return [
        T.StructField(f"h{i}", T.BooleanType()),
        T.StructField(f"l{i}", T.LongType()),
        T.StructField(f"x{i}", T.DoubleType()),
        T.StructField(f"a{i}", T.DoubleType()),
        T.StructField(f"b{i}", T.DoubleType()),
        T.StructField(f"t{i}", T.LongType()),
        T.StructField(f"c{i}", T.LongType()),
    ]


def _seed_fields(i: int) -> list[T.StructField]:
    return [
        T.StructField(f"sy{i}", T.DoubleType()),
        T.StructField(f"ss{i}", T.BooleanType()),
        T.StructField(f"sg{i}", T.LongType()),
        T.StructField(f"sn{i}", T.LongType()),
    ]


class _Summary:
    """What a chunk does to an average that comes in: see ``_summary_fields``."""

    def __init__(self, job: EmaJob):
        self.job, self.first, self.lead, self.slope, self.offset, self.gap, self.seen = job, None, 0, 1.0, 0.0, 0, 0

    def add(self, x: np.ndarray) -> None:
        observed = np.flatnonzero(~np.isnan(x))
        self.seen += len(observed)
        if self.first is None:
            if not len(observed):
                self.lead += len(x)
                return
            self.first = float(x[observed[0]])
            self.lead += int(observed[0])
            x = x[observed[0] + 1 :]
            observed = observed[1:] - observed[0] - 1
        missed = np.diff(observed, prepend=-1 - self.gap) - 1
        if self.job.form == "ema":
            keep = (1.0 - self.job.alpha) ** (missed + 1)
            self.slope *= float(np.prod(np.where(missed == 0, keep, keep / (keep + self.job.alpha))))
        else:
            self.slope *= ((self.job.n - 1) / self.job.n) ** len(missed)
        _, self.offset, _, self.gap = _run(self.job, x.tolist(), self.offset, True, self.gap)

    def values(self) -> tuple:
        found = self.first is not None
        return found, self.lead, self.first, self.slope, self.offset, self.gap if found else self.lead, self.seen


def _floats(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False)


def run_ema_stage(df: DataFrame, key: str, jobs: list[EmaJob], chunk_rows: int, single_chunk: bool = False) -> DataFrame:
    """Add one column per job to a chunked frame (context rows already removed).

    With ``single_chunk`` (no series spans chunks) every chunk starts a
    series, so the summary and seed passes are skipped.
    """
    if not jobs:
        return df
    gcols = group_cols(key)
    key_fields = [df.schema[c] for c in gcols]
    targets = {j.target for j in jobs}
    sources = sorted({c for j in jobs for c in (j.source, j.minus) if c and c not in targets})
    if not single_chunk and any(j.source in targets or j.minus for j in jobs):
        raise ValueError("chained averages need single-chunk series; run them as a later stage")

    # The window puts each chunk's rows in order, and grouping by the same columns keeps that order.
    in_order = df.withColumn(_AT, F.row_number().over(series_window(key)))

    # 1. Summaries of chunks that have a successor.
    start_fields = [df.schema[START]] if START in df.columns else []
    summary_schema = T.StructType(
        key_fields + [T.StructField("_n", T.LongType())] + [f for i in range(len(jobs)) for f in _summary_fields(i)] + start_fields
    )

    summary_arrow = _arrow_schema(summary_schema)

    def summarize(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found, start = 0, [_Summary(job) for job in jobs], []
        for batch in batches:
            if start_fields and not rows and batch.num_rows:
                start = [batch.column(START)[0].as_py()]
            rows += batch.num_rows
            for summary in found:
                summary.add(_floats(batch, summary.job.source))
        row = [*(value.as_py() for value in group), rows, *(v for summary in found for v in summary.values()), *start]
        yield pa.RecordBatch.from_pylist([dict(zip(summary_arrow.names, row))], schema=summary_arrow)

    narrow = in_order.where(F.col(CHUNK) < last_chunk(chunk_rows)).select(*gcols, _AT, *sources, *[f.name for f in start_fields])
    summaries = narrow.groupBy(*gcols).applyInArrow(summarize, summary_schema)

    # 2. Fold the chunk summaries of each series in chunk order.
    seed_schema = T.StructType(key_fields + [f for i in range(len(jobs)) for f in _seed_fields(i)])

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK)
        out = {c: [] for c in seed_schema.fieldNames()}
        before = [RunningAverage(job) for job in jobs]
        if start_fields and pdf[START].iloc[0] is not None:
            for average in before:
                average.resume(list(pdf[START].iloc[0]))
        state = [[a.y, a.started, a.gap, a.seen] for a in before]  # y, started, rows since last obs, observations
        for r in pdf.to_dict("records"):
            for i, job in enumerate(jobs):
                y, started, g, nobs = state[i]
                if r[f"h{i}"]:
                    x1, lead = r[f"x{i}"], int(r[f"l{i}"])
                    y_first = _step(job, y, x1, g + lead) if started else x1
                    y = r[f"a{i}"] * y_first + r[f"b{i}"]
                    started, g = True, int(r[f"t{i}"])
                else:
                    g += int(r["_n"])
                state[i] = [y, started, g, nobs + int(r[f"c{i}"])]
            out[key].append(r[key])
            out[NROWS].append(r[NROWS])
            out[CHUNK].append(r[CHUNK] + 1)
            for i in range(len(jobs)):
                y, started, g, nobs = state[i]
                out[f"sy{i}"].append(y)
                out[f"ss{i}"].append(started)
                out[f"sg{i}"].append(g)
                out[f"sn{i}"].append(nobs)
        return pd.DataFrame(out, columns=seed_schema.fieldNames())

    seeds = summaries.groupBy(key).applyInPandas(scan, seed_schema)

    # 3. Run each chunk from its incoming state.
    end_fields = [df.schema[END]] if END in df.columns else []
    columns = [c for c in df.columns if c != END]
    out_schema = T.StructType([df.schema[c] for c in columns] + [T.StructField(j.target, T.DoubleType()) for j in jobs] + end_fields)
    arrow_out = _arrow_schema(out_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        averages: list[RunningAverage] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            at = batch.column(_AT).to_numpy()
            begins = np.flatnonzero(at == 1).tolist()
            ends = np.flatnonzero(batch.column(END).is_valid()).tolist() if end_fields else []
            edges = sorted({0, *begins, *(end + 1 for end in ends), batch.num_rows})
            values = {c: _floats(batch, c) for c in sources}
            done = {job.target: np.empty(batch.num_rows) for job in jobs}
            ended: list = [None] * batch.num_rows
            for begin, end in zip(edges, edges[1:]):
                if at[begin] == 1:
                    averages = [RunningAverage(job) for job in jobs]
                    seed = None if single_chunk else batch.column(_SEED)[begin].as_py()
                    for i, average in enumerate(averages if seed else []):
                        average.y, average.started, average.gap, average.seen = (seed[f"{part}{i}"] for part in ("sy", "ss", "sg", "sn"))
                    if start_fields and not seed:
                        for average in averages:
                            average.resume(batch.column(START)[begin].as_py())
                for job, average in zip(jobs, averages):
                    x, minus = ((done if c in done else values)[c][begin:end] if c else 0.0 for c in (job.source, job.minus))
                    done[job.target][begin:end] = average.over(x - minus)
                if end_fields and batch.column(END)[end - 1].is_valid:
                    ended[end - 1] = [*batch.column(END)[end - 1].as_py(), *(average.state() for average in averages)]
            new = [pa.array(done[job.target], from_pandas=True) for job in jobs]
            if end_fields:
                new.append(pa.array(ended, arrow_out.field(END).type))
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip([*kept, *new], arrow_out)], schema=arrow_out)

    if not single_chunk:
        states = seeds.select(*gcols, F.struct(*[f.name for i in range(len(jobs)) for f in _seed_fields(i)]).alias(_SEED))
        in_order = df.join(states, gcols, "left").withColumn(_AT, F.row_number().over(series_window(key)))
    # A partition's chunks follow one another, each from ``_AT`` 1 on. Starting a group
    # costs far more than its rows where series are short, so batches hold many chunks.
    return in_order.mapInArrow(apply, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema, prefers_large_types=False)
