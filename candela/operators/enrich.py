"""Per-series indicator enrichment.

``enrich`` adds indicator columns to a bar table. Every row with a non-NULL
key is kept and keeps its input columns; each series (the rows of one key, or
the whole table without a key) is ordered by time and then file position.

Specs are applied in order. Inputs bind by position to bar columns or to
earlier outputs; a spec whose indicator is unknown, whose input column is
absent or not numeric, or whose parameters are faulty yields NULL outputs and a
warning, and every other spec still runs. Where an indicator's arithmetic fails on
some bars, it is NULL there; a running total that overflows is NULL from then on
in its series. All other values stay.
A later spec writing an existing column replaces it in place.

Execution, per dependency level of the specs:

* trailing-window indicators (stochastic, Williams %R, ROC, CMF, EoM, VWAP,
  Bollinger bands, SMA) are native window expressions over chunked series;
* running totals (OBV, ADI) are chunk sums plus earlier-chunk offsets;
* recursive indicators (RSI, MACD, ATR, EMA) run as chunked exponential
  averages seeded exactly across chunk borders (``functions.recurrence``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, NumericType

from candela.functions.columns import as_number, faults_as_null, is_integral, null_double, safe_div
from candela.functions.recurrence import AVERAGES, END, START, EmaJob, run_ema_stage
from candela.operators.sequence import (
    BAR,
    CHUNK,
    CTX,
    DEFAULT_CHUNK_ROWS,
    NROWS,
    add_running_sums,
    by_length,
    chunk_layout,
    number_series,
    series_window,
)
from candela.session import materialize
from candela.sources.bars import POS, with_position
from candela.specs import CUSTOM, DEFAULT_SPECS, KINDS, IndicatorSpec, custom_lookback, parameter_faults

log = logging.getLogger(__name__)

SERIES_KEY = "_series"

# Columns of a series that continues an earlier one; see ``operators.onwards``.
STATE = "_state"
_TURN, _BEFORE, _TOTALS = "_turn", "_before", "_totals"
# States are kept this many bars before a series' end, so that a late bar costs in proportion to how late it is.
STATE_DISTANCES = (0, *(8**k for k in range(1, 12)))


@dataclass
class _Step:
    spec: IndicatorSpec
    index: int
    ok: bool = True
    reason: str | None = None
    inputs: dict = field(default_factory=dict)  # role -> column holding the value
    integral_inputs: dict = field(default_factory=dict)  # role -> bool
    outputs: list = field(default_factory=list)  # (method, code, column)
    level: int = 0

    def col(self, role: str) -> Column:
        return F.col(self.inputs[role])

    def n(self, name: str) -> int:
        return self.spec.iparam(name)


def plan_specs(df: DataFrame, specs) -> tuple[list[_Step], dict[str, str]]:
    """Bind specs to columns; returns the steps and the final code -> column map."""
    latest = {c: c for c in df.columns}
    level = {c: 0 for c in df.columns}
    integral = {c: is_integral(df, c) for c in df.columns}
    steps = []
    for i, s in enumerate(specs):
        step = _Step(spec=s, index=i)
        kind = KINDS.get(s.indicator)
        if kind is None:
            step.ok, step.reason = False, f"unknown indicator {s.indicator!r}"
        else:
            roles = kind["inputs"]
            bound = list(s.inputs[: len(roles)])
            absent = [c for c in bound if c not in latest]
            textual = [c for c in bound if latest.get(c) == c and not isinstance(df.schema[c].dataType, NumericType)]
            faults = parameter_faults(s)
            if len(bound) < len(roles):
                step.ok, step.reason = False, f"needs {len(roles)} inputs, got {len(bound)}"
            elif absent:
                step.ok, step.reason = False, f"input column(s) absent: {absent}"
            elif textual:
                step.ok, step.reason = False, f"input column(s) not numeric: {textual}"
            elif faults:
                step.ok, step.reason = False, f"parameter(s) unknown or out of range: {faults}"
            else:
                for role, c in zip(roles, bound):
                    step.inputs[role] = latest[c]
                    step.integral_inputs[role] = integral[c]
                step.level = 1 + max(level[c] for c in bound)
                try:
                    _lookback(step)
                except Exception as e:
                    step.ok, step.reason = False, f"lookback failed: {e}"
                unknown = [m for m in s.methods if m not in kind["methods"]]
                if unknown:
                    log.warning("indicator %s: unknown method(s) %s give NULL", s.indicator, unknown)
        if not step.ok:
            log.warning("indicator %s (%s) skipped: %s; its outputs are NULL", s.indicator, ",".join(s.codes), step.reason)
        for j, (method, code) in enumerate(s.outputs()):
            internal = f"_o{i}_{j}"
            step.outputs.append((method, code, internal))
            latest[code] = internal
            level[code] = step.level if step.ok else 0
            integral[code] = step.ok and s.indicator == "obv" and step.integral_inputs.get("volume", False)
        steps.append(step)
    return steps, latest


def enrich(
    df: DataFrame,
    specs=DEFAULT_SPECS,
    key: str | None = "Ticker",
    order: tuple[str, ...] = ("TradingDate",),
    keep_bar_no: bool = False,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    partitions: int | None = None,
    earlier: DataFrame | None = None,
    keep_state: bool = False,
) -> DataFrame:
    """Add the indicator columns of ``specs`` to every row of every series.

    ``key`` names the series column; ``None`` (or a key the table lacks) makes
    the whole table one series. ``order`` are the time columns; ties are broken
    by ``_pos`` (file position), which is added from row order when absent.
    Pass ``order=()`` to order by file position alone. ``keep_bar_no`` also
    returns ``bar_no`` (1-based position in the series) and ``_series_rows``.
    ``earlier`` and ``keep_state`` serve ``operators.onwards``: the states from which
    series go on, and whether each series' last row, and a few before it, get their own
    in ``_state``.
    """
    specs = tuple(specs)
    df = with_position(df)
    in_cols = [c for c in df.columns if c != POS]
    single = key is None or key not in df.columns
    skey = SERIES_KEY if single else key
    if single:
        df = df.withColumn(SERIES_KEY, F.lit(0))
    else:
        df = df.where(F.col(key).isNotNull())

    steps, latest = plan_specs(df.select(*in_cols), specs)
    if (earlier is not None or keep_state) and any(st.level > 1 for st in steps if st.ok):
        raise ValueError("series can't be continued with specs that read other specs' outputs")
    if earlier is not None:
        df = _with_earlier_bars(df, skey, earlier)
        order = (_TURN, *order)
    # Working copies of raw inputs: double, NaN as NULL.
    raw_inputs = {c for st in steps if st.ok for c in st.inputs.values() if c in in_cols}
    working = {c: f"_w_{c}" for c in sorted(raw_inputs)}
    for st in steps:
        if st.ok:
            st.raw = dict(st.inputs)
            st.inputs = {r: working.get(c, c) for r, c in st.inputs.items()}

    # Final columns: inputs (an overwritten input keeps its place), then new codes in order.
    codes = []
    for st in steps:
        for _, code, _ in st.outputs:
            if code not in codes:
                codes.append(code)
    select = []
    for c in in_cols:
        select.append(F.col(latest[c]).alias(c) if c in latest and latest[c] != c else F.col(c))
    for code in codes:
        if code not in in_cols:
            select.append(F.col(latest[code]).alias(code))
    if keep_bar_no:
        before = F.lit(0) if earlier is None else F.col(_BEFORE)
        select += [(F.col(c) + before).alias(c) for c in (BAR, NROWS)]
    if keep_state:
        select.append(F.col(STATE))

    def enriched(rows: DataFrame, longest: int) -> DataFrame:
        rows = number_series(rows, skey, list(order), POS, chunk_rows, longest, partitions)
        if earlier is not None:
            rows = _with_earlier_state(rows, skey, earlier)
        if keep_state:
            kept = (F.col(NROWS) - F.col(BAR)).isin(*STATE_DISTANCES)
            rows = rows.withColumn(END, F.when(kept, F.array().cast(AVERAGES)))
        for c, w in working.items():
            rows = rows.withColumn(w, as_number(rows, c))
        levels = sorted({st.level for st in steps if st.ok})
        for lvl in levels:
            rows = _run_level(rows, skey, [st for st in steps if st.ok and st.level == lvl], chunk_rows, longest)
            if lvl != levels[-1]:
                rows = materialize(rows)
        for st in steps:
            if not st.ok:
                for _, _, internal in st.outputs:
                    rows = rows.withColumn(internal, null_double())
        return rows.select(*select)

    parts = [enriched(rows, longest) for rows, longest in by_length(df, skey, chunk_rows)]
    return reduce(DataFrame.union, parts)


def _with_earlier_bars(df: DataFrame, key: str, earlier: DataFrame) -> DataFrame:
    """Put the last bars of each continued series before its new ones, so that trailing windows are whole."""
    bars = earlier.select(key, F.size("tail").alias("_n"), F.posexplode("tail").alias("_at", "_bar"))
    bars = bars.select(key, "_bar.*", (F.col("_at") - F.col("_n")).alias(_TURN))
    return df.withColumn(_TURN, F.lit(0)).unionByName(bars, allowMissingColumns=True)


def _with_earlier_state(df: DataFrame, key: str, earlier: DataFrame) -> DataFrame:
    """Add what each continued series brings along: its bar count, running totals and averages."""
    states = earlier.select(
        key,
        (F.col("bars") - F.size("tail")).alias(_BEFORE),
        F.size("tail").alias("_old"),
        F.col("totals").alias(_TOTALS),
        F.col("averages").alias(START),
    )
    df = df.join(states, key, "left").withColumn(_BEFORE, F.coalesce(_BEFORE, F.lit(0)))
    return df.withColumn(START, F.when(F.col(BAR) == F.col("_old") + 1, F.col(START))).drop("_old")


def context_bars(df: DataFrame, specs) -> int:
    """How many earlier bars the specs' trailing windows can reach from a new one."""
    steps = [st for st in plan_specs(df, specs)[0] if st.ok]
    return 1 + max((max(_lookback(st), st.n("window") if st.spec.indicator == "atr" else 0) for st in steps), default=0)


def _lookback(st: _Step) -> int:
    s = st.spec
    kind = s.indicator
    if kind == "stochastic":
        return s.iparam("window") - 1 + s.iparam("smooth_window") - 1
    if kind == "williams_r":
        return s.iparam("lbp") - 1
    if kind in ("cmf", "vwap", "bollinger", "sma"):
        return s.iparam("window") - 1
    if kind == "roc":
        return s.iparam("window")
    if kind in ("rsi", "obv", "eom", "atr"):
        return 1
    if kind in CUSTOM:
        return custom_lookback(s)
    return 0


class _Context:
    """What a user-defined indicator builder sees."""

    def __init__(self, step: _Step, window, frame, bar):
        self._step, self.window, self.frame, self.bar = step, window, frame, bar

    def col(self, role: str) -> Column:
        return self._step.col(role)

    def param(self, name: str) -> float:
        return self._step.spec.param(name)


def _run_level(df: DataFrame, key: str, steps: list[_Step], chunk_rows: int, longest: int) -> DataFrame:
    lookback = max((_lookback(st) for st in steps), default=0)
    # ATR seeds from its first `window` rows, which must sit in the first chunk.
    first_rows = max((st.n("window") for st in steps if st.spec.indicator == "atr"), default=0)
    chunk_rows = max(chunk_rows, 4 * lookback + 4, first_rows + 1)
    single = longest <= chunk_rows
    df = chunk_layout(df, chunk_rows, lookback)
    w = series_window(key)
    bar = F.col(BAR)
    continued = _TURN in df.columns
    if continued:
        df = df.withColumn(CTX, F.col(CTX) | (F.col(_TURN) < 0))
        bar = bar + F.col(_BEFORE)

    def frame(n: int):
        return w.rowsBetween(-(n - 1), 0)

    # Columns are added in phases so that independent window expressions
    # share one Window operator: row-wise inputs, first windows, row-wise
    # values from them, windows over those, and row-wise values again.
    pre: dict[str, Column] = {}
    w1: dict[str, Column] = {}
    mid: dict[str, Column] = {}
    w2: dict[str, Column] = {}
    own: dict[str, Column] = {}  # user-defined indicators
    after: dict[str, Column] = {}
    running: dict[str, Column] = {}
    jobs1: list[EmaJob] = []
    jobs2: list[EmaJob] = []
    chained: list[EmaJob] = []  # jobs2 computed inside the first pass when series are single-chunk
    post1: list = []
    post2: list = []
    final: list = []  # (column, value) fixed after the recurrences

    def masked(st: _Step, method: str, val: Column, phase: dict) -> None:
        target = next((c for m, _code, c in st.outputs if m == method), None)
        if target is not None:
            phase[target] = F.when(bar >= st.spec.warmup, val)

    for st in steps:
        s, kind, i = st.spec, st.spec.indicator, st.index
        out = {m: internal for m, _code, internal in st.outputs}
        tmp = f"_t{i}_"

        if kind == "stochastic":
            n, k = st.n("window"), st.n("smooth_window")
            H, L, C = st.col("high"), st.col("low"), st.col("close")
            hh, ll = F.max(H).over(frame(n)), F.min(L).over(frame(n))
            full = (F.count(H).over(frame(n)) == n) & (F.count(L).over(frame(n)) == n)
            w1[tmp + "k"] = F.when(full & C.isNotNull(), safe_div(F.lit(100.0) * (C - ll), hh - ll))
            kcol = F.col(tmp + "k")
            w2[tmp + "d"] = F.when(F.count(kcol).over(frame(k)) == k, F.avg(kcol).over(frame(k)))
            masked(st, "stoch", kcol, mid)
            masked(st, "stoch_signal", F.col(tmp + "d"), after)
        elif kind == "williams_r":
            n = st.n("lbp")
            H, L, C = st.col("high"), st.col("low"), st.col("close")
            hh, ll = F.max(H).over(frame(n)), F.min(L).over(frame(n))
            full = (F.count(H).over(frame(n)) == n) & (F.count(L).over(frame(n)) == n)
            masked(st, "williams_r", F.when(full & C.isNotNull(), safe_div(F.lit(-100.0) * (hh - C), hh - ll)), w1)
        elif kind == "roc":
            n = st.n("window")
            C = st.col("close")
            prev = F.lag(C, n).over(w)
            masked(st, "roc", safe_div(C - prev, prev) * F.lit(100.0), w1)
        elif kind == "obv":
            C = st.col("close")
            v_integral = st.integral_inputs["volume"]
            V = F.col(st.raw["volume"]) if v_integral else st.col("volume")
            w1[tmp + "s"] = F.when(C < F.lag(C, 1).over(w), F.try_subtract(F.lit(0), V)).otherwise(V)
            running[tmp + "run"] = F.col(tmp + "s")
            final += [(out.get("on_balance_volume"), F.when(V.isNotNull(), F.col(tmp + "run")))]
        elif kind in ("cmf", "adi"):
            H, L, C, V = st.col("high"), st.col("low"), st.col("close"), st.col("volume")
            m = F.coalesce(safe_div((C - L) - (H - C), H - L), F.lit(0.0))
            pre[tmp + "mv"] = m * V
            mv = F.col(tmp + "mv")
            if kind == "cmf":
                n = st.n("window")
                val = F.when(
                    F.count(V).over(frame(n)) == n, safe_div(F.sum(mv).over(frame(n)), F.sum(V).over(frame(n)))
                )
                masked(st, "chaikin_money_flow", val, w1)
            else:
                running[tmp + "run"] = mv
                final += [(out.get("acc_dist_index"), F.when(V.isNotNull(), F.col(tmp + "run")))]
        elif kind == "eom":
            H, L, V = st.col("high"), st.col("low"), st.col("volume")
            hp, lp = F.lag(H, 1).over(w), F.lag(L, 1).over(w)
            val = safe_div(((H - hp) + (L - lp)) * (H - L), F.lit(2.0) * V) * F.lit(100000000.0)
            masked(st, "ease_of_movement", val, w1)
        elif kind == "vwap":
            n = st.n("window")
            H, L, C, V = st.col("high"), st.col("low"), st.col("close"), st.col("volume")
            pre[tmp + "pv"] = ((H + L + C) / F.lit(3.0)) * V
            pv = F.col(tmp + "pv")
            val = F.when(F.count(pv).over(frame(n)) == n, safe_div(F.sum(pv).over(frame(n)), F.sum(V).over(frame(n))))
            masked(st, "volume_weighted_average_price", val, w1)
        elif kind == "bollinger":
            n, dev = st.n("window"), s.param("window_dev")
            C = st.col("close")
            full = F.count(C).over(frame(n)) == n
            w1[tmp + "mid"] = F.when(full, F.avg(C).over(frame(n)))
            w1[tmp + "sd"] = F.when(full, F.stddev_pop(C).over(frame(n)))
            mcol, sd = F.col(tmp + "mid"), F.col(tmp + "sd")
            hb, lb = mcol + F.lit(dev) * sd, mcol - F.lit(dev) * sd
            masked(st, "bollinger_hband", hb, mid)
            masked(st, "bollinger_lband", lb, mid)
            masked(st, "bollinger_wband", safe_div(hb - lb, mcol) * F.lit(100.0), mid)
            masked(st, "bollinger_mavg", mcol, mid)
        elif kind == "sma":
            n = st.n("window")
            X = st.col("close")
            masked(st, "sma", F.when(F.count(X).over(frame(n)) == n, F.avg(X).over(frame(n))), w1)
        elif kind == "rsi":
            n = st.n("window")
            C = st.col("close")
            w1[tmp + "delta"] = F.coalesce(C - F.lag(C, 1).over(w), F.lit(0.0))
            mid[tmp + "gain"] = F.greatest(F.col(tmp + "delta"), F.lit(0.0))
            mid[tmp + "loss"] = F.greatest(-F.col(tmp + "delta"), F.lit(0.0))
            jobs1 += [
                EmaJob(tmp + "gain", 1.0 / n, tmp + "avg_gain", form="wilder", window=n),
                EmaJob(tmp + "loss", 1.0 / n, tmp + "avg_loss", form="wilder", window=n),
            ]
            U, D = F.col(tmp + "avg_gain"), F.col(tmp + "avg_loss")
            rsi = F.when(D == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + U / D))
            post1.append((tmp + "rsi", rsi))
            final += [(out.get("rsi"), F.col(tmp + "rsi"))]
        elif kind == "ema":
            n = st.n("window")
            jobs1.append(EmaJob(st.inputs["close"], 2.0 / (n + 1), tmp + "ema", n))
            final += [(out.get("ema"), F.col(tmp + "ema"))]
        elif kind == "macd":
            fast, slow, sign = st.n("window_fast"), st.n("window_slow"), st.n("window_sign")
            C = st.inputs["close"]
            jobs1 += [EmaJob(C, 2.0 / (fast + 1), tmp + "f", fast), EmaJob(C, 2.0 / (slow + 1), tmp + "s", slow)]
            post1.append((tmp + "line", F.col(tmp + "f") - F.col(tmp + "s")))
            need_signal = any(m in ("macd_signal", "macd_diff") for m, _, _ in st.outputs)
            if need_signal:
                jobs2.append(EmaJob(tmp + "line", 2.0 / (sign + 1), tmp + "sig", sign))
                chained.append(EmaJob(tmp + "f", 2.0 / (sign + 1), tmp + "sig", sign, minus=tmp + "s"))
                post2.append((tmp + "hist", F.col(tmp + "line") - F.col(tmp + "sig")))
                final += [(out.get("macd_signal"), F.col(tmp + "sig")), (out.get("macd_diff"), F.col(tmp + "hist"))]
            final += [(out.get("macd"), F.col(tmp + "line"))]
        elif kind == "atr":
            n = st.n("window")
            H, L, C = st.col("high"), st.col("low"), st.col("close")
            cp = F.lag(C, 1).over(w)
            w1[tmp + "tr"] = F.greatest(H - L, F.abs(H - cp), F.abs(L - cp))
            tr = F.col(tmp + "tr")
            w2[tmp + "seed"] = F.when(bar == n, F.avg(tr).over(frame(n)))
            seed = F.col(tmp + "seed")
            after[tmp + "v"] = F.when(bar == n, seed).when(bar > n, tr)
            running[tmp + "bad"] = F.when(((bar == n) & seed.isNull()) | ((bar > n) & tr.isNull()), F.lit(1)).otherwise(
                F.lit(0)
            )
            jobs1.append(EmaJob(tmp + "v", 1.0 / n, tmp + "ema", form="atr", window=n))
            final += [(out.get("average_true_range"), F.when((bar >= n) & (F.col(tmp + "bad") == 0), F.col(tmp + "ema")))]

    for st in steps:
        if st.spec.indicator in CUSTOM:
            try:
                built = CUSTOM[st.spec.indicator][0](_Context(st, w, frame, bar))
            except Exception as e:
                log.warning("indicator %s (%s) failed: %s; its outputs are NULL", st.spec.indicator, ",".join(st.spec.codes), e)
                built = {method: null_double() for method in KINDS[st.spec.indicator]["methods"]}
            for method, val in built.items():
                masked(st, method, val, own)

    for phase in (pre, w1, mid, w2, after):
        if phase:
            df = df.withColumns(phase)
    if own:
        with faults_as_null(df.sparkSession):
            df = df.withColumns({name: val.cast("double") for name, val in own.items()})

    # Earlier totals of doubles join the first new bar's term, so that sums round as in one run.
    first = {f.name for f in df.schema[_TOTALS].dataType if f.dataType == DoubleType()} if continued else set()
    for c in first & set(running):
        joined = F.coalesce(running[c], F.lit(0.0)) + F.col(f"{_TOTALS}.{c}")
        running[c] = F.when(F.col(START).isNotNull(), joined).otherwise(running[c])
    df = add_running_sums(df, key, running, chunk_rows, single)
    after_sums = [c for c in running if c not in first] if continued else []
    if after_sums:
        df = df.withColumns({c: F.when(F.col(_TOTALS).isNull(), F.col(c)).otherwise(F.try_add(c, f"{_TOTALS}.{c}")) for c in after_sums})
    if single and jobs2:
        # One pass: the signal averages read the fast and slow averages in the kernel.
        jobs1, jobs2 = jobs1 + chained, []
    df = run_ema_stage(df, key, jobs1, chunk_rows, single)
    if post1:
        df = df.withColumns(dict(post1))
    if jobs2:
        if not single:
            # The signal's seeds read the first stage's output; write it once.
            df = materialize(df)
        df = run_ema_stage(df, key, jobs2, chunk_rows, single)
    if post2:
        df = df.withColumns(dict(post2))

    by_target = {st_out[2]: st for st in steps for st_out in st.outputs}
    last: dict[str, Column] = {}
    for target, val in final:
        if target is None:
            continue
        st = by_target[target]
        value = F.when(bar >= st.spec.warmup, val)
        if st.spec.indicator == "obv" and st.integral_inputs.get("volume", False):
            value = value.cast("long")
        last[target] = value
    for st in steps:
        for method, _code, target in st.outputs:
            if method not in KINDS[st.spec.indicator]["methods"]:
                last[target] = null_double()
    if last:
        df = df.withColumns(last)
    if END in df.columns:
        totals = F.struct(F.lit(None).cast("int").alias("_none"), *running)
        state = F.struct(bar.alias("bars"), totals.alias("totals"), F.col(END).alias("averages"))
        df = df.withColumn(STATE, F.when(F.col(END).isNotNull(), state))
    temps = [c for c in df.columns if c.startswith("_t") and c[2:3].isdigit()]
    return df.drop(*temps, CHUNK, CTX)
