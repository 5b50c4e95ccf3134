"""Indicator specifications: what to compute, from which columns, under which names.

A spec names an indicator, binds its input columns by position, sets keyword
parameters and pairs each output method with an output column name (a "code").
Specs are applied in order; a later spec may read an earlier spec's output and
may overwrite a column that an earlier spec wrote.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

log = logging.getLogger(__name__)

# Input column names of a bar table.
OPEN, HIGH, LOW, CLOSE, VOLUME = "Open", "High", "Low", "Close", "Volume"

# Indicator kinds, with their inputs (in binding order), default parameters
# and the methods each offers.
KINDS: dict[str, dict] = {
    "rsi": {"inputs": ["close"], "params": {"window": 14}, "methods": ["rsi"]},
    "stochastic": {
        "inputs": ["high", "low", "close"],
        "params": {"window": 14, "smooth_window": 3},
        "methods": ["stoch", "stoch_signal"],
    },
    "williams_r": {"inputs": ["high", "low", "close"], "params": {"lbp": 14}, "methods": ["williams_r"]},
    "macd": {
        "inputs": ["close"],
        "params": {"window_fast": 12, "window_slow": 26, "window_sign": 9},
        "methods": ["macd", "macd_signal", "macd_diff"],
    },
    "roc": {"inputs": ["close"], "params": {"window": 12}, "methods": ["roc"]},
    "obv": {"inputs": ["close", "volume"], "params": {}, "methods": ["on_balance_volume"]},
    "cmf": {
        "inputs": ["high", "low", "close", "volume"],
        "params": {"window": 20},
        "methods": ["chaikin_money_flow"],
    },
    "adi": {"inputs": ["high", "low", "close", "volume"], "params": {}, "methods": ["acc_dist_index"]},
    "eom": {"inputs": ["high", "low", "volume"], "params": {"window": 14}, "methods": ["ease_of_movement"]},
    "vwap": {
        "inputs": ["high", "low", "close", "volume"],
        "params": {"window": 14},
        "methods": ["volume_weighted_average_price"],
    },
    "bollinger": {
        "inputs": ["close"],
        "params": {"window": 20, "window_dev": 2},
        "methods": ["bollinger_hband", "bollinger_lband", "bollinger_wband", "bollinger_mavg"],
    },
    "atr": {"inputs": ["high", "low", "close"], "params": {"window": 14}, "methods": ["average_true_range"]},
    "sma": {"inputs": ["close"], "params": {"window": 20}, "methods": ["sma"]},
    "ema": {"inputs": ["close"], "params": {"window": 20}, "methods": ["ema"]},
}


# User-defined indicators: name -> (builder, lookback). See register_indicator.
CUSTOM: dict[str, tuple] = {}


def register_indicator(name: str, inputs: list[str], methods: list[str], builder, lookback: int | Callable[[dict[str, float]], int], params: dict | None = None):
    """Add an indicator kind computed from native window expressions.

    ``builder(ctx)`` returns ``{method: Column}``. ``ctx.col(role)`` is an input
    column (double, NaN as NULL), ``ctx.frame(n)`` the trailing window of the
    current and ``n - 1`` previous bars of the series, ``ctx.window`` the
    ordered series window (for ``lag``), ``ctx.param(name)`` a parameter and
    ``ctx.bar`` the 1-based bar number. ``lookback`` is how many earlier bars
    the expressions read: a function of the parameters by name, or the number
    for the default ``params``, which grows in proportion with a spec's longest
    stretched integer parameter. Specs of this kind get the warm-up mask and failure
    isolation of the built-in ones and run inside the chunked layout. Where the
    arithmetic fails on a bar, as in a division by zero, the value is NULL.
    """
    KINDS[name] = {"inputs": list(inputs), "params": dict(params or {}), "methods": list(methods)}
    CUSTOM[name] = (builder, lookback if callable(lookback) else int(lookback))


@dataclass(frozen=True)
class Param:
    name: str
    value: float
    integral: bool


@dataclass(frozen=True)
class IndicatorSpec:
    """One indicator application.

    ``params`` holds keyword parameters; ``integral`` parameters count towards
    the warm-up mask, which blanks rows ``1 .. n-1`` of every series where
    ``n`` is the largest integral parameter value (1 when there is none).
    """

    indicator: str
    inputs: tuple[str, ...]
    params: tuple[Param, ...]
    methods: tuple[str, ...]
    codes: tuple[str, ...]
    label: str | None = None
    spec_id: int | None = None
    warmup_override: int | None = None

    def param(self, name: str) -> float:
        for p in self.params:
            if p.name == name:
                return p.value
        default = KINDS.get(self.indicator, {}).get("params", {})
        if name not in default:
            raise KeyError(f"{self.indicator} has no parameter {name}")
        return float(default[name])

    def iparam(self, name: str) -> int:
        return int(round(self.param(name)))

    @property
    def warmup(self) -> int:
        """Largest integral parameter value, 1 if there is none, unless overridden."""
        if self.warmup_override is not None:
            return max(int(self.warmup_override), 1)
        vals = [int(p.value) for p in self.params if p.integral]
        return max(vals, default=1)

    def outputs(self) -> list[tuple[str, str]]:
        """(method, code) pairs; codes beyond the listed methods are ignored."""
        return list(zip(self.methods, self.codes))


def spec(indicator: str, inputs, codes, methods=None, label=None, warmup=None, **params) -> IndicatorSpec:
    """Build a spec in code; integer-valued Python ``int`` parameters are integral.

    ``warmup`` sets the number ``n`` of the warm-up mask explicitly (rows
    ``1 .. n-1`` blank) instead of taking the largest integral parameter.
    """
    kind = KINDS[indicator]
    ps = tuple(Param(k, float(v), isinstance(v, int) and not isinstance(v, bool)) for k, v in params.items())
    codes = (codes,) if isinstance(codes, str) else tuple(codes)
    methods = tuple(methods) if methods else tuple(kind["methods"][: len(codes)])
    return IndicatorSpec(indicator, tuple(inputs), ps, methods, codes, label, warmup_override=warmup)


# The default indicator set: 12 indicators, 17 output columns, in output order.
DEFAULT_SPECS: tuple[IndicatorSpec, ...] = (
    spec("rsi", [CLOSE], ["crma_ta_mom_c_rsi_14d"], window=14),
    spec(
        "stochastic",
        [HIGH, LOW, CLOSE],
        ["crma_ta_mom_c_stochk_14d", "crma_ta_mom_c_stochd_14d"],
        methods=["stoch", "stoch_signal"],
        window=14,
        smooth_window=3,
    ),
    spec("williams_r", [HIGH, LOW, CLOSE], ["crma_ta_mom_c_wr_14d"], lbp=14),
    spec(
        "macd",
        [CLOSE],
        ["crma_ta_mom_c_macd_12_26", "crma_ta_mom_c_macds_9d", "crma_ta_mom_c_macdh_12_26_9"],
        methods=["macd", "macd_signal", "macd_diff"],
        window_fast=12,
        window_slow=26,
        window_sign=9,
    ),
    spec("roc", [CLOSE], ["crma_ta_mom_c_roc_12d"], window=12),
    spec("obv", [CLOSE, VOLUME], ["crma_ta_vol_c_obv"]),
    spec("cmf", [HIGH, LOW, CLOSE, VOLUME], ["crma_ta_vol_cmf_20d"], window=20),
    spec("adi", [HIGH, LOW, CLOSE, VOLUME], ["crma_ta_vol_adi"]),
    spec("eom", [HIGH, LOW, VOLUME], ["crma_ta_vol_eom_14d"], window=14),
    spec("vwap", [HIGH, LOW, CLOSE, VOLUME], ["crma_ta_vol_vwap_20d"], window=20),
    spec(
        "bollinger",
        [CLOSE],
        ["crma_ta_vlt_c_bbh_20d", "crma_ta_vlt_c_bbl_20d", "crma_ta_vlt_c_bbw_20d"],
        methods=["bollinger_hband", "bollinger_lband", "bollinger_wband"],
        window=20,
        window_dev=2,
    ),
    spec("atr", [HIGH, LOW, CLOSE], ["crma_ta_vlt_c_atr_14d"], window=14),
)

DEFAULT_CODES: tuple[str, ...] = tuple(code for s in DEFAULT_SPECS for _, code in s.outputs())
INDICATOR_PREFIX = "crma_ta_"


def parameter_faults(s: IndicatorSpec) -> list[str]:
    """Parameters that the indicator doesn't have, and window lengths below one bar."""
    known = KINDS[s.indicator]["params"]
    lengths = () if s.indicator in CUSTOM else [name for name in known if name != "window_dev"]
    return [p.name for p in s.params if p.name not in known or (p.name in lengths and not p.value >= 1)]


def custom_lookback(s: IndicatorSpec) -> int:
    """How many earlier bars a user-defined indicator reads with the spec's parameters."""
    lookback, defaults = CUSTOM[s.indicator][1], KINDS[s.indicator]["params"]
    values = {name: s.param(name) for name in defaults}
    if callable(lookback):
        return max(math.ceil(lookback(values)), 0)
    stretch = max((values[name] / n for name, n in defaults.items() if isinstance(n, int) and n > 0), default=1.0)
    return max(math.ceil(lookback * max(stretch, 1.0)), s.warmup, *map(math.ceil, values.values()))


def load_spec_set(specs_df: DataFrame, spec_set: str) -> tuple[IndicatorSpec, ...]:
    """Read one named spec set from an ``indicator_specs`` table, in position order.

    A spec set is configuration of a handful of rows, so it is brought to the
    driver; the filter and ordering run in Spark.
    """
    rows = (
        specs_df.where(F.col("spec_set") == spec_set)
        .orderBy("position", "spec_id")
        .select("spec_id", "indicator", "inputs", "params", "methods", "codes", "label")
        .collect()
    )
    out = []
    for r in rows:
        params = tuple(Param(p["name"], float(p["value"]), bool(p["integral"])) for p in (r["params"] or []))
        out.append(
            IndicatorSpec(
                indicator=r["indicator"],
                inputs=tuple(r["inputs"] or ()),
                params=params,
                methods=tuple(r["methods"] or ()),
                codes=tuple(r["codes"] or ()),
                label=r["label"],
                spec_id=r["spec_id"],
            )
        )
    return tuple(out)


def warmup_rows(params_col) -> "F.Column":
    """Column expression: the warm-up length n of a spec from its params array."""
    integral = F.filter(params_col, lambda p: p["integral"])
    mx = F.array_max(F.transform(integral, lambda p: p["value"].cast("int")))
    return F.greatest(F.coalesce(mx, F.lit(1)), F.lit(1))
