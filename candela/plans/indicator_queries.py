"""One query per default indicator over daily bars.

Each returns Ticker, TradingDate, bar_no (position in the ticker's series) and
the indicator's columns for every daily bar with a non-NULL ticker. Only the
columns an indicator reads are scanned.

The ``*_SQL`` constants state the same results in plain SQL (DuckDB dialect,
over a view named ``daily_bars``) and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators.enrich import enrich
from candela.operators.sequence import BAR
from candela.sources.bars import POS, read_bars, table_path
from candela.specs import DEFAULT_SPECS

KEY, TIME = "Ticker", "TradingDate"


def _spec(indicator: str):
    return next(s for s in DEFAULT_SPECS if s.indicator == indicator)


def indicator_series(spark: SparkSession, sf_dir: str, indicator: str, table: str = "daily_bars") -> DataFrame:
    spec = _spec(indicator)
    bars = read_bars(spark, table_path(sf_dir, table))
    cols = [KEY, TIME, *dict.fromkeys(spec.inputs), POS]
    out = enrich(bars.select(*cols), [spec], keep_bar_no=True)
    return out.select(KEY, TIME, BAR, *[code for _, code in spec.outputs()])


def rsi_14(spark, sf_dir):
    return indicator_series(spark, sf_dir, "rsi")


def stochastic_14_3(spark, sf_dir):
    return indicator_series(spark, sf_dir, "stochastic")


def williams_r_14(spark, sf_dir):
    return indicator_series(spark, sf_dir, "williams_r")


def macd_12_26_9(spark, sf_dir):
    return indicator_series(spark, sf_dir, "macd")


def roc_12(spark, sf_dir):
    return indicator_series(spark, sf_dir, "roc")


def obv(spark, sf_dir):
    return indicator_series(spark, sf_dir, "obv")


def cmf_20(spark, sf_dir):
    return indicator_series(spark, sf_dir, "cmf")


def adi(spark, sf_dir):
    return indicator_series(spark, sf_dir, "adi")


def eom_14(spark, sf_dir):
    return indicator_series(spark, sf_dir, "eom")


def vwap_20(spark, sf_dir):
    return indicator_series(spark, sf_dir, "vwap")


def bollinger_20_2(spark, sf_dir):
    return indicator_series(spark, sf_dir, "bollinger")


def atr_14(spark, sf_dir):
    return indicator_series(spark, sf_dir, "atr")


# Daily bars with a non-NULL ticker, NaN as NULL, numbered in series order
# (trading day, then position in the file).
SERIES_SQL = """
WITH src AS (SELECT *, row_number() OVER () AS pos FROM daily_bars),
s AS (
  SELECT Ticker, TradingDate,
         CASE WHEN isnan(High) THEN NULL ELSE High END AS h,
         CASE WHEN isnan(Low) THEN NULL ELSE Low END AS l,
         CASE WHEN isnan(Close) THEN NULL ELSE Close END AS c,
         CASE WHEN isnan(Volume) THEN NULL ELSE Volume END AS v,
         row_number() OVER (PARTITION BY Ticker ORDER BY TradingDate, pos) AS bar_no
  FROM src WHERE Ticker IS NOT NULL
)"""

STOCHASTIC_14_3_SQL = SERIES_SQL + """,
w AS (
  SELECT *, max(h) OVER f AS hh, min(l) OVER f AS ll, count(h) OVER f AS nh, count(l) OVER f AS nl
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
k AS (
  SELECT *, CASE WHEN nh = 14 AND nl = 14 AND c IS NOT NULL THEN 100 * (c - ll) / nullif(hh - ll, 0) END AS k FROM w
)
SELECT Ticker, TradingDate, bar_no, k AS crma_ta_mom_c_stochk_14d,
       CASE WHEN count(k) OVER g = 3 THEN avg(k) OVER g END AS crma_ta_mom_c_stochd_14d
FROM k WINDOW g AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

WILLIAMS_R_14_SQL = SERIES_SQL + """,
w AS (
  SELECT *, max(h) OVER f AS hh, min(l) OVER f AS ll, count(h) OVER f AS nh, count(l) OVER f AS nl
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN nh = 14 AND nl = 14 AND c IS NOT NULL THEN -100 * (hh - c) / nullif(hh - ll, 0) END AS crma_ta_mom_c_wr_14d
FROM w
"""

ROC_12_SQL = SERIES_SQL + """
SELECT Ticker, TradingDate, bar_no,
       (c - lag(c, 12) OVER f) / nullif(lag(c, 12) OVER f, 0) * 100 AS crma_ta_mom_c_roc_12d
FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no)
"""

OBV_SQL = SERIES_SQL + """,
t AS (
  SELECT *, CASE WHEN c < lag(c) OVER (PARTITION BY Ticker ORDER BY bar_no) THEN -v ELSE v END AS term FROM s
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN v IS NOT NULL THEN CAST(sum(coalesce(term, 0)) OVER (PARTITION BY Ticker ORDER BY bar_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS crma_ta_vol_c_obv
FROM t
"""

_MONEY_FLOW = """,
m AS (
  SELECT *, coalesce(((c - l) - (h - c)) / nullif(h - l, 0), 0) * v AS mv FROM s
)"""

CMF_20_SQL = SERIES_SQL + _MONEY_FLOW + """
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN count(v) OVER f = 20 THEN sum(mv) OVER f / nullif(sum(v) OVER f, 0) END AS crma_ta_vol_cmf_20d
FROM m WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ADI_SQL = SERIES_SQL + _MONEY_FLOW + """
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN v IS NOT NULL THEN sum(coalesce(mv, 0)) OVER (PARTITION BY Ticker ORDER BY bar_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS crma_ta_vol_adi
FROM m
"""

EOM_14_SQL = SERIES_SQL + """
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= 14 THEN
         ((h - lag(h) OVER f) + (l - lag(l) OVER f)) * (h - l) / nullif(2 * v, 0) * 100000000 + 0e0
       END AS crma_ta_vol_eom_14d
FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no)
"""

VWAP_20_SQL = SERIES_SQL + """,
p AS (SELECT *, (h + l + c) / 3 * v AS pv FROM s)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN count(pv) OVER f = 20 THEN sum(pv) OVER f / nullif(sum(v) OVER f, 0) END AS crma_ta_vol_vwap_20d
FROM p WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_20_2_SQL = SERIES_SQL + """,
b AS (
  SELECT *, avg(c) OVER f AS mid, stddev_pop(c) OVER f AS sd, count(c) OVER f AS n
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN n = 20 THEN mid + 2 * sd END AS crma_ta_vlt_c_bbh_20d,
       CASE WHEN n = 20 THEN mid - 2 * sd END AS crma_ta_vlt_c_bbl_20d,
       CASE WHEN n = 20 THEN ((mid + 2 * sd) - (mid - 2 * sd)) / nullif(mid, 0) * 100 END AS crma_ta_vlt_c_bbw_20d
FROM b
"""

RSI_14_SQL = SERIES_SQL.replace("WITH src", "WITH RECURSIVE src", 1) + """,
d AS (
  SELECT Ticker, TradingDate, bar_no,
         coalesce(c - lag(c) OVER (PARTITION BY Ticker ORDER BY bar_no), 0) AS dl FROM s
),
r AS (
  SELECT Ticker, TradingDate, bar_no, 0e0 AS u, 0e0 AS dn FROM d WHERE bar_no = 1
  UNION ALL
  SELECT d.Ticker, d.TradingDate, d.bar_no,
         r.u * 13 / 14 + greatest(d.dl, 0) / 14,
         r.dn * 13 / 14 + greatest(-d.dl, 0) / 14
  FROM r JOIN d ON d.Ticker = r.Ticker AND d.bar_no = r.bar_no + 1
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= 14 THEN CASE WHEN dn = 0 THEN 100 ELSE 100 - 100 / (1 + u / dn) END END
         AS crma_ta_mom_c_rsi_14d
FROM r
"""

ATR_14_SQL = SERIES_SQL.replace("WITH src", "WITH RECURSIVE src", 1) + """,
t AS (
  SELECT Ticker, TradingDate, bar_no,
         greatest(h - l, abs(h - lag(c) OVER f), abs(l - lag(c) OVER f)) AS tr
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no)
),
seed AS (
  SELECT Ticker, TradingDate, bar_no,
         avg(tr) OVER (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr
  FROM t
),
r AS (
  SELECT Ticker, TradingDate, bar_no, atr FROM seed WHERE bar_no = 14
  UNION ALL
  SELECT t.Ticker, t.TradingDate, t.bar_no, (r.atr * 13 + t.tr) / 14
  FROM r JOIN t ON t.Ticker = r.Ticker AND t.bar_no = r.bar_no + 1
)
SELECT t.Ticker, t.TradingDate, t.bar_no, r.atr AS crma_ta_vlt_c_atr_14d
FROM t LEFT JOIN r ON r.Ticker = t.Ticker AND r.bar_no = t.bar_no
"""


def _ema_step(y: str, g: str, x: str, a: str) -> tuple[str, str]:
    """SQL for one step of the gap-aware exponential average: new value, new gap count."""
    b = f"pow(1 - {a}, {g} + 1)"
    value = (
        f"CASE WHEN {y} IS NULL THEN {x} WHEN {x} IS NULL THEN {y} WHEN {g} = 0 THEN {y} + {a} * ({x} - {y}) "
        f"ELSE ({b} * {y} + {a} * {x}) / ({b} + {a}) END"
    )
    gap = f"CASE WHEN {y} IS NULL THEN 0 WHEN {x} IS NULL THEN {g} + 1 ELSE 0 END"
    return value, gap


_F, _FW = _ema_step("r.f", "r.fw", "s.c", "(2e0 / 13)")
_S, _SW = _ema_step("r.sl", "r.sw", "s.c", "(2e0 / 27)")
_G, _GW = _ema_step("g", "gw", "line", "(2e0 / 10)")

MACD_12_26_9_SQL = SERIES_SQL.replace("WITH src", "WITH RECURSIVE src", 1) + f""",
r AS (
  SELECT Ticker, TradingDate, bar_no,
         c AS f, 0 AS fw, CASE WHEN c IS NULL THEN 0 ELSE 1 END AS fn,
         c AS sl, 0 AS sw, CASE WHEN c IS NULL THEN 0 ELSE 1 END AS sn,
         CAST(NULL AS DOUBLE) AS g, 0 AS gw, 0 AS gn
  FROM s WHERE bar_no = 1
  UNION ALL
  SELECT Ticker, TradingDate, bar_no, f, fw, fn, sl, sw, sn,
         {_G} AS g, {_GW} AS gw, gn + CASE WHEN line IS NULL THEN 0 ELSE 1 END AS gn
  FROM (
    SELECT *, CASE WHEN fn >= 12 AND sn >= 26 THEN f - sl END AS line
    FROM (
      SELECT s.Ticker, s.TradingDate, s.bar_no,
             {_F} AS f, {_FW} AS fw, r.fn + CASE WHEN s.c IS NULL THEN 0 ELSE 1 END AS fn,
             {_S} AS sl, {_SW} AS sw, r.sn + CASE WHEN s.c IS NULL THEN 0 ELSE 1 END AS sn,
             r.g, r.gw, r.gn
      FROM r JOIN s ON s.Ticker = r.Ticker AND s.bar_no = r.bar_no + 1
    )
  )
),
o AS (
  SELECT Ticker, TradingDate, bar_no,
         CASE WHEN bar_no >= 26 AND fn >= 12 AND sn >= 26 THEN f - sl END AS line,
         CASE WHEN bar_no >= 26 AND gn >= 9 THEN g END AS signal
  FROM r
)
SELECT Ticker, TradingDate, bar_no, line AS crma_ta_mom_c_macd_12_26, signal AS crma_ta_mom_c_macds_9d,
       line - signal AS crma_ta_mom_c_macdh_12_26_9
FROM o
"""


DEFAULT_INDICATOR_SQL = (
    ("rsi", RSI_14_SQL, ["crma_ta_mom_c_rsi_14d"]),
    ("sto", STOCHASTIC_14_3_SQL, ["crma_ta_mom_c_stochk_14d", "crma_ta_mom_c_stochd_14d"]),
    ("wr", WILLIAMS_R_14_SQL, ["crma_ta_mom_c_wr_14d"]),
    ("macd", MACD_12_26_9_SQL, ["crma_ta_mom_c_macd_12_26", "crma_ta_mom_c_macds_9d", "crma_ta_mom_c_macdh_12_26_9"]),
    ("roc", ROC_12_SQL, ["crma_ta_mom_c_roc_12d"]),
    ("obv", OBV_SQL, ["crma_ta_vol_c_obv"]),
    ("cmf", CMF_20_SQL, ["crma_ta_vol_cmf_20d"]),
    ("adi", ADI_SQL, ["crma_ta_vol_adi"]),
    ("eom", EOM_14_SQL, ["crma_ta_vol_eom_14d"]),
    ("vwap", VWAP_20_SQL, ["crma_ta_vol_vwap_20d"]),
    ("bb", BOLLINGER_20_2_SQL, ["crma_ta_vlt_c_bbh_20d", "crma_ta_vlt_c_bbl_20d", "crma_ta_vlt_c_bbw_20d"]),
    ("atr", ATR_14_SQL, ["crma_ta_vlt_c_atr_14d"]),
)


VOLUME_CODES = ("crma_ta_vol_c_obv", "crma_ta_vol_cmf_20d", "crma_ta_vol_adi", "crma_ta_vol_eom_14d", "crma_ta_vol_vwap_20d")


def enriched_sql(
    table: str = "daily_bars",
    order: str = "TradingDate, pos",
    parts=DEFAULT_INDICATOR_SQL,
    keep_bar_no=False,
    has_ticker=True,
    volume="bigint",
) -> str:
    """SQL for the enriched rows of ``table``: input columns, then the indicator columns.

    ``order`` is the series order inside a ticker (``pos`` is the file position).
    Without a ticker the whole table is one series; ``volume`` is the Volume
    type (``bigint`` or ``double``), or ``None`` when the table has no Volume,
    in which case the volume indicators are NULL.
    """

    def adapt(sql: str) -> str:
        sql = sql.replace("FROM daily_bars", f"FROM {table}").replace(
            "ORDER BY TradingDate, pos) AS bar_no", f"ORDER BY {order}) AS bar_no"
        )
        if not has_ticker:
            sql = sql.replace("SELECT *, row_number() OVER () AS pos FROM", "SELECT *, 0 AS Ticker, row_number() OVER () AS pos FROM")
        if volume != "bigint":
            sql = sql.replace("AS BIGINT) END AS crma_ta_vol_c_obv", "AS DOUBLE) END AS crma_ta_vol_c_obv")
        if volume is None:
            sql = sql.replace("CASE WHEN isnan(Volume) THEN NULL ELSE Volume END AS v,", "CAST(NULL AS BIGINT) AS v,")
        return sql

    if volume is None:
        parts = [p for p in parts if not set(p[2]) & set(VOLUME_CODES)]

    ctes = ",\n".join(f"{name} AS ({adapt(sql)})" for name, sql, _ in parts)
    by_code = {c: f"{name}.{c}" for name, _, cs in parts for c in cs}
    order_codes = [c for _, _, cs in (DEFAULT_INDICATOR_SQL if volume is None else parts) for c in cs]
    cols = ", ".join(by_code.get(c, f"CAST(NULL AS DOUBLE) AS {c}") for c in order_codes if c in by_code or volume is None)
    joins = "\n".join(f"LEFT JOIN {name} ON {name}.Ticker = b.Ticker AND {name}.bar_no = b.bar_no" for name, _, _ in parts)
    bar = ", b.bar_no" if keep_bar_no else ""
    key = "Ticker" if has_ticker else "0 AS Ticker"
    drop = "pos" if has_ticker else "pos, __index_level_0__"
    hidden = "bar_no" if has_ticker else "bar_no, Ticker"
    return f"""
WITH base AS (SELECT *, {"" if has_ticker else "0 AS Ticker, "}row_number() OVER () AS pos FROM {table}),
b AS (
  SELECT * EXCLUDE ({drop}), row_number() OVER (PARTITION BY Ticker ORDER BY {order}) AS bar_no
  FROM base WHERE {key.split(" AS ")[-1]} IS NOT NULL
),
{ctes}
SELECT b.* EXCLUDE ({hidden}), {cols}{bar}
FROM b
{joins}
"""


DEFAULT_CODES_SQL = tuple(c for _, _, cs in DEFAULT_INDICATOR_SQL for c in cs)

ENRICHED_DAILY_SQL = enriched_sql()
ENRICHED_DAILY_IN_FILE_ORDER_SQL = enriched_sql(order="pos")
ENRICHED_SINCE_DATE_SQL = f"SELECT * FROM ({ENRICHED_DAILY_SQL}) WHERE TradingDate >= DATE '2026-07-01'"
ENRICHED_DAILY_TWICE_SQL = f"SELECT * FROM ({ENRICHED_DAILY_SQL}) UNION ALL SELECT * FROM ({ENRICHED_DAILY_SQL})"
ENRICHED_INTRADAY_SQL = enriched_sql("second_bars")
ENRICHED_NO_VOLUME_SQL = enriched_sql("fx_bars", volume=None)
ENRICHED_SINGLE_SERIES_SQL = enriched_sql("index_levels", has_ticker=False, volume="double")
MOMENTUM_RECURRENCES_INTRADAY_SQL = f"""
WITH e AS ({enriched_sql("second_bars", parts=[p for p in DEFAULT_INDICATOR_SQL if p[0] in ("rsi", "macd", "atr")], keep_bar_no=True)})
SELECT Ticker, TradingDate, bar_no, crma_ta_mom_c_rsi_14d, crma_ta_mom_c_macd_12_26, crma_ta_mom_c_macds_9d,
       crma_ta_mom_c_macdh_12_26_9, crma_ta_vlt_c_atr_14d
FROM e
"""

SELECTED_TICKERS_SQL = f"""
SELECT * FROM ({ENRICHED_DAILY_SQL})
WHERE Ticker = 'BSGON'
"""


# Parameterized statements for configured spec sets. Each returns Ticker,
# TradingDate, bar_no and the named output columns, masked to rows >= mask.

def _recursive(sql: str) -> str:
    return SERIES_SQL.replace("WITH src", "WITH RECURSIVE src", 1) + sql


def rsi_sql(n: int, out: str, mask: int | None = None) -> str:
    mask = mask or n
    return _recursive(f""",
d AS (SELECT Ticker, TradingDate, bar_no, coalesce(c - lag(c) OVER (PARTITION BY Ticker ORDER BY bar_no), 0) AS dl FROM s),
r AS (
  SELECT Ticker, TradingDate, bar_no, 0e0 AS u, 0e0 AS dn FROM d WHERE bar_no = 1
  UNION ALL
  SELECT d.Ticker, d.TradingDate, d.bar_no, r.u * {n - 1} / {n} + greatest(d.dl, 0) / {n}, r.dn * {n - 1} / {n} + greatest(-d.dl, 0) / {n}
  FROM r JOIN d ON d.Ticker = r.Ticker AND d.bar_no = r.bar_no + 1
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} THEN CASE WHEN dn = 0 THEN 100 ELSE 100 - 100 / (1 + u / dn) END END AS {out}
FROM r
""")


def stochastic_sql(n: int, k: int, out_k: str, out_d: str) -> str:
    mask = max(n, k)
    return SERIES_SQL + f""",
w AS (
  SELECT *, max(h) OVER f AS hh, min(l) OVER f AS ll, count(h) OVER f AS nh, count(l) OVER f AS nl
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
),
k AS (SELECT *, CASE WHEN nh = {n} AND nl = {n} AND c IS NOT NULL THEN 100 * (c - ll) / nullif(hh - ll, 0) END AS k FROM w)
SELECT Ticker, TradingDate, bar_no, CASE WHEN bar_no >= {mask} THEN k END AS {out_k},
       CASE WHEN bar_no >= {mask} AND count(k) OVER g = {k} THEN avg(k) OVER g END AS {out_d}
FROM k WINDOW g AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)
"""


def williams_sql(n: int, out: str) -> str:
    return SERIES_SQL + f""",
w AS (
  SELECT *, max(h) OVER f AS hh, min(l) OVER f AS ll, count(h) OVER f AS nh, count(l) OVER f AS nl
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN nh = {n} AND nl = {n} AND c IS NOT NULL THEN -100 * (hh - c) / nullif(hh - ll, 0) END AS {out}
FROM w
"""


def macd_sql(fast: int, slow: int, sign: int, outs: tuple[str, ...]) -> str:
    f_, fw = _ema_step("r.f", "r.fw", "s.c", f"(2e0 / {fast + 1})")
    s_, sw = _ema_step("r.sl", "r.sw", "s.c", f"(2e0 / {slow + 1})")
    g_, gw = _ema_step("g", "gw", "line", f"(2e0 / {sign + 1})")
    mask = max(fast, slow, sign)
    names = list(outs) + [None] * (3 - len(outs))
    cols = [f"line AS {names[0]}"]
    if names[1]:
        cols.append(f"signal AS {names[1]}")
    if names[2]:
        cols.append(f"line - signal AS {names[2]}")
    return _recursive(f""",
r AS (
  SELECT Ticker, TradingDate, bar_no,
         c AS f, 0 AS fw, CASE WHEN c IS NULL THEN 0 ELSE 1 END AS fn,
         c AS sl, 0 AS sw, CASE WHEN c IS NULL THEN 0 ELSE 1 END AS sn,
         CAST(NULL AS DOUBLE) AS g, 0 AS gw, 0 AS gn
  FROM s WHERE bar_no = 1
  UNION ALL
  SELECT Ticker, TradingDate, bar_no, f, fw, fn, sl, sw, sn, {g_} AS g, {gw} AS gw,
         gn + CASE WHEN line IS NULL THEN 0 ELSE 1 END AS gn
  FROM (
    SELECT *, CASE WHEN fn >= {fast} AND sn >= {slow} THEN f - sl END AS line
    FROM (
      SELECT s.Ticker, s.TradingDate, s.bar_no,
             {f_} AS f, {fw} AS fw, r.fn + CASE WHEN s.c IS NULL THEN 0 ELSE 1 END AS fn,
             {s_} AS sl, {sw} AS sw, r.sn + CASE WHEN s.c IS NULL THEN 0 ELSE 1 END AS sn,
             r.g, r.gw, r.gn
      FROM r JOIN s ON s.Ticker = r.Ticker AND s.bar_no = r.bar_no + 1
    )
  )
),
o AS (
  SELECT Ticker, TradingDate, bar_no,
         CASE WHEN bar_no >= {mask} AND fn >= {fast} AND sn >= {slow} THEN f - sl END AS line,
         CASE WHEN bar_no >= {mask} AND gn >= {sign} THEN g END AS signal
  FROM r
)
SELECT Ticker, TradingDate, bar_no, {", ".join(cols)} FROM o
""")


def window_sql(kind: str, n: int, out: str, dev: float = 2.0, mask: int | None = None, x: str = "c") -> str:
    """ROC, CMF, EoM, VWAP, SMA over ``n`` bars (``x`` is the input of SMA)."""
    mask = mask or n
    frame = f"WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    if kind == "roc":
        body = f"(c - lag(c, {n}) OVER p) / nullif(lag(c, {n}) OVER p, 0) * 100"
        return SERIES_SQL + f"\nSELECT Ticker, TradingDate, bar_no, CASE WHEN bar_no >= {mask} THEN {body} END AS {out}\nFROM s WINDOW p AS (PARTITION BY Ticker ORDER BY bar_no)\n"
    if kind == "cmf":
        return SERIES_SQL + _MONEY_FLOW + f"""
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} AND count(v) OVER f = {n} THEN sum(mv) OVER f / nullif(sum(v) OVER f, 0) END AS {out}
FROM m {frame}
"""
    if kind == "eom":
        return SERIES_SQL + f"""
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} THEN
         ((h - lag(h) OVER p) + (l - lag(l) OVER p)) * (h - l) / nullif(2 * v, 0) * 100000000 + 0e0
       END AS {out}
FROM s WINDOW p AS (PARTITION BY Ticker ORDER BY bar_no)
"""
    if kind == "vwap":
        return SERIES_SQL + f""",
p AS (SELECT *, (h + l + c) / 3 * v AS pv FROM s)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} AND count(pv) OVER f = {n} THEN sum(pv) OVER f / nullif(sum(v) OVER f, 0) END AS {out}
FROM p {frame}
"""
    if kind == "sma":
        return SERIES_SQL + f"""
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} AND count({x}) OVER f = {n} THEN avg({x}) OVER f END AS {out}
FROM s {frame}
"""
    raise ValueError(kind)


def bollinger_sql(n: int, dev: float, outs: tuple[str, str, str], mask: int | None = None) -> str:
    mask = mask or n
    d = repr(float(dev)) + "e0" if "e" not in repr(float(dev)) else repr(float(dev))
    hb, lb, wb = outs
    return SERIES_SQL + f""",
b AS (
  SELECT *, avg(c) OVER f AS mid, stddev_pop(c) OVER f AS sd, count(c) OVER f AS n
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {mask} AND n = {n} THEN mid + {d} * sd END AS {hb},
       CASE WHEN bar_no >= {mask} AND n = {n} THEN mid - {d} * sd END AS {lb},
       CASE WHEN bar_no >= {mask} AND n = {n} THEN ((mid + {d} * sd) - (mid - {d} * sd)) / nullif(mid, 0) * 100 END AS {wb}
FROM b
"""


def atr_sql(n: int, out: str) -> str:
    return _recursive(f""",
t AS (
  SELECT Ticker, TradingDate, bar_no, greatest(h - l, abs(h - lag(c) OVER f), abs(l - lag(c) OVER f)) AS tr
  FROM s WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no)
),
seed AS (
  SELECT Ticker, TradingDate, bar_no,
         avg(tr) OVER (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS atr
  FROM t
),
r AS (
  SELECT Ticker, TradingDate, bar_no, atr FROM seed WHERE bar_no = {n}
  UNION ALL
  SELECT t.Ticker, t.TradingDate, t.bar_no, (r.atr * {n - 1} + t.tr) / {n}
  FROM r JOIN t ON t.Ticker = r.Ticker AND t.bar_no = r.bar_no + 1
)
SELECT t.Ticker, t.TradingDate, t.bar_no, r.atr AS {out}
FROM t LEFT JOIN r ON r.Ticker = t.Ticker AND r.bar_no = t.bar_no
""")


def ema_sql(n: int, out: str) -> str:
    f_, fw = _ema_step("r.f", "r.fw", "s.c", f"(2e0 / {n + 1})")
    return _recursive(f""",
r AS (
  SELECT Ticker, TradingDate, bar_no, c AS f, 0 AS fw, CASE WHEN c IS NULL THEN 0 ELSE 1 END AS fn FROM s WHERE bar_no = 1
  UNION ALL
  SELECT s.Ticker, s.TradingDate, s.bar_no, {f_}, {fw}, r.fn + CASE WHEN s.c IS NULL THEN 0 ELSE 1 END
  FROM r JOIN s ON s.Ticker = r.Ticker AND s.bar_no = r.bar_no + 1
)
SELECT Ticker, TradingDate, bar_no, CASE WHEN bar_no >= {n} AND fn >= {n} THEN f END AS {out} FROM r
""")


def spec_set_sql(parts, null_columns=(), column_order=None) -> str:
    """Enriched daily bars for a configured spec set, given its statements in output order.

    ``null_columns`` are outputs of specs that cannot run (always NULL);
    ``column_order`` places them among the computed ones.
    """
    sql = enriched_sql(parts=parts)
    if not null_columns:
        return sql
    present = [c for _, _, cs in parts for c in cs]
    order = column_order or present + list(null_columns)
    keep = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" if c in null_columns else c for c in order)
    return f"SELECT * EXCLUDE ({', '.join(present)}), {keep} FROM ({sql})"


SWING_SQL = spec_set_sql([
    ("x1", rsi_sql(7, "sw_rsi_7"), ["sw_rsi_7"]),
    ("x2", stochastic_sql(5, 3, "sw_stk_5", "sw_std_5"), ["sw_stk_5", "sw_std_5"]),
    ("x3", williams_sql(5, "sw_wr_5"), ["sw_wr_5"]),
    ("x4", macd_sql(5, 13, 4, ("sw_macd_5_13", "sw_macds_4", "sw_macdh_5_13_4")), ["sw_macd_5_13", "sw_macds_4", "sw_macdh_5_13_4"]),
    ("x5", window_sql("roc", 5, "sw_roc_5", mask=5), ["sw_roc_5"]),
    ("x6", OBV_SQL.replace("crma_ta_vol_c_obv", "sw_obv"), ["sw_obv"]),
    ("x7", window_sql("cmf", 10, "sw_cmf_10"), ["sw_cmf_10"]),
    ("x8", ADI_SQL.replace("crma_ta_vol_adi", "sw_adi"), ["sw_adi"]),
    ("x9", window_sql("eom", 5, "sw_eom_5"), ["sw_eom_5"]),
    ("x10", window_sql("vwap", 10, "sw_vwap_10"), ["sw_vwap_10"]),
    ("x11", bollinger_sql(10, 2.5, ("sw_bbh_10", "sw_bbl_10", "sw_bbw_10")), ["sw_bbh_10", "sw_bbl_10", "sw_bbw_10"]),
    ("x12", atr_sql(7, "sw_atr_7"), ["sw_atr_7"]),
])

CUSTOM_SQL = spec_set_sql([
    ("x13", window_sql("sma", 50, "cu_sma_50"), ["cu_sma_50"]),
    ("x14", ema_sql(21, "cu_ema_21"), ["cu_ema_21"]),
    ("x15", window_sql("sma", 10, "cu_vol_sma_10", x="v"), ["cu_vol_sma_10"]),
])

FAULTY_SQL = spec_set_sql(
    [
        ("x16", macd_sql(12, 26, 9, ("fl_macd", "fl_macds")), ["fl_macd", "fl_macds"]),
        ("x17", atr_sql(30, "fl_atr_30"), ["fl_atr_30"]),
    ],
    null_columns=("fl_rsi_adj", "fl_kama_10"),
    column_order=["fl_rsi_adj", "fl_macd", "fl_macds", "fl_kama_10", "fl_atr_30"],
)


def _rsi_over(source_sql: str, col: str, n: int, out: str) -> str:
    """RSI of column ``col`` of another statement's rows (Ticker, TradingDate, bar_no, ...)."""
    return f"""
WITH RECURSIVE o AS ({source_sql}),
d AS (
  SELECT Ticker, TradingDate, bar_no,
         CAST(coalesce({col} - lag({col}) OVER (PARTITION BY Ticker ORDER BY bar_no), 0) AS DOUBLE) AS dl
  FROM o
),
r AS (
  SELECT Ticker, TradingDate, bar_no, 0e0 AS u, 0e0 AS dn FROM d WHERE bar_no = 1
  UNION ALL
  SELECT d.Ticker, d.TradingDate, d.bar_no, r.u * {n - 1} / {n} + greatest(d.dl, 0) / {n}, r.dn * {n - 1} / {n} + greatest(-d.dl, 0) / {n}
  FROM r JOIN d ON d.Ticker = r.Ticker AND d.bar_no = r.bar_no + 1
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {n} THEN CASE WHEN dn = 0 THEN 100 ELSE 100 - 100 / (1 + u / dn) END END AS {out}
FROM r
"""


def _bands_over(source_sql: str, col: str, n: int, dev: float, outs: tuple[str, str, str]) -> str:
    hb, lb, wb = outs
    return f"""
WITH o AS ({source_sql}),
b AS (
  SELECT *, avg({col}) OVER f AS mid, stddev_pop({col}) OVER f AS sd, count({col}) OVER f AS n
  FROM o WINDOW f AS (PARTITION BY Ticker ORDER BY bar_no ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
)
SELECT Ticker, TradingDate, bar_no,
       CASE WHEN bar_no >= {n} AND n = {n} THEN mid + {dev}e0 * sd END AS {hb},
       CASE WHEN bar_no >= {n} AND n = {n} THEN mid - {dev}e0 * sd END AS {lb},
       CASE WHEN bar_no >= {n} AND n = {n} THEN ((mid + {dev}e0 * sd) - (mid - {dev}e0 * sd)) / nullif(mid, 0) * 100 END AS {wb}
FROM b
"""


_CH_OBV = OBV_SQL.replace("crma_ta_vol_c_obv", "ch_obv")
_CH_RSI = _rsi_over(_CH_OBV, "ch_obv", 14, "ch_obv_rsi_14")

CHAINED_SQL = spec_set_sql([
    ("x1", _CH_OBV, ["ch_obv"]),
    ("x2", _CH_RSI, ["ch_obv_rsi_14"]),
    ("x3", _bands_over(_CH_RSI, "ch_obv_rsi_14", 20, 2, ("ch_bbh", "ch_bbl", "ch_bbw")), ["ch_bbh", "ch_bbl", "ch_bbw"]),
    ("x4", window_sql("roc", 6, "ch_roc"), ["ch_roc"]),
])
