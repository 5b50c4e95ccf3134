"""Plain sequential model of the indicator definitions, for brute-force checks.

Each function takes one series as Python lists (None for missing) in series
order and returns one list per output, None where there is no value. Nothing
here is vectorised or chunked: it is the slow, obvious reading of the rules.
"""

from __future__ import annotations

import math


def _clean(xs):
    return [None if (x is None or (isinstance(x, float) and math.isnan(x))) else float(x) for x in xs]


def _mask(vals, n):
    return [v if i + 1 >= n else None for i, v in enumerate(vals)]


def ema(xs, n=None, alpha=None, min_periods=0):
    a = alpha if alpha is not None else 2.0 / (n + 1)
    y, gap, seen, out = None, 0, 0, []
    for x in xs:
        if x is None:
            if y is not None:
                gap += 1
        else:
            seen += 1
            if y is None:
                y = x
            elif gap == 0:
                y = y + a * (x - y)
            else:
                b = (1 - a) ** (gap + 1)
                y = (b * y + a * x) / (b + a)
            gap = 0
        out.append(y if seen >= min_periods else None)
    return out


def wilder(xs, n):
    y, out = None, []
    for x in xs:
        y = x if y is None else y * (n - 1) / n + x / n
        out.append(y)
    return out


def rsi(close, n=14):
    c = _clean(close)
    us, ds = [], []
    for i, x in enumerate(c):
        d = 0.0 if i == 0 or x is None or c[i - 1] is None else x - c[i - 1]
        us.append(max(d, 0.0))
        ds.append(max(-d, 0.0))
    U, D = wilder(us, n), wilder(ds, n)
    out = [100.0 if d == 0 else 100.0 - 100.0 / (1.0 + u / d) for u, d in zip(U, D)]
    return _mask(out, n)


def _frame(xs, i, n):
    return xs[i - n + 1 : i + 1] if i + 1 >= n else None


def stochastic(high, low, close, n=14, k=3):
    h, l, c = _clean(high), _clean(low), _clean(close)
    K = []
    for i in range(len(c)):
        fh, fl = _frame(h, i, n), _frame(l, i, n)
        if fh is None or None in fh or None in fl or c[i] is None:
            K.append(None)
            continue
        hh, ll = max(fh), min(fl)
        K.append(None if hh == ll else 100.0 * (c[i] - ll) / (hh - ll))
    D = []
    for i in range(len(K)):
        f = _frame(K, i, k)
        D.append(None if f is None or None in f else sum(f) / k)
    return _mask(K, max(n, k)), _mask(D, max(n, k))


def williams_r(high, low, close, n=14):
    h, l, c = _clean(high), _clean(low), _clean(close)
    out = []
    for i in range(len(c)):
        fh, fl = _frame(h, i, n), _frame(l, i, n)
        if fh is None or None in fh or None in fl or c[i] is None:
            out.append(None)
            continue
        hh, ll = max(fh), min(fl)
        out.append(None if hh == ll else -100.0 * (hh - c[i]) / (hh - ll))
    return _mask(out, n)


def macd(close, fast=12, slow=26, sign=9):
    c = _clean(close)
    ef, es = ema(c, fast, min_periods=fast), ema(c, slow, min_periods=slow)
    line = [None if a is None or b is None else a - b for a, b in zip(ef, es)]
    sig = ema(line, sign, min_periods=sign)
    hist = [None if a is None or b is None else a - b for a, b in zip(line, sig)]
    n = max(fast, slow, sign)
    return _mask(line, n), _mask(sig, n), _mask(hist, n)


def roc(close, n=12):
    c = _clean(close)
    out = []
    for i, x in enumerate(c):
        p = c[i - n] if i >= n else None
        out.append(None if x is None or p is None or p == 0 else (x - p) / p * 100.0)
    return _mask(out, n)


def obv(close, volume):
    c = _clean(close)
    total, out = 0, []
    for i, v in enumerate(volume):
        if v is None:
            out.append(None)
            continue
        prev = c[i - 1] if i else None
        s = -v if (c[i] is not None and prev is not None and c[i] < prev) else v
        total += s
        out.append(total)
    return out


def _mfm(h, l, c):
    if h is None or l is None or c is None or h == l:
        return 0.0
    return ((c - l) - (h - c)) / (h - l)


def cmf(high, low, close, volume, n=20):
    h, l, c, v = _clean(high), _clean(low), _clean(close), _clean(volume)
    mv = [None if v[i] is None else _mfm(h[i], l[i], c[i]) * v[i] for i in range(len(c))]
    out = []
    for i in range(len(c)):
        fv, fm = _frame(v, i, n), _frame(mv, i, n)
        if fv is None or None in fv or sum(fv) == 0:
            out.append(None)
        else:
            out.append(sum(fm) / sum(fv))
    return _mask(out, n)


def adi(high, low, close, volume):
    h, l, c, v = _clean(high), _clean(low), _clean(close), _clean(volume)
    total, out = 0.0, []
    for i in range(len(c)):
        if v[i] is None:
            out.append(None)
            continue
        total += _mfm(h[i], l[i], c[i]) * v[i]
        out.append(total)
    return out


def eom(high, low, volume, n=14):
    h, l, v = _clean(high), _clean(low), _clean(volume)
    out = []
    for i in range(len(h)):
        if i == 0 or None in (h[i], l[i], h[i - 1], l[i - 1], v[i]) or v[i] == 0:
            out.append(None)
        else:
            out.append(((h[i] - h[i - 1]) + (l[i] - l[i - 1])) * (h[i] - l[i]) / (2 * v[i]) * 100000000)
    return _mask(out, n)


def vwap(high, low, close, volume, n=20):
    h, l, c, v = _clean(high), _clean(low), _clean(close), _clean(volume)
    pv = [None if None in (h[i], l[i], c[i], v[i]) else (h[i] + l[i] + c[i]) / 3 * v[i] for i in range(len(c))]
    out = []
    for i in range(len(c)):
        fp, fv = _frame(pv, i, n), _frame(v, i, n)
        if fp is None or None in fp or sum(fv) == 0:
            out.append(None)
        else:
            out.append(sum(fp) / sum(fv))
    return _mask(out, n)


def bollinger(close, n=20, dev=2.0):
    c = _clean(close)
    hb, lb, wb = [], [], []
    for i in range(len(c)):
        f = _frame(c, i, n)
        if f is None or None in f:
            hb.append(None), lb.append(None), wb.append(None)
            continue
        mid = sum(f) / n
        sd = math.sqrt(sum((x - mid) ** 2 for x in f) / n)
        h, lo = mid + dev * sd, mid - dev * sd
        hb.append(h), lb.append(lo), wb.append(None if mid == 0 else (h - lo) / mid * 100)
    return _mask(hb, n), _mask(lb, n), _mask(wb, n)


def atr(high, low, close, n=14):
    h, l, c = _clean(high), _clean(low), _clean(close)
    tr = []
    for i in range(len(c)):
        cp = c[i - 1] if i else None
        terms = [h[i] - l[i] if None not in (h[i], l[i]) else None]
        if cp is not None:
            terms += [abs(h[i] - cp) if h[i] is not None else None, abs(l[i] - cp) if l[i] is not None else None]
        terms = [t for t in terms if t is not None]
        tr.append(max(terms) if terms else None)
    out, y, dead = [], None, False
    for i in range(len(c)):
        if i + 1 < n:
            out.append(None)
        elif i + 1 == n:
            vals = [t for t in tr[:n] if t is not None]
            y = sum(vals) / len(vals) if vals else None
            dead = y is None
            out.append(y)
        else:
            if dead or tr[i] is None:
                dead = True
                out.append(None)
            else:
                y = ((n - 1) * y + tr[i]) / n
                out.append(y)
    return out


def sma(xs, n):
    x = _clean(xs)
    out = []
    for i in range(len(x)):
        f = _frame(x, i, n)
        out.append(None if f is None or None in f else sum(f) / n)
    return out


def default_indicators(rows):
    """The 17 default columns for one series of dict rows (High, Low, Close, Volume)."""
    H = [r.get("High") for r in rows]
    L = [r.get("Low") for r in rows]
    C = [r.get("Close") for r in rows]
    V = [r.get("Volume") for r in rows]
    k, d = stochastic(H, L, C)
    line, sig, hist = macd(C)
    bh, bl, bw = bollinger(C)
    return {
        "crma_ta_mom_c_rsi_14d": rsi(C),
        "crma_ta_mom_c_stochk_14d": k,
        "crma_ta_mom_c_stochd_14d": d,
        "crma_ta_mom_c_wr_14d": williams_r(H, L, C),
        "crma_ta_mom_c_macd_12_26": line,
        "crma_ta_mom_c_macds_9d": sig,
        "crma_ta_mom_c_macdh_12_26_9": hist,
        "crma_ta_mom_c_roc_12d": roc(C),
        "crma_ta_vol_c_obv": obv(C, V),
        "crma_ta_vol_cmf_20d": cmf(H, L, C, V),
        "crma_ta_vol_adi": adi(H, L, C, V),
        "crma_ta_vol_eom_14d": eom(H, L, V),
        "crma_ta_vol_vwap_20d": vwap(H, L, C, V),
        "crma_ta_vlt_c_bbh_20d": bh,
        "crma_ta_vlt_c_bbl_20d": bl,
        "crma_ta_vlt_c_bbw_20d": bw,
        "crma_ta_vlt_c_atr_14d": atr(H, L, C),
    }


def close_enough(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
