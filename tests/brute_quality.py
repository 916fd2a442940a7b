"""Brute-force data-quality rules over brute-force loads, for tests only.

Each function returns a list of (rule_id, severity, table_name, column_name,
row_identifier, expected, actual) tuples.
"""

from __future__ import annotations

from collections import Counter
from .brute_queries import fmt2


def _n(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _show(v):
    v = _n(v)
    if v is None:
        return "None"
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def cy(r):
    return f"company_id={_show(r['company_id'])}, year={_show(r['year'])}"


def dq01(L):
    counts = Counter(_n(u) for u in L.documents_unchecked.url)
    return [("DQ-01", "CRITICAL", "documents", "url", _show(k), "unique", f"count={n}")
            for k, n in counts.items() if n > 1]


def dq02(L):
    counts = Counter((_n(a), _n(b)) for a, b in zip(L.ratios_unchecked.company_id, L.ratios_unchecked.year))
    return [("DQ-02", "CRITICAL", "financial_ratios", "(company_id, year)",
             cy({"company_id": k[0], "year": k[1]}), "unique pair", f"count={n}") for k, n in counts.items() if n > 1]


def _rows(df):
    return [{k: _n(v) for k, v in r.items()} for r in df.to_dict("records")]


def dq04(L):
    out = []
    for r in _rows(L.bs):
        a, li = r["total_assets"], r["total_liabilities"]
        if a is None or li is None or a == 0:
            continue
        ratio = abs(a - li) / abs(a)
        if ratio > 0.01:
            out.append(("DQ-04", "CRITICAL", "balancesheet", "total_assets vs total_liabilities", cy(r),
                        "assets ≈ liabilities (within 1%)",
                        f"diff={fmt2(ratio * 100)}%  assets={fmt2(a)}  liab={fmt2(li)}"))
    return out


def pl_rules(L):
    out = []
    for r in _rows(L.pl_unchecked):
        s, op, opm = r["sales"], r["operating_profit"], r["opm_percent"]
        if s is not None and op is not None and opm is not None and s != 0:
            comp = op / s * 100
            if abs(comp - opm) > 1.0:
                out.append(("DQ-05", "WARNING", "profitandloss", "opm_percent", cy(r), f"computed={fmt2(comp)}%",
                            f"stored={fmt2(opm)}%"))
        if s is not None and s <= 0:
            out.append(("DQ-06", "CRITICAL", "profitandloss", "sales", cy(r), "> 0", fmt2(s)))
        t = r["tax_percent"]
        if t is not None and (t < -10 or t > 100):
            out.append(("DQ-08", "WARNING", "profitandloss", "tax_percent", cy(r), "between -10 and 100", fmt2(t)))
        d = r["dividend_payout"]
        if d is not None and d < 0:
            out.append(("DQ-09", "WARNING", "profitandloss", "dividend_payout", cy(r), ">= 0", fmt2(d)))
        np_, eps = r["net_profit"], r["eps"]
        if np_ is not None and eps is not None and np_ * eps < 0:
            out.append(("DQ-11", "WARNING", "profitandloss", "eps", cy(r), "same sign as net_profit",
                        f"net_profit={fmt2(np_)}, eps={fmt2(eps)}"))
    return out


def dq07(L):
    out = []
    for r in _rows(L.cf):
        vals = [r["cash_from_operating"], r["cash_from_investing"], r["cash_from_financing"], r["net_cash_flow"]]
        if any(v is None for v in vals):
            continue
        s, n = sum(vals[:3]), vals[3]
        d = abs(n) if n != 0 else 1.0
        if abs(s - n) / d > 0.05:
            out.append(("DQ-07", "WARNING", "cashflow", "net_cash_flow", cy(r), f"sum={fmt2(s)}", f"stored={fmt2(n)}"))
    return out


def dq10(L, raw_docs):
    import re

    docs = L.documents_unchecked
    out = []
    for i, u in enumerate(docs.url, start=1):
        u = _n(u)
        if u is not None and not re.fullmatch(r"https?://[^\s/$.?#].[^\s]*", u, re.IGNORECASE):
            out.append(("DQ-10", "WARNING", "documents", "url", f"id={i}", "valid http/https URL", u[:120]))
    return out


def dq12(L):
    years = {}
    for cid, y in zip(L.ratios.company_id, L.ratios.year):
        years.setdefault(cid, set())
        if _n(y) is not None:
            years[cid].add(y)
    return [("DQ-12", "WARNING", "financial_ratios", "year", f"company_id={cid}", ">= 3 years", f"{len(ys)} years")
            for cid, ys in years.items() if len(ys) < 3]


def dq13(L):
    out = []
    for r in _rows(L.prices_unchecked):
        o, h, lo, c = r["open_price"], r["high_price"], r["low_price"], r["close_price"]
        if None in (o, h, lo, c):
            continue
        parts = []
        for cond, a, x, op, b, y in ((h < lo, "high", h, "<", "low", lo), (h < o, "high", h, "<", "open", o),
                                     (h < c, "high", h, "<", "close", c), (lo > o, "low", lo, ">", "open", o),
                                     (lo > c, "low", lo, ">", "close", c)):
            if cond:
                parts.append(f"{a}({fmt2(x)}) {op} {b}({fmt2(y)})")
        if parts:
            out.append(("DQ-13", "CRITICAL", "stock_prices", "OHLC",
                        f"company_id={r['company_id']}, date={r['price_date'].isoformat()}",
                        "high >= open/close/low; low <= open/close", "; ".join(parts)))
    return out


def dq16(L):
    mins = {"companies": (L.companies, 50), "profitandloss": (L.pl, 250), "balancesheet": (L.bs, 250),
            "cashflow": (L.cf, 250), "stock_prices": (L.prices, 1000), "financial_ratios": (L.ratios, 100)}
    return [("DQ-16", "WARNING", t, "row_count", "table-level", f">= {m} rows", f"{len(df)} rows")
            for t, (df, m) in mins.items() if len(df) < m]
