"""Brute-force analytics and quality rules over brute-force loads (plain pandas), for tests only."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def rnd(x, places=2):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def fmt2(x):
    return f"{rnd(x):.2f}"


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def latest(df: pd.DataFrame) -> pd.DataFrame:
    df = df[df.year.notna()]
    idx = df.groupby("company_id").year.idxmax()
    return df.loc[idx]


def who(df, L):
    c = L.companies[["company_id", "company_name", "ticker", "sector_id"]]
    out = df.merge(c, on="company_id", how="inner")
    return out.merge(L.sectors, on="sector_id", how="left")


def _rank_kept(rows, key):
    return [1 + sum(1 for o in rows if o[key] > r[key]) for r in rows]


def _top(df, metric, k, asc_ticker=True):
    recs = [r for r in df.to_dict("records")]
    recs.sort(key=lambda r: (-r[metric], r["ticker"]))
    kept = recs[:k]
    for r, rank in zip(kept, _rank_kept(kept, metric)):
        r["_rank"] = rank
    return kept


def q01(L, k=10):
    cands = latest(L.pl)
    cands = cands[cands.sales.notna()]
    recs = who(cands, L).to_dict("records")
    out = []
    for r in recs:
        rank = 1 + sum(1 for o in recs if o["sales"] > r["sales"])
        if rank <= k:
            out.append(dict(revenue_rank=rank, company_name=r["company_name"], ticker=r["ticker"],
                            sector_name=_none(r["sector_name"]), year=r["year"], sales_cr=rnd(r["sales"]),
                            sales_billion_inr=rnd(r["sales"] / 10000)))
    return pd.DataFrame(out)


def _latest_top(df, L, metric, cond, k):
    cands = latest(df)
    cands = cands[cond(cands)]
    return _top(who(cands, L), metric, k)


def q02(L):
    return pd.DataFrame([dict(roe_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                              sector_name=_none(r["sector_name"]), year=r["year"], roe_pct=rnd(r["roe"]),
                              roce_pct=rnd(r["roce"]))
                         for r in _latest_top(L.analysis, L, "roe", lambda d: d.roe.notna(), 10)])


def q03(L):
    return pd.DataFrame([dict(opm_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                              sector_name=_none(r["sector_name"]), year=r["year"], opm_pct=rnd(r["opm_percent"]),
                              sales_cr=rnd(r["sales"]), op_profit_cr=rnd(r["operating_profit"]))
                         for r in _latest_top(L.pl, L, "opm_percent", lambda d: d.opm_percent > 0, 10)])


def q06(L):
    return pd.DataFrame([dict(eps_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                              sector_name=_none(r["sector_name"]), year=r["year"], eps_rs=rnd(r["eps"]),
                              net_profit_cr=rnd(r["net_profit"]), sales_cr=rnd(r["sales"]))
                         for r in _latest_top(L.pl, L, "eps", lambda d: d.eps > 0, 10)])


def q04(L):
    rows = latest(L.pl)
    rows = who(rows[rows.net_profit.notna()], L)
    out = []
    for name, g in rows.groupby(rows.sector_name.fillna("\0"), dropna=False):
        opm = [Decimal(repr(v)) for v in g.opm_percent if _none(v) is not None]
        np_ = [Decimal(repr(v)) for v in g.net_profit]
        out.append(dict(sector_name=None if name == "\0" else name, company_count=g.company_id.nunique(),
                        avg_net_profit_cr=rnd(float(sum(np_) / len(np_))), total_net_profit_cr=rnd(float(sum(np_))),
                        avg_opm_pct=rnd(float(sum(opm) / len(opm))) if opm else None,
                        min_net_profit_cr=rnd(g.net_profit.min()), max_net_profit_cr=rnd(g.net_profit.max())))
    return pd.DataFrame(out)


def q05(L):
    pos = L.pl[L.pl.sales > 0]
    recs = []
    for cid, g in pos.groupby("company_id"):
        if g.year.nunique() < 3:
            continue
        g = g.sort_values("year")
        s0, s1 = g.sales.iloc[0], g.sales.iloc[-1]
        n = g.year.nunique() - 1
        recs.append(dict(company_id=cid, start_year=g.year.iloc[0], end_year=g.year.iloc[-1], sales_start=s0,
                         sales_end=s1, revenue_cagr_pct=rnd(((s1 / s0) ** (1 / n) - 1) * 100)))
    df = who(pd.DataFrame(recs), L)
    kept = _top(df, "revenue_cagr_pct", 10)
    return pd.DataFrame([dict(cagr_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                              sector_name=_none(r["sector_name"]), start_year=r["start_year"], end_year=r["end_year"],
                              sales_start_cr=rnd(r["sales_start"]), sales_end_cr=rnd(r["sales_end"]),
                              revenue_cagr_pct=r["revenue_cagr_pct"]) for r in kept])


def q07(L):
    kept = _latest_top(L.analysis, L, "debt_to_equity", lambda d: d.debt_to_equity > 1, 15)
    bs = {(r["company_id"], r["year"]): r for r in L.bs.to_dict("records")}
    out = []
    for r in kept:
        b = bs.get((r["company_id"], r["year"]))
        nw = None
        if b is not None and _none(b["equity_capital"]) is not None:
            nw = b["equity_capital"] + (_none(b["reserves"]) or 0.0)
        out.append(dict(leverage_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                        sector_name=_none(r["sector_name"]), year=r["year"], debt_to_equity=rnd(r["debt_to_equity"]),
                        total_borrowings_cr=rnd(_none(b["borrowings"])) if b else None, net_worth_cr=rnd(nw),
                        interest_cover_x=rnd(_none(r["interest_cover"]))))
    return pd.DataFrame(out)


def q08(L):
    kept = _latest_top(L.cf, L, "cash_from_operating", lambda d: d.cash_from_operating.notna(), 10)
    bs = {(r["company_id"], r["year"]): r for r in L.bs.to_dict("records")}
    out = []
    for r in kept:
        b = bs.get((r["company_id"], r["year"]))
        out.append(dict(cf_rank=r["_rank"], company_name=r["company_name"], ticker=r["ticker"],
                        sector_name=_none(r["sector_name"]), year=r["year"],
                        operating_cf_cr=rnd(r["cash_from_operating"]), investing_cf_cr=rnd(_none(r["cash_from_investing"])),
                        financing_cf_cr=rnd(_none(r["cash_from_financing"])),
                        net_cash_flow_cr=rnd(_none(r["net_cash_flow"])),
                        investments_cr=rnd(_none(b["investments"])) if b else None))
    return pd.DataFrame(out)


def year_ago(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return dt.date(d.year - 1, 3, 1)


def q09(L):
    recs = []
    for cid, g in L.prices.groupby("company_id"):
        last = g.price_date.max()
        close = g[g.price_date == last].close_price.iloc[0]
        w = g[(g.price_date >= year_ago(last)) & (g.price_date <= last)]
        hi, lo = w.high_price.max(), w.low_price.min()
        if _none(hi) is None or _none(lo) is None or not hi > lo:
            continue
        recs.append(dict(company_id=cid, as_of_date=last, current_price=rnd(close), high_52w=rnd(hi), low_52w=rnd(lo),
                         pct_of_52w_range=rnd((close - lo) / (hi - lo) * 100, 1),
                         pct_from_52w_high=rnd((close / hi - 1) * 100), pct_from_52w_low=rnd((close / lo - 1) * 100)))
    df = who(pd.DataFrame(recs), L).to_dict("records")
    df.sort(key=lambda r: (r["pct_from_52w_high"], r["ticker"]))
    cols = ["company_name", "ticker", "sector_name", "as_of_date", "current_price", "high_52w", "low_52w",
            "pct_of_52w_range", "pct_from_52w_high", "pct_from_52w_low"]
    return pd.DataFrame([{c: _none(r[c]) for c in cols} for r in df[:20]])


def q10(L):
    cands = latest(L.pl)
    cands = cands[cands.dividend_payout > 0]
    cands = cands.merge(L.ratios[["company_id", "year", "dividend_yield"]], on=["company_id", "year"], how="left")
    recs = who(cands, L).to_dict("records")
    y = L.pl.year.max()
    recent = L.pl[L.pl.dividend_payout.notna() & (L.pl.year >= y - 2)]
    avg = {cid: (float(sum(Decimal(repr(v)) for v in g.dividend_payout) / len(g)), g.year.nunique())
           for cid, g in recent.groupby("company_id")}
    for r in recs:
        r["div_yield_pct"] = rnd(_none(r["dividend_yield"]), 4)
        r["div_payout_pct"] = rnd(r["dividend_payout"])
    recs.sort(key=lambda r: (r["div_yield_pct"] is None, -(r["div_yield_pct"] or 0), -r["div_payout_pct"], r["ticker"]))
    out = []
    for r in recs[:10]:
        yv = _none(r["dividend_yield"])
        if yv is None:
            greater = sum(1 for o in recs if _none(o["dividend_yield"]) is not None)
        else:
            greater = sum(1 for o in recs if _none(o["dividend_yield"]) is not None and o["dividend_yield"] > yv)
        a = avg.get(r["company_id"])
        out.append(dict(div_rank=1 + greater, company_name=r["company_name"], ticker=r["ticker"],
                        sector_name=_none(r["sector_name"]), year=r["year"], div_payout_pct=r["div_payout_pct"],
                        avg_div_payout_3yr=rnd(a[0]) if a else None, div_yield_pct=r["div_yield_pct"],
                        eps_rs=rnd(_none(r["eps"])), net_profit_cr=rnd(_none(r["net_profit"])),
                        data_years=a[1] if a else None))
    return pd.DataFrame(out)


def panel(L):
    parts = {"pl": (L.pl, ["sales", "net_profit", "opm_percent"]), "bs": (L.bs, ["total_assets", "borrowings"]),
             "cf": (L.cf, ["cash_from_operating"]), "an": (L.analysis, ["roe", "debt_to_equity"]),
             "fr": (L.ratios, ["pe_ratio", "dividend_yield"])}
    keys = set()
    for df, _ in parts.values():
        keys |= set(zip(df.company_id, df.year))
    out = pd.DataFrame(sorted(keys), columns=["company_id", "year"])
    for df, cols in parts.values():
        out = out.merge(df[["company_id", "year", *cols]], on=["company_id", "year"], how="left")
    return out.merge(L.companies[["company_id", "ticker", "sector_id"]], on="company_id", how="left")


def price_volatility(L):
    out = []
    comp = dict(zip(L.companies.company_id, L.companies.ticker))
    for cid, g in L.prices[L.prices.close_price > 0].groupby("company_id"):
        g = g.sort_values("price_date")
        rets = [math.log(b / a) for a, b in zip(g.close_price[:-1], g.close_price[1:])]
        g = g.assign(ret=[None] + rets, year=[d.year for d in g.price_date])
        for y, h in g.groupby("year"):
            vals = [v for v in h.ret if v is not None and v == v]
            sd = (sum((v - sum(vals) / len(vals)) ** 2 for v in vals) / (len(vals) - 1)) ** 0.5 if len(vals) > 1 else None
            out.append(dict(company_id=cid, ticker=comp[cid], year=y, trading_days=len(h),
                            annual_return_pct=rnd((h.close_price.iloc[-1] / h.close_price.iloc[0] - 1) * 100),
                            volatility_pct=rnd(sd * math.sqrt(252) * 100) if sd is not None else None))
    return pd.DataFrame(out)
