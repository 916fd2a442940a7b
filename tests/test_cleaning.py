"""Cell cleaners: known typed values, written as dirty text, must come back; clean values must stay as they are."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from balancebook.functions import cleaning as C

R = random.Random(11)
PADS = ["", " ", "  ", "\t"]


def indian(n: int) -> str:
    """Digits grouped as in 12,34,567."""
    head, tail = str(n)[:-3], str(n)[-3:]
    groups = []
    while head:
        groups.insert(0, head[-2:])
        head = head[:-2]
    return ",".join([*groups, tail])


def padded(s: str) -> str:
    return R.choice(PADS) + s + R.choice(PADS)


def years():
    for y in range(2001, 2099, 7):
        for s in (f"FY{y}", f"fy{y % 100:02d}", f"{y - 1}-{y % 100:02d}", str(y), f"{y}.0"):
            yield padded(s), y


def tickers():
    for _ in range(40):
        code = "".join(R.choices("BCDGHJKLMPQRTVWXYZ", k=7))
        yield padded(R.choice([code, code.lower()]) + R.choice(["", ".NS", ".bo", ".NSE", ".bse"])), code


def percents():
    for _ in range(40):
        v = round(R.uniform(-400, 4000), 2)
        yield padded(f"{v:,.2f}" + R.choice(["", "%", " %"])), v


def amounts():
    for _ in range(60):
        whole, cents = R.randrange(10**3, 10**9), R.randrange(100)
        v = float(f"{whole}.{cents:02d}")
        s = R.choice(["", "₹", "₹ "]) + indian(whole) + f".{cents:02d}" + R.choice(["", " Cr"])
        yield (padded(f"({s})"), -v) if R.random() < 0.4 else (padded(s), v)


def proses():
    for _ in range(40):
        words = ["".join(R.choices("abcdéöß", k=R.randrange(1, 7))) for _ in range(R.randrange(1, 9))]
        yield padded(R.choice([" ", "  ", " \t"]).join(words)), " ".join(words)


def urls():
    for _ in range(30):
        host, path = "".join(R.choices("abcxyz", k=6)) + ".example", f"/Doc{R.randrange(999)}.PDF"
        yield padded(R.choice(["https://", "HTTPS://"]) + R.choice([host, host.upper()]) + path), f"https://{host}{path}"
    yield from ((s, None) for s in ("report.example/a", "ftp://files.example/a"))


def days():
    for _ in range(40):
        d = dt.date(2015, 1, 1) + dt.timedelta(R.randrange(3600))
        yield padded(d.isoformat() + R.choice(["", " 09:30:01"])), d
        yield f"{d.year}-02-30", None


def wholes():
    for v in (0, 7, -12, 2**53 + 1, 2**63 - 1, -(2**63)):
        yield padded(str(v)), v
    yield from ((str(2**63), None), (f"{2**53 + 1}.0", 2**53 + 1), ("9210000000000000000", 9210000000000000000), ("9.21e18", 9210000000000000000), ("7.25", None))


def decimals():
    for _ in range(30):
        v = R.uniform(-1e6, 1e6)
        yield padded(repr(v)), v
    yield "1,5", None


CASES = {C.clean_fiscal_year: years, C.clean_ticker: tickers, C.clean_percentage: percents, C.clean_currency: amounts, C.clean_text: proses,
         C.clean_url: urls, C.coerce_dates: days, C.coerce_long: wholes, C.coerce_double: decimals}


def cleaned(spark, clean, values):
    frame = spark.createDataFrame(list(enumerate(values)), "i int, raw string")
    return [r.v for r in sorted(clean(frame, "raw", "v").collect(), key=lambda r: r.i)]


@pytest.mark.parametrize("clean", list(CASES), ids=lambda f: f.__name__)
def test_known_values_come_back(spark, clean):
    cases = [*CASES[clean](), (None, None), ("", None), (" \t", None)]
    for (raw, want), got in zip(cases, cleaned(spark, clean, [raw for raw, _ in cases]), strict=True):
        assert got == want, (raw, got, want)


def test_shouted_company_names_are_calmed_and_others_kept(spark):
    names = [" ".join("".join(R.choices("bcdfglmnrst", k=6)).capitalize() for _ in range(3)) for _ in range(20)]
    assert cleaned(spark, C.clean_company_name, [n.upper() for n in names]) == names
    assert cleaned(spark, C.clean_company_name, [padded(n.replace(" ", "  ")) for n in names]) == names


@pytest.mark.parametrize("clean", [C.clean_ticker, C.clean_company_name, C.clean_text, C.clean_url], ids=lambda f: f.__name__)
def test_cleaning_twice_changes_nothing(spark, odd, clean):
    sheets = {C.clean_ticker: ("pl_sheet", "ticker"), C.clean_company_name: ("company_master", "company_name"),
              C.clean_text: ("pros_cons", "description"), C.clean_url: ("filing_index", "url")}
    sheet, column = sheets[clean]
    values = [r[0] for r in spark.read.parquet(f"{odd}/{sheet}.parquet").select(column).distinct().collect()]
    once = cleaned(spark, clean, values)
    assert any(v is not None for v in once) and cleaned(spark, clean, once) == once


def test_truncation_and_scale(spark):
    frame = spark.createDataFrame([("blue lagoon",)], "raw string")
    assert C.clean_text(frame, "raw", "v", max_length=4).first().v == "blue"
    assert C.clean_currency(spark.createDataFrame([("7",)], "raw string"), "raw", "v", scale=100).first().v == 700.0
