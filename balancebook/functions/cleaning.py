"""Cell-cleansing jobs for raw spreadsheet and CSV text.

Each cleaner is a table job ``(df, src, dst=None, **options) -> DataFrame`` that
adds (or replaces) one typed column, built only from Spark's native
expressions, so the work stays in the JVM under whole-stage codegen and never
crosses into Python.  Intermediate values that are used more than once are
staged as temporary columns: Catalyst keeps an expensive staged value computed
once instead of copying its regex chain into every use, which keeps the
generated code small enough to compile.

Shared contract of every cleaner: any cell is accepted, nothing raises (ANSI
mode included), and a value that cannot be understood becomes NULL.  A cell is
*missing* when it is NULL or empty once outer whitespace is removed; outer
whitespace means Unicode whitespace plus the separators U+001C–U+001F.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outer whitespace: the Unicode White_Space characters plus the information
# separators U+001C–U+001F (the set Python's str.strip removes).
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tokens that mean "no value" in percent and money cells, compared upper-cased.
NULL_TOKENS = ["N/A", "NA", "NIL", "-", "--", "NM"]

# A finite plain number: optional sign, ASCII digits with optional fraction (or a
# fraction alone) and an optional exponent.  Rejects inf, nan, 1_000, 5d, 0x1p3.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Exchange suffixes removed once from the end of a ticker.
TICKER_SUFFIXES = ["NS", "BO", "NSE", "BSE", "MCX"]
TICKER_MAX_LENGTH = 20

# Currency symbols deleted from money cells, and unit words dropped (never scaled).
CURRENCY_SYMBOLS = "₹$€£¥"
MONEY_UNITS = ["Cr", "Crore", "Lakh", "Mn", "M", "B", "K"]

YEAR_MIN, YEAR_MAX = 2000, 2100

_counter = itertools.count()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------------------
# Column expressions.  Inputs should be cheap references (a column or a staged
# value): expressions below reuse their input several times.
# ---------------------------------------------------------------------------


def strip(c: Column | str) -> Column:
    """Remove outer Unicode whitespace (and U+001C–U+001F); NULL stays NULL.

    ``btrim`` with an explicit character set avoids a regex per cell.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def missing_to_null(c: Column | str) -> Column:
    """NULL, empty or blank becomes NULL; anything else the stripped text."""
    return F.nullif(strip(c), F.lit(""))


def ticker_expr(c: Column | str) -> Column:
    """Canonical ticker: upper case, one exchange suffix removed, only A–Z 0–9 & -, 20 chars.

    The chain is linear (each step uses the previous one once), so it is safe
    to use inline, for instance as a join key.
    """
    u = F.upper(missing_to_null(c))
    suffix = r"\.(?:" + "|".join(TICKER_SUFFIXES) + r")\z"
    kept = F.regexp_replace(F.regexp_replace(u, suffix, ""), r"[^A-Z0-9&\-]", "")
    return F.substring(F.nullif(kept, F.lit("")), 1, TICKER_MAX_LENGTH)


def text_expr(c: Column | str, max_length: int | None = None) -> Column:
    """Clean prose, keeping line breaks (a linear chain, safe to use inline).

    Control characters other than tab, LF and CR are deleted; runs of spaces
    and tabs become one space; every line break (LF, CR, CRLF, U+0085, U+2028,
    U+2029) becomes LF; each line and then the whole text is stripped, inner
    blank lines kept; empty gives NULL.  Truncation to ``max_length`` is last.
    """
    t = F.regexp_replace(_col(c), r"[\x{00}-\x{08}\x{0b}\x{0c}\x{0e}-\x{1f}\x{7f}]", "")
    t = F.regexp_replace(t, r"[ \t]+", " ")
    t = F.regexp_replace(t, r"\r\n|[\r\x{85}\x{2028}\x{2029}]", "\n")
    t = F.regexp_replace(t, r"(?U)[\s&&[^\n]]*\n[\s&&[^\n]]*", "\n")
    t = F.nullif(strip(t), F.lit(""))
    if max_length is not None:
        t = F.substring(t, 1, int(max_length))
    return t


def _number_candidate(s: Column) -> Column:
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def _finite(d: Column) -> Column:
    # The pattern already refuses inf and nan text; only overflow (1e999) remains.
    return F.when(F.abs(d) < F.lit(float("inf")), d)


# ---------------------------------------------------------------------------
# Staging helper
# ---------------------------------------------------------------------------

Stage = tuple[str, Callable[[Callable[[str], Column]], Column]]


def _staged(df: DataFrame, src: str, dst: str | None, stages: list[Stage]) -> DataFrame:
    """Run ``stages`` as successive columns and keep only the last one, as ``dst``.

    Each stage builder receives ``ref(name)``, a reference to an earlier stage;
    ``ref("in")`` is the source column.
    """
    dst = dst or src
    tag = f"__c{next(_counter)}_"
    names = {"in": F.col(f"`{src}`")}

    def ref(name: str) -> Column:
        return names[name]

    temps = []
    for name, build in stages:
        tmp = tag + name
        df = df.withColumn(tmp, build(ref))
        names[name] = F.col(f"`{tmp}`")
        temps.append(tmp)
    last = temps[-1]
    out = df.withColumn(dst, F.col(f"`{last}`"))
    return out.drop(*[t for t in temps if t != dst])


# ---------------------------------------------------------------------------
# Cleaners (table jobs)
# ---------------------------------------------------------------------------


def clean_missing(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """NULL, empty or blank becomes NULL; anything else the stripped text.

    Inner text, case and Unicode are kept; tokens such as ``N/A`` are text here.
    """
    return _staged(df, src, dst, [("v", lambda r: missing_to_null(r("in")))])


def clean_fiscal_year(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Fiscal-year label to an int year in 2000–2100, or NULL.

    Upper-case, then the first branch that applies: (a) ``FY`` + 2–4 digits;
    (b) 4 digits, ``-`` or ``/``, 2–4 digits (the second number is the year);
    in (a) and (b) a number under 100 gains 2000 and an out-of-range number is
    final NULL.  (c) the value has an ASCII letter and its first run of four
    digits is in range.  (d) a strict number whose truncation is in range.
    ``FY2023-24`` gives 2023, ``2024-03`` gives 2003 and ``Mar-24`` gives NULL.
    """

    def short_year(digits: Column) -> Column:
        n = digits.cast("int")
        n = F.when(n < 100, n + 2000).otherwise(n)
        return F.when(n.between(YEAR_MIN, YEAR_MAX), n)

    def branches(r):
        u = r("u")
        run4 = r("run4").cast("int")
        run4_year = F.when(u.rlike("[A-Z]") & run4.between(YEAR_MIN, YEAR_MAX), run4)
        d = r("d")
        num_year = F.when((d >= YEAR_MIN) & (d < YEAR_MAX + 1), F.floor(d).cast("int"))
        return (
            F.when(u.isNull(), F.lit(None).cast("int"))
            .when(r("fy") != "", short_year(r("fy")))
            .when(r("span") != "", short_year(r("span")))
            .when(run4_year.isNotNull(), run4_year)
            .otherwise(num_year)
        )

    return _staged(df, src, dst, [
        ("u", lambda r: F.upper(missing_to_null(r("in")))),
        ("fy", lambda r: F.regexp_extract(r("u"), r"(?U)^FY\s*([0-9]{2,4})\z", 1)),
        ("span", lambda r: F.regexp_extract(r("u"), r"(?U)^[0-9]{4}\s*[-/]\s*([0-9]{2,4})\z", 1)),
        ("run4", lambda r: F.nullif(F.regexp_extract(r("u"), r"([0-9]{4})", 1), F.lit(""))),
        ("d", lambda r: _number_candidate(r("u"))),
        ("v", branches),
    ])


def clean_ticker(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Canonical ticker; ``zylor.ns`` gives ``ZYLOR``, ``A.NS.BO`` gives ``ANS``, ``.NS`` NULL."""
    return _staged(df, src, dst, [("v", lambda r: ticker_expr(r("in")))])


def _title_case(c: Column) -> Column:
    """Capitalise every run of letters (a run starts after any non-letter)."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.array_join(fixed, "")


def clean_company_name(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Tidy a company name; title-case it when more than 70% of its letters are capitals.

    Control characters U+0000–U+001F and U+007F are deleted (so a tab between
    words joins them), whitespace runs collapse to one space, and the result is
    stripped.  ``K&R LTD`` gives ``K&R Ltd``; ``QRST Bank`` is left alone.
    """

    def tidy(r):
        t = F.regexp_replace(missing_to_null(r("in")), r"[\x{00}-\x{1f}\x{7f}]", "")
        return F.nullif(strip(F.regexp_replace(t, r"(?U)\s+", " ")), F.lit(""))

    def cased(r):
        t = r("t")
        letters = F.regexp_count(t, F.lit(r"\p{L}"))
        capitals = F.regexp_count(t, F.lit(r"\p{Lu}"))
        mostly_caps = (letters > 0) & (capitals * 10 > letters * 7)
        return F.when(mostly_caps, _title_case(t)).otherwise(t)

    return _staged(df, src, dst, [("t", tidy), ("v", cased)])


def clean_percentage(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Percent text to a double in percent points, never rescaled.

    Commas and ``%`` are deleted; the null tokens give NULL; parentheses are not
    understood.  ``23.5 %`` gives 23.5, ``0.235`` stays 0.235, ``(5%)`` is NULL.
    """
    return _staged(df, src, dst, [
        ("s", lambda r: strip(F.regexp_replace(missing_to_null(r("in")), "[,%]", ""))),
        ("d", lambda r: F.when(~F.upper(r("s")).isin(NULL_TOKENS), _number_candidate(r("s")))),
        ("v", lambda r: _finite(r("d"))),
    ])


def clean_currency(df: DataFrame, src: str, dst: str | None = None, scale: float = 1.0) -> DataFrame:
    """Money text to a signed double times ``scale``.

    In order: null tokens; parentheses around the whole value mean negative;
    currency symbols deleted; one trailing unit word dropped without scaling;
    commas deleted; a leading ``-`` flips the sign.  ``(-500)`` gives 500,
    ``(₹500 Cr)`` gives -500 and ``₹(500)``, ``Rs. 500``, ``5 Lakhs`` give NULL.
    """
    units = r"(?iU)\s*(?:" + "|".join(MONEY_UNITS) + r")\s*\z"

    def body(r):
        s = r("s")
        inner = F.regexp_extract(s, r"^\(([^)]+)\)\z", 1)
        b = F.when(r("paren"), inner).otherwise(s)
        b = F.regexp_replace(b, "[" + CURRENCY_SYMBOLS + "]", "")
        return strip(F.regexp_replace(F.regexp_replace(b, units, ""), ",", ""))

    def number(r):
        b = r("b")
        unsigned = F.when(b.startswith("-"), strip(F.substring(b, 2, 1 << 30))).otherwise(b)
        return _number_candidate(unsigned)

    def signed(r):
        negative = r("paren") != r("b").startswith("-")
        d = _finite(r("d"))
        value = F.when(negative, -d).otherwise(d)
        return F.when(~F.upper(r("s")).isin(NULL_TOKENS), value * F.lit(float(scale)))

    return _staged(df, src, dst, [
        ("s", lambda r: missing_to_null(r("in"))),
        ("paren", lambda r: r("s").rlike(r"^\([^)]+\)\z")),
        ("b", body),
        ("d", number),
        ("v", signed),
    ])


def clean_text(df: DataFrame, src: str, dst: str | None = None, max_length: int | None = None) -> DataFrame:
    """Clean free prose (see :func:`text_expr`), optionally truncated to ``max_length``."""
    return _staged(df, src, dst, [("v", lambda r: text_expr(r("in"), max_length))])


def clean_url(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """http(s) URL with lower-cased scheme and host; the rest of the first line kept as is.

    The host must open with a non-empty label, a dot and a character that is
    not a dot, slash or space, so ``http://localhost`` and ``ftp://x`` are NULL.
    """
    shape = r"(?id)^(https?://[^/]+)(.*)"
    return _staged(df, src, dst, [
        ("s", lambda r: missing_to_null(r("in"))),
        ("u", lambda r: F.when(
            F.regexp_extract(r("s"), shape, 1) != "",
            F.concat(F.lower(F.regexp_extract(r("s"), shape, 1)), F.regexp_extract(r("s"), shape, 2)),
        )),
        ("v", lambda r: F.when(r("u").rlike(r"(?U)^https?://[^./\s]+\.[^./\s]"), r("u"))),
    ])


def coerce_dates(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """``yyyy-MM-dd`` with an optional `` HH:mm:ss`` to a date, time dropped; else NULL.

    The day must exist: ``2019-02-29`` and ``31-02-2021`` give NULL, as do
    other layouts such as ``Mar 5, 2020``.
    """
    day = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    stamp = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return _staged(df, src, dst, [
        ("s", lambda r: missing_to_null(r("in"))),
        ("v", lambda r: F.when(r("s").rlike(day), F.try_to_timestamp(r("s"), F.lit("yyyy-MM-dd")).cast("date"))
         .when(r("s").rlike(stamp), F.try_to_timestamp(r("s"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("date"))),
    ])


def coerce_double(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Plain numeric parse to a double; commas, units and ``inf``/``nan`` give NULL."""
    return _staged(df, src, dst, [
        ("s", lambda r: missing_to_null(r("in"))),
        ("d", lambda r: _number_candidate(r("s"))),
        ("v", lambda r: _finite(r("d"))),
    ])


def coerce_long(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """Plain numeric parse to a whole-number long: ``3500.5`` is NULL, ``1e6`` is 1000000."""

    def integral(r):
        s, d = r("s"), r("d")
        exact = F.when(d.isNotNull(), s.try_cast("decimal(38,18)"))
        whole = F.when(exact == F.floor(exact), exact.try_cast("bigint"))
        return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("bigint")).otherwise(whole)

    return _staged(df, src, dst, [
        ("s", lambda r: missing_to_null(r("in"))),
        ("d", lambda r: _number_candidate(r("s"))),
        ("v", integral),
    ])


def coerce_int(df: DataFrame, src: str, dst: str | None = None) -> DataFrame:
    """As :func:`coerce_long`, but the value must also fit an int (``2023.0`` is 2023)."""
    out = dst or src
    df = coerce_long(df, src, out)
    return df.withColumn(out, F.when(F.col(out).between(-(2**31), 2**31 - 1), F.col(out).cast("int")))


CLEANERS: dict[str, Callable[..., DataFrame]] = {
    "missing": clean_missing,
    "fiscal_year": clean_fiscal_year,
    "ticker": clean_ticker,
    "company_name": clean_company_name,
    "percentage": clean_percentage,
    "currency": clean_currency,
    "text": clean_text,
    "url": clean_url,
    "date": coerce_dates,
    "double": coerce_double,
    "long": coerce_long,
    "int": coerce_int,
}


def apply_cleaners(df: DataFrame, plan: dict[str, tuple]) -> DataFrame:
    """Apply several cleaners: ``plan`` maps an output column to ``(kind, src, options)``."""
    for dst, spec in plan.items():
        kind, src = spec[0], spec[1]
        opts = spec[2] if len(spec) > 2 else {}
        df = CLEANERS[kind](df, src, dst, **opts)
    return df
