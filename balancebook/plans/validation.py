"""Run every data-quality rule in one job, write the failure report once, summarise what was written."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import clean_ticker
from ..operators import quality as Q
from ..operators.ordering import number_in_order
from ..schema import MIN_ROWS, SOURCE_ORDER
from ..sources import sinks
from .raw import RawLoads

FAILURE_SCHEMA = ", ".join(f"{c} string" for c in Q.FAILURE_COLUMNS[:-1]) + ", checked_at timestamp"


@dataclass
class ValidationResult:
    failures: DataFrame
    summary: DataFrame
    skipped: list[str] = field(default_factory=list)


def rule_frames(r: RawLoads) -> tuple[list[DataFrame], list[str]]:
    """Every rule's failures as lazy frames, plus the rules skipped for a missing table or column.

    Row rules over the same table share one scan: the five P&L rules are a
    single pass over the staged P&L.
    """
    frames, skipped = [], []

    def attempt(name, build):
        try:
            frames.append(build())
        except (FileNotFoundError, KeyError, ValueError) as exc:
            skipped.append(f"{name}: {exc}")
        except Exception as exc:
            if type(exc).__name__ in ("AnalysisException", "PySparkValueError"):
                skipped.append(f"{name}: {exc}")
            else:
                raise

    attempt("DQ-01", lambda: Q.pk_unique(r.unchecked("documents"), "documents", "url"))
    attempt("DQ-02", lambda: Q.company_year_unique(r.unchecked("financial_ratios"), "financial_ratios"))
    attempt("DQ-03", lambda: Q.foreign_key(clean_ticker(r.sheet("price_feed").select("ticker"), "ticker"),
                                           "ticker", r.company_dim, "ticker", "stock_prices", "companies"))
    attempt("DQ-04", lambda: Q.row_failures(r.bs, [Q.balance_sheet_rule()]))
    attempt("DQ-05,06,08,09,11", lambda: Q.row_failures(r.unchecked("profitandloss"), [
        Q.operating_margin_rule(), Q.positive_sales_rule(), Q.tax_rate_rule(), Q.dividend_rule(),
        Q.eps_sign_rule(),
    ]))
    attempt("DQ-07", lambda: Q.row_failures(r.cf, [Q.net_cash_rule()]))
    attempt("DQ-10", lambda: Q.row_failures(number_in_order(r.unchecked("documents"), SOURCE_ORDER, out="id"),
                                            [Q.url_rule()]))
    attempt("DQ-12", lambda: Q.year_coverage(r.ratios, "financial_ratios", 3))
    attempt("DQ-13", lambda: Q.row_failures(r.unchecked("stock_prices"), [Q.ohlc_rule()]))
    attempt("DQ-14", lambda: Q.null_values({t: r.unchecked(t) for t in
                                            ("companies", "stock_prices", "profitandloss", "balancesheet")}))
    attempt("DQ-15", lambda: Q.duplicates(clean_ticker(r.sheet("company_master").select("ticker"), "ticker"),
                                          "companies", ["ticker"]))
    attempt("DQ-16", lambda: Q.completeness({t: r.accepted(t) for t in MIN_ROWS}, MIN_ROWS))
    return frames, skipped


def run_all(r: RawLoads, report_path: str) -> ValidationResult:
    """Union all rule failures, write the CSV report once, and summarise the written report.

    Failures never stop the run.  The returned failures are read back from the
    report, so the rules are evaluated exactly once.
    """
    frames, skipped = rule_frames(r)
    union = frames[0] if frames else Q.empty_failures(r.spark)
    for f in frames[1:]:
        union = union.unionByName(f)
    sinks.write_failures_csv(union, report_path)
    written = sinks.read_headed_csv(r.spark, report_path, FAILURE_SCHEMA)
    return ValidationResult(written, Q.summarize(written), skipped)


def summary_from_csv(spark, report_path: str) -> DataFrame:
    return Q.summarize(sinks.read_headed_csv(spark, report_path, FAILURE_SCHEMA))


__all__ = ["run_all", "rule_frames", "summary_from_csv", "ValidationResult"]
