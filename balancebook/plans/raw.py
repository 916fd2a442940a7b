"""Lazy curated tables built straight from a folder of raw sheets.

``RawLoads(spark, source_dir)`` exposes every staged load and its accepted
rows as DataFrames, built once per instance so a query that needs a table in
several places shares one plan.  Companies are checkpointed once (reliably, in
the shared checkpoint folder): their ids are referenced by every child load,
and a materialised copy keeps the numbering fixed and the lineage short.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import SOURCE_ORDER
from ..session import checkpoint_df
from ..sources.tables import read_sheet
from . import loads as L


class RawLoads:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def sheet(self, name: str) -> DataFrame:
        return read_sheet(self.spark, self.source_dir, name)

    # dimensions -----------------------------------------------------------
    @cached_property
    def sectors_staged(self) -> L.Staged:
        return L.stage_sectors(self.sheet("sector_list"))

    @cached_property
    def sectors(self) -> DataFrame:
        return self.sectors_staged.accepted

    @cached_property
    def companies_staged(self) -> L.Staged:
        return L.stage_companies(self.sheet("company_master"), self.sectors).written()

    @cached_property
    def companies(self) -> DataFrame:
        """Accepted companies with ids 1, 2, 3, … in source order (materialised once)."""
        acc = self.companies_staged.rows.where(F.size(L.VIOLATIONS) == 0).drop("company_id")
        from ..operators.ordering import number_in_order

        numbered = number_in_order(acc, SOURCE_ORDER, out="company_id")
        return checkpoint_df(numbered.select(*L.COMPANIES.names, *SOURCE_ORDER)).select(*L.COMPANIES.names)

    @cached_property
    def company_dim(self) -> DataFrame:
        return self.companies.select("company_id", "ticker")

    # annual statements ------------------------------------------------------
    @cached_property
    def pl_staged(self) -> L.Staged:
        return L.stage_profitloss(self.sheet("pl_sheet"), self.company_dim).written()

    @cached_property
    def pl(self) -> DataFrame:
        return self.pl_staged.accepted

    @cached_property
    def bs_staged(self) -> L.Staged:
        return L.stage_balancesheet(self.sheet("bs_sheet"), self.company_dim).written()

    @cached_property
    def bs(self) -> DataFrame:
        return self.bs_staged.accepted

    @cached_property
    def cf_staged(self) -> L.Staged:
        return L.stage_cashflow(self.sheet("cf_sheet"), self.company_dim).written()

    @cached_property
    def cf(self) -> DataFrame:
        return self.cf_staged.accepted

    # flat sheets ---------------------------------------------------------------
    @cached_property
    def analysis_staged(self) -> L.Staged:
        return L.stage_analysis(self.sheet("analysis_sheet"), self.company_dim).written()

    @cached_property
    def analysis(self) -> DataFrame:
        return self.analysis_staged.accepted

    @cached_property
    def ratios_staged(self) -> L.Staged:
        return L.stage_financial_ratios(self.sheet("ratio_sheet"), self.company_dim).written()

    @cached_property
    def ratios(self) -> DataFrame:
        return self.ratios_staged.accepted

    @cached_property
    def documents_staged(self) -> L.Staged:
        return L.stage_documents(self.sheet("filing_index"), self.company_dim).written()

    @cached_property
    def documents(self) -> DataFrame:
        return self.documents_staged.accepted

    @cached_property
    def proscons_staged(self) -> L.Staged:
        return L.stage_prosandcons(self.sheet("pros_cons"), self.company_dim).written()

    @cached_property
    def proscons(self) -> DataFrame:
        return self.proscons_staged.accepted

    # prices --------------------------------------------------------------------
    @cached_property
    def prices_staged(self) -> L.Staged:
        return L.stage_prices(self.sheet("price_feed"), self.company_dim).written()

    @cached_property
    def prices(self) -> DataFrame:
        return self.prices_staged.accepted

    def unchecked(self, name: str) -> DataFrame:
        """Staged rows of a table with no rule enforced (what the quality rules inspect)."""
        staged = {
            "companies": self.companies_staged, "profitandloss": self.pl_staged,
            "balancesheet": self.bs_staged, "cashflow": self.cf_staged,
            "stock_prices": self.prices_staged, "analysis": self.analysis_staged,
            "financial_ratios": self.ratios_staged, "documents": self.documents_staged,
            "prosandcons": self.proscons_staged,
        }[name]
        return staged.rows.select(*[c for c in staged.rows.columns if c != L.VIOLATIONS])

    def accepted(self, name: str) -> DataFrame:
        return {
            "sectors": self.sectors, "companies": self.companies, "profitandloss": self.pl,
            "balancesheet": self.bs, "cashflow": self.cf, "stock_prices": self.prices,
            "analysis": self.analysis, "financial_ratios": self.ratios, "documents": self.documents,
            "prosandcons": self.proscons,
        }[name]
