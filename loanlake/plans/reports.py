"""Report jobs over the raw loan tables.

Each job takes a session and the folder holding the raw tables (`loan_records`,
`loan_files`, `naics_titles` as Parquet), types and enriches every delivered line exactly
as the lake load does, and returns the report as a lazy DataFrame. Nothing passes through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators import reports as R
from loanlake.operators.enrich import enrich
from loanlake.schemas import OVERVIEW_DIMENSIONS
from loanlake.sources.raw import typed_loan_lines, typed_lookup


def enriched_rows(spark: SparkSession, tables_dir: str, keep: Iterable[str] = ("file_id",)) -> DataFrame:
    """The enriched rows of every delivered file, as the lake holds them."""
    return enrich(typed_loan_lines(spark, tables_dir), typed_lookup(spark, tables_dir), keep=keep)


def industry_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.industry_breakdown(enriched_rows(spark, tables_dir))


def category_overview(
    spark: SparkSession, tables_dir: str, dimensions: Sequence[str] = OVERVIEW_DIMENSIONS
) -> DataFrame:
    return R.category_overview(enriched_rows(spark, tables_dir), dimensions)


def zip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.zip_summary(enriched_rows(spark, tables_dir))


def lender_league_table(spark: SparkSession, tables_dir: str, top: int = 25) -> DataFrame:
    return R.lender_league_table(enriched_rows(spark, tables_dir), top)


def lender_state_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lender_state_share(enriched_rows(spark, tables_dir))


def state_top_industries(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    return R.state_top_industries(enriched_rows(spark, tables_dir), top)


def zip_top_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.zip_top_industry(enriched_rows(spark, tables_dir))


def proceeds_use_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.proceeds_use_breakdown(enriched_rows(spark, tables_dir))


def forgiveness_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.forgiveness_by_industry(enriched_rows(spark, tables_dir))


def loan_size_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.loan_size_bands(enriched_rows(spark, tables_dir))


def weekly_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekly_approvals(enriched_rows(spark, tables_dir))


def cumulative_approvals_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cumulative_approvals_by_state(enriched_rows(spark, tables_dir))


def demographic_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.demographic_breakdown(enriched_rows(spark, tables_dir))


def franchise_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.franchise_summary(enriched_rows(spark, tables_dir))


def county_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.county_summary(enriched_rows(spark, tables_dir))


def district_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.district_summary(enriched_rows(spark, tables_dir))


def lender_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lender_transfers(enriched_rows(spark, tables_dir))


def jobs_cost_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.jobs_cost_by_industry(enriched_rows(spark, tables_dir))


def monthly_state_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_state_pivot(enriched_rows(spark, tables_dir))


def lender_concentration(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    return R.lender_concentration(enriched_rows(spark, tables_dir), top)


def lender_volume_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lender_volume_by_month(enriched_rows(spark, tables_dir))
