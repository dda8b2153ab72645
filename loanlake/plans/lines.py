"""Line-level jobs over the raw loan tables: typed lines, dates, postal codes, joins, checks.

Each job takes a session and the folder holding the raw tables and returns a lazy
DataFrame with one row per delivered line (or per finding, for the checks).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.dates import DEFAULT_DATE_LAYOUTS, parse_date
from loanlake.functions.text import zip_clean
from loanlake.operators import quality as Q
from loanlake.operators import reports as R
from loanlake.operators.enrich import drop_columns, lookup_left_join
from loanlake.schemas import DROPPED_COLUMNS
from loanlake.sources.raw import loan_lines, loan_manifest, lookup_rows, typed_loan_lines, typed_lookup


def parse_dates(spark: SparkSession, tables_dir: str, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Approval and forgiveness dates of every line, first accepted layout wins."""
    layouts = tuple(layouts)
    return loan_lines(spark, tables_dir).select(
        "LoanNumber",
        "file_id",
        parse_date(F.col("DateApproved"), layouts).alias("date_approved"),
        parse_date(F.col("ForgivenessDate"), layouts).alias("forgiveness_date"),
    )


def zip_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borrower postal code of every line beside its text before the first hyphen."""
    return loan_lines(spark, tables_dir).select(
        "LoanNumber", "file_id", "BorrowerZip", zip_clean(F.col("BorrowerZip")).alias("zip_clean")
    )


def drop_unkept_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines without the eight loan columns the enriched table does not keep."""
    loan_columns_dropped = [c for c in DROPPED_COLUMNS if c != "NAICS_code"]
    return drop_columns(typed_loan_lines(spark, tables_dir).drop("file_id"), loan_columns_dropped)


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed line with every lookup row of its code (left outer)."""
    joined = lookup_left_join(typed_loan_lines(spark, tables_dir), typed_lookup(spark, tables_dir))
    return joined.select("LoanNumber", "file_id", "NAICSCode", "NAICS_code", "NAICS_Title")


def industry_sector_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.industry_sector_rollup(typed_loan_lines(spark, tables_dir))


def loan_field_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.loan_field_validation(loan_lines(spark, tables_dir))


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.delivery_profile(loan_lines(spark, tables_dir))


def header_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.header_schema_check(loan_manifest(spark, tables_dir))


def lookup_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lookup_key_audit(lookup_rows(spark, tables_dir))


def unmatched_industry_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.unmatched_industry_codes(loan_lines(spark, tables_dir), typed_lookup(spark, tables_dir))


def duplicate_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_loan_lines(loan_lines(spark, tables_dir))


def industry_title_search(spark: SparkSession, tables_dir: str, phrase: str = "Care") -> DataFrame:
    """Lookup rows whose title contains the phrase, compared after full Unicode case folding."""
    return Q.title_search(lookup_rows(spark, tables_dir), phrase)
