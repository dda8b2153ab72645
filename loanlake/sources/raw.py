"""Tables that keep delivered files field by field as raw text.

`loan_lines` holds one row per data line of a delivered loan file: the 53 fields as text
plus `file_id`. `loan_manifest` lists the delivered files and `lookup_rows` the industry
lookup as its CSV gives it. Typing them applies the same rules as the CSV scan, so either
source gives the same typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.functions.typing import apply_types
from loanlake.schemas import LOAN_FIELDS, LOOKUP_FIELDS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_records")


def loan_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_files")


def lookup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "naics_titles")


def type_loan_lines(raw: DataFrame) -> DataFrame:
    """Typed loan lines: the 53 fields converted, other columns (such as file_id) kept."""
    return apply_types(raw, LOAN_FIELDS)


def type_lookup(raw: DataFrame) -> DataFrame:
    return apply_types(raw, LOOKUP_FIELDS)


def typed_loan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_loan_lines(loan_lines(spark, tables_dir))


def typed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_lookup(lookup_rows(spark, tables_dir))
