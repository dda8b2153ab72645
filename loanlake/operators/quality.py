"""Data-quality checks on delivered lines, file headers and the industry lookup.

They make visible what a permissive typed read hides: fields that silently become NULL,
headers that would bind values to the wrong names under positional reading, lookup codes
that multiply or lose rows in the join, and lines delivered twice.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.text import money_sum
from loanlake.functions.typing import bad_field, double_value, typed_value
from loanlake.operators.enrich import bounded_broadcast
from loanlake.schemas import LOAN_COLUMNS, LOAN_FIELDS, LOOKUP_FIELDS

TYPED_FIELDS = [(n, t) for n, t in LOAN_FIELDS if not isinstance(t, T.StringType)]


def _bad_fields(fields=TYPED_FIELDS) -> Column:
    """Array of (column_name, text) for the fields of a raw line that fail their type."""
    cells = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(n).alias("text"), bad_field(F.col(n), t).alias("bad"))
            for n, t in fields
        ]
    )
    return F.filter(cells, lambda cell: cell["bad"])


def loan_field_validation(raw_lines: DataFrame) -> DataFrame:
    """Per (file, column): fields whose text is present but fails conversion.

    One scan: only the failing fields of each line are exploded, so the shuffle carries a
    row per bad field, not per field.
    """
    bad = (
        raw_lines.select("file_id", F.explode(_bad_fields()).alias("cell"))
        .groupBy("file_id", F.col("cell.column_name").alias("column_name"))
        .agg(F.count(F.lit(1)).alias("bad_count"), F.min("cell.text").alias("example"))
    )
    lines = raw_lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return bad.join(lines, "file_id").select("file_id", "column_name", "bad_count", "lines", "example")


def split_clean_and_bad(raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean raw lines, bad lines with their reasons), by the typing rules.

    The bad side holds file_id, LoanNumber, bad_columns (names in file order) and
    raw_values (their texts in the same order).
    """
    flagged = raw_lines.withColumn("_bad", _bad_fields())
    clean = flagged.where(F.size("_bad") == 0).drop("_bad")
    bad = flagged.where(F.size("_bad") > 0).select(
        "file_id",
        "LoanNumber",
        F.transform("_bad", lambda c: c["column_name"]).alias("bad_columns"),
        F.transform("_bad", lambda c: c["text"]).alias("raw_values"),
    )
    return clean, bad


def _lowered(a: Column) -> Column:
    return F.transform(a, lambda x: F.lower(x))


def header_schema_check(manifest: DataFrame, expected: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """Files whose header line differs from the expected names.

    problem: 'case' when only letter case differs, 'order' when the same names come in
    another order, 'names' otherwise; mismatched lists the expected names at the positions
    whose texts differ.
    """
    exp = F.array(*[F.lit(n) for n in expected])
    names = F.split(F.col("header_line"), ",", -1)
    positions = F.sequence(F.lit(1), F.lit(len(expected)))
    mismatched = F.transform(
        F.filter(positions, lambda i: ~F.try_element_at(names, i).eqNullSafe(F.try_element_at(exp, i))),
        lambda i: F.try_element_at(exp, i),
    )
    problem = (
        F.when(_lowered(names) == _lowered(exp), F.lit("case"))
        .when(F.array_sort(names) == F.array_sort(exp), F.lit("order"))
        .otherwise(F.lit("names"))
    )
    return manifest.where(names != exp).select("file_id", problem.alias("problem"), mismatched.alias("mismatched"))


def reordered_headers(manifest: DataFrame, expected: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """(file_id, field_at): files whose header has each expected name once, ignoring case, in another order.

    field_at gives, for each expected name, the number of the field that stands under it, from 1.
    """
    lowered = F.array(*[F.lit(n.lower()) for n in expected])
    names = _lowered(F.split(F.col("header_line"), ",", -1))
    moved = (names != lowered) & (F.array_sort(names) == F.array_sort(lowered))
    return manifest.where(moved).select(
        "file_id", F.transform(lowered, lambda n: F.array_position(names, n).cast("int")).alias("field_at")
    )


def delivery_profile(raw_lines: DataFrame, columns: Sequence[str] = LOAN_COLUMNS) -> DataFrame:
    """What each column of each file holds: NULLs, different texts, their lengths and the most frequent one.

    Columns are named by position. One pass over the lines; equal texts are counted before they
    are shuffled, and each (file, column) then adds up counts of texts, so neither a file nor a
    common text makes a large group. Of equally frequent texts the smallest is the top value.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("at"), F.nullif(F.col(c), F.lit("")).alias("value")) for i, c in enumerate(columns)])
    texts = (
        raw_lines.select("file_id", F.inline(cells))
        .groupBy("file_id", "at", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    some = F.col("value").isNotNull()
    top = F.min(F.when(some, F.struct((-F.col("n")).alias("less"), "value")))
    names = F.array(*map(F.lit, columns))
    return (
        texts.groupBy("file_id", "at")
        .agg(
            F.sum("n").alias("lines"),
            F.coalesce(F.sum(F.when(~some, F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min(F.char_length("value")).alias("min_length"),
            F.max(F.char_length("value")).alias("max_length"),
            top.alias("top"),
        )
        .select(
            "file_id", F.get(names, F.col("at")).alias("column_name"), "lines", "nulls", "distinct_values",
            "min_length", "max_length", F.col("top.value").alias("top_value"),
            F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_lines"),
        )
    )


def lookup_key_audit(raw_lookup: DataFrame) -> DataFrame:
    """Lookup codes that are NULL or listed on more than one row."""
    code_type = dict(LOOKUP_FIELDS)["NAICS_code"]
    typed = raw_lookup.select(
        typed_value(F.col("NAICS_code"), code_type).cast(code_type).alias("code"),
        F.col("NAICS_code").alias("raw_code"),
        typed_value(F.col("NAICS_Title"), T.StringType()).alias("title"),
        F.struct(F.col("NAICS_code"), F.col("NAICS_Title")).alias("raw_row"),
    )
    g = typed.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("raw_code")).alias("raw_codes"),
        F.array_sort(F.collect_set("title")).alias("titles"),
        F.count_distinct("raw_row").alias("_variants"),
    )
    issue = (
        F.when(F.col("code").isNull(), F.lit("null_code"))
        .when(F.col("_variants") == 1, F.lit("repeated_row"))
        .otherwise(F.lit("conflicting_titles"))
    )
    return g.where(F.col("code").isNull() | (F.col("rows") > 1)).select(
        F.col("code").alias("NAICS_code"), "rows", "raw_codes", "titles", issue.alias("issue")
    )


def unmatched_industry_codes(raw_lines: DataFrame, typed_lookup: DataFrame) -> DataFrame:
    """Raw industry code texts whose typed value finds no lookup row, with lines and dollars."""
    lines = raw_lines.select(
        F.col("NAICSCode").alias("code_text"),
        double_value(F.col("NAICSCode")).alias("typed_code"),
        double_value(F.col("CurrentApprovalAmount")).alias("amount"),
    )
    codes = bounded_broadcast(typed_lookup.select(F.col("NAICS_code").alias("k")).where(F.col("k").isNotNull()).distinct())
    unmatched = lines.join(codes, lines["typed_code"] == codes["k"], "left_anti")
    return unmatched.groupBy("code_text").agg(
        F.first("typed_code", ignorenulls=True).alias("typed_code"),
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.col("amount")).alias("approved_total"),
    )


def line_digest() -> Column:
    """SHA-256 of a line's 53 fields, written as a JSON list, which tells NULL from text and each field from the next."""
    return F.unhex(F.sha2(F.to_json(F.array(*LOAN_COLUMNS)), 256))


def duplicate_loan_lines(raw_lines: DataFrame) -> DataFrame:
    """Groups of lines identical in all 53 fields within one file, with their size.

    Lines meet by a digest of their fields, so only three narrow columns are shuffled, however
    many lines are copies.
    """
    return (
        raw_lines.groupBy("file_id", "LoanNumber", line_digest().alias("_digest"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("file_id", "LoanNumber", "copies")
    )


@F.pandas_udf(T.StringType())
def casefold(texts: pd.Series) -> pd.Series:
    """Full Unicode case folding (small helper over the lookup's titles)."""
    return texts.str.casefold()


def title_search(raw_lookup: DataFrame, phrase: str) -> DataFrame:
    """Lookup rows (raw texts) whose title contains `phrase`, both case-folded.

    Blanks, punctuation and accents compare as they are; NULL titles never match and an
    empty phrase matches every title.
    """
    folded = phrase.casefold()
    return raw_lookup.where(F.col("NAICS_Title").isNotNull()).where(
        F.instr(casefold(F.col("NAICS_Title")), folded) > 0 if folded else F.lit(True)
    ).select("NAICS_code", "NAICS_Title")
