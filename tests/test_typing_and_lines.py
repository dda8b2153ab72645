"""Edge cases of typing, dates, postal codes and the lookup join, on rows the tests build."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same_rows
from loanlake.functions.dates import layout_pattern, parse_date
from loanlake.functions.text import zip_clean
from loanlake.functions.typing import apply_types, bad_field, typed_value
from loanlake.operators.enrich import enrich, lookup_left_join
from loanlake.plans import lines as PL
from loanlake.plans import lines_sql as SL
from loanlake.schemas import ENRICHED_COLUMNS, LOAN_COLUMNS, LOAN_FIELDS


def one_column(spark, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(typed_value(F.col("t"), dtype).cast(dtype)).collect()]


def test_int_rule(spark):
    got = one_column(spark, ["12", "+7", "-3", "12.5", "12.0", " 7", "7 ", "", None, "2147483648", "1e3", "٣"], T.IntegerType())
    assert got == [12, 7, -3, None, None, None, None, None, None, None, None, None]


def test_double_rule(spark):
    got = one_column(
        spark,
        [" 2.5 ", "1e5", ".5", "5.", "1,000.5", "31-33", "NaN", "1d", "0x10", "Infinity", "", "123456.0"],
        T.DoubleType(),
    )
    assert got[:5] == [2.5, 100000.0, 0.5, 5.0, None]
    assert got[5] is None and got[6] != got[6]
    assert got[7:] == [None, None, None, None, 123456.0]


def test_date_rule(spark):
    got = one_column(spark, ["2020-05-01", "2020-5-1", "05/01/2020", "2020-02-30", "2020-05-01 10:00"], T.DateType())
    assert got == [dt.date(2020, 5, 1), None, None, None, None]


def test_bad_field_is_present_text_that_fails(spark):
    df = spark.createDataFrame([("60.0",), ("60",), (None,), ("",)], "t string")
    flags = [r[0] for r in df.select(bad_field(F.col("t"), T.IntegerType())).collect()]
    assert flags == [True, False, False, False]


def test_parse_dates_layouts(spark):
    values = ["2020-05-01", "05/01/2020", "5/1/2020", "2020-02-30", "2020-05-01 10:00", "", None, "2020-5-1", " 5/1/2020"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_date(F.col("t"))).collect()]
    may1 = dt.date(2020, 5, 1)
    assert got == [may1, may1, may1, None, None, None, None, None, None]
    assert layout_pattern("M/d/yyyy") == "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def test_zip_clean_edges(spark):
    values = ["12345-6789", "12345-", "12345", "00501-0001", "123456789", "N/A", "1-2-3", "-6789", " 12345 -1", None]
    df = spark.createDataFrame([(v,) for v in values], "z string")
    got = [r[0] for r in df.select(zip_clean(F.col("z"))).collect()]
    assert got == ["12345", "12345", "12345", "00501", "123456789", "N/A", "1", "", " 12345 ", None]
    twice = [r[0] for r in df.select(zip_clean(zip_clean(F.col("z")))).collect()]
    assert twice == got


def test_lookup_join_semantics(spark):
    facts = spark.createDataFrame([(1, 2.0), (2, None), (3, 9.0), (4, float("nan"))], "id int, NAICSCode double")
    lookup = spark.createDataFrame(
        [(2.0, "two"), (2.0, "two again"), (None, "null code"), (float("nan"), "nan")], "NAICS_code double, NAICS_Title string"
    )
    rows = sorted((r.id, r.NAICS_Title) for r in lookup_left_join(facts, lookup).collect())
    assert rows == [(1, "two"), (1, "two again"), (2, None), (3, None), (4, "nan")]


def test_enriched_layout(spark, small_dir):
    from loanlake.sources.raw import typed_loan_lines, typed_lookup

    df = enrich(typed_loan_lines(spark, small_dir), typed_lookup(spark, small_dir))
    assert df.columns == ENRICHED_COLUMNS and len(df.columns) == 46
    types = dict(LOAN_FIELDS)
    for f in df.schema.fields[:-1]:
        assert f.dataType == types[f.name]


def test_typed_schema_is_fixed(spark):
    raw = spark.createDataFrame([tuple(["1"] * 53)], ", ".join(f"`{c}` string" for c in LOAN_COLUMNS))
    typed = apply_types(raw, LOAN_FIELDS)
    assert [(f.name, f.dataType) for f in typed.schema.fields] == LOAN_FIELDS


def test_line_jobs_on_odd_rows(spark, odd_dir):
    for job, sql in [
        (PL.parse_dates, SL.PARSE_DATES_SQL),
        (PL.zip_normalize, SL.ZIP_NORMALIZE_SQL),
        (PL.lookup_join, SL.LOOKUP_LEFT_JOIN_SQL),
        (PL.loan_field_validation, SL.LOAN_FIELD_VALIDATION_SQL),
        (PL.header_schema_check, SL.HEADER_SCHEMA_CHECK_SQL),
        (PL.lookup_key_audit, SL.LOOKUP_KEY_AUDIT_SQL),
        (PL.unmatched_industry_codes, SL.UNMATCHED_INDUSTRY_CODES_SQL),
        (PL.duplicate_loan_lines, SL.DUPLICATE_LOAN_LINES_SQL),
        (PL.industry_sector_rollup, SL.INDUSTRY_SECTOR_ROLLUP_SQL),
    ]:
        assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_lookup_join_row_law(spark, small_dir):
    joined = PL.lookup_join(spark, small_dir)
    from loanlake.sources.raw import loan_lines

    lines = loan_lines(spark, small_dir).count()
    extra = joined.groupBy("LoanNumber", "file_id").count()
    assert joined.count() >= lines
    assert extra.count() <= lines


def test_duplicates_law(spark, small_dir):
    from loanlake.sources.raw import loan_lines

    raw = loan_lines(spark, small_dir)
    dups = PL.duplicate_loan_lines(spark, small_dir).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert raw.count() - dups == raw.distinct().count()


def test_title_search_casefold(spark):
    # made-up lookup rows for the test
    rows = spark.createDataFrame(
        [("1", "Straße repair"), ("2", "STRASSE works"), ("3", "Café"), ("4", None), ("5", "cafe bar")],
        "NAICS_code string, NAICS_Title string",
    )
    from loanlake.operators.quality import title_search

    got = sorted(r.NAICS_code for r in title_search(rows, "strasse").collect())
    assert got == ["1", "2"]
    assert sorted(r.NAICS_code for r in title_search(rows, "CAFE").collect()) == ["5"]
    assert sorted(r.NAICS_code for r in title_search(rows, "").collect()) == ["1", "2", "3", "5"]


def test_copies_are_found_without_moving_whole_lines(spark, capsys):
    from loanlake.operators.quality import duplicate_loan_lines

    # made-up lines for the test: (loan, two neighbouring fields, file)
    told = [
        ("1", "a", "b", 1), ("1", "a", "b", 1), ("1", "a", "b", 2), ("1", "ab", None, 1), ("1", None, "ab", 1),
        ("2", None, "x", 1), ("2", None, "x", 1), ("2", None, "x", 1), ("2", "", "x", 1), ("3", 'a","b', None, 1), ("3", "a", "b", 1),
    ]
    rest = [None] * (len(LOAN_COLUMNS) - 3)
    schema = ", ".join(f"{c} string" for c in LOAN_COLUMNS) + ", file_id long"
    copies = duplicate_loan_lines(spark.createDataFrame([(n, a, b, *rest, f) for n, a, b, f in told], schema))
    copies.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(tuple, copies.collect())) == [(1, "1", 2), (1, "2", 3)]
