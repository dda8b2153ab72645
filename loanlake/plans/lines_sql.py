"""DuckDB statements of what the line-level jobs and checks return, over the raw tables."""

from __future__ import annotations

from loanlake.reference_sql import (
    TYPED_LINES_SQL,
    TYPED_LOOKUP_SQL,
    sql_money_sum,
    sql_parse_date,
    sql_typed,
    with_typed,
)
from loanlake.schemas import DROPPED_COLUMNS, LOAN_COLUMNS, LOAN_FIELDS

PARSE_DATES_SQL = (
    f"SELECT \"LoanNumber\", file_id, {sql_parse_date('DateApproved')} AS date_approved, "
    f"{sql_parse_date('ForgivenessDate')} AS forgiveness_date FROM loan_records"
)

ZIP_NORMALIZE_SQL = (
    "SELECT \"LoanNumber\", file_id, \"BorrowerZip\", split_part(\"BorrowerZip\", '-', 1) AS zip_clean FROM loan_records"
)

_kept = ", ".join(f'"{c}"' for c in LOAN_COLUMNS if c not in DROPPED_COLUMNS)
DROP_COLUMNS_SQL = f"SELECT {_kept} FROM ({TYPED_LINES_SQL})"

LOOKUP_LEFT_JOIN_SQL = with_typed(
    'SELECT l."LoanNumber", l.file_id, l."NAICSCode", k."NAICS_code", k."NAICS_Title" '
    'FROM typed l LEFT JOIN lookup k ON l."NAICSCode" = k."NAICS_code"'
)

INDUSTRY_SECTOR_ROLLUP_SQL = with_typed(
    f"""
, c AS (
  SELECT CASE WHEN "NAICSCode" = floor("NAICSCode") AND "NAICSCode" BETWEEN 100000 AND 999999
              THEN CAST(CAST("NAICSCode" AS BIGINT) AS VARCHAR) END AS d,
         "CurrentApprovalAmount"
  FROM typed)
SELECT 'industry' AS level, d AS code, count(*) AS loan_count, {sql_money_sum('CurrentApprovalAmount')} AS approved_total
FROM c WHERE d IS NOT NULL GROUP BY d
UNION ALL
SELECT 'subsector', substr(d, 1, 3), count(*), {sql_money_sum('CurrentApprovalAmount')} FROM c WHERE d IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'sector', substr(d, 1, 2), count(*), {sql_money_sum('CurrentApprovalAmount')} FROM c WHERE d IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*), {sql_money_sum('CurrentApprovalAmount')} FROM c"""
)

_typed_fields = [(n, t.simpleString()) for n, t in LOAN_FIELDS if t.simpleString() != "string"]


def _bad(n: str, t: str) -> str:
    return f'("{n}" IS NOT NULL AND "{n}" <> \'\' AND {sql_typed(n, t)} IS NULL)'


_bad_union = "\nUNION ALL\n".join(
    f"SELECT file_id, '{n}' AS column_name, \"{n}\" AS text FROM loan_records WHERE {_bad(n, t)}" for n, t in _typed_fields
)
LOAN_FIELD_VALIDATION_SQL = f"""
WITH bad AS ({_bad_union}),
lines AS (SELECT file_id, count(*) AS lines FROM loan_records GROUP BY 1)
SELECT b.file_id, b.column_name, count(*) AS bad_count, any_value(l.lines) AS lines, min(b.text) AS example
FROM bad b JOIN lines l ON b.file_id = l.file_id
GROUP BY 1, 2"""

_names = ", ".join(f"CASE WHEN {_bad(n, t)} THEN '{n}' END" for n, t in _typed_fields)
_texts = ", ".join(f'CASE WHEN {_bad(n, t)} THEN "{n}" END' for n, t in _typed_fields)
BAD_LINE_QUARANTINE_SQL = f"""
SELECT file_id, "LoanNumber", bad_columns, raw_values FROM (
  SELECT file_id, "LoanNumber",
         list_filter([{_names}], lambda x: x IS NOT NULL) AS bad_columns,
         list_filter([{_texts}], lambda x: x IS NOT NULL) AS raw_values
  FROM loan_records)
WHERE len(bad_columns) > 0"""

_expected = "[" + ", ".join(f"'{c}'" for c in LOAN_COLUMNS) + "]"
HEADER_SCHEMA_CHECK_SQL = f"""
WITH h AS (SELECT file_id, string_split(header_line, ',') AS names, {_expected} AS exp FROM loan_files)
SELECT file_id,
       CASE WHEN list_transform(names, lambda x: lower(x)) = list_transform(exp, lambda x: lower(x)) THEN 'case'
            WHEN list_sort(names) = list_sort(exp) THEN 'order' ELSE 'names' END AS problem,
       list_transform(list_filter(generate_series(1, {len(LOAN_COLUMNS)}), lambda i: names[i] IS DISTINCT FROM exp[i]),
                      lambda i: exp[i]) AS mismatched
FROM h WHERE names <> exp"""

LOOKUP_KEY_AUDIT_SQL = f"""
WITH t AS (
  SELECT {sql_typed('NAICS_code', 'double')} AS code, "NAICS_code" AS raw_code,
         {sql_typed('NAICS_Title', 'string')} AS title, "NAICS_Title" AS raw_title
  FROM naics_titles),
g AS (
  SELECT code, count(*) AS rows,
         COALESCE(list_sort(list_distinct(list(raw_code) FILTER (WHERE raw_code IS NOT NULL))), []) AS raw_codes,
         COALESCE(list_sort(list_distinct(list(title) FILTER (WHERE title IS NOT NULL))), []) AS titles,
         count(DISTINCT (COALESCE(raw_code, chr(1)), COALESCE(raw_title, chr(1)))) AS variants
  FROM t GROUP BY code)
SELECT code AS "NAICS_code", rows, raw_codes, titles,
       CASE WHEN code IS NULL THEN 'null_code' WHEN variants = 1 THEN 'repeated_row' ELSE 'conflicting_titles' END AS issue
FROM g WHERE code IS NULL OR rows > 1"""

UNMATCHED_INDUSTRY_CODES_SQL = f"""
WITH l AS (
  SELECT "NAICSCode" AS code_text, {sql_typed('NAICSCode', 'double')} AS typed_code,
         {sql_typed('CurrentApprovalAmount', 'double')} AS amount
  FROM loan_records),
k AS ({TYPED_LOOKUP_SQL})
SELECT code_text, any_value(typed_code) AS typed_code, count(*) AS lines, {sql_money_sum('amount')} AS approved_total
FROM l WHERE typed_code IS NULL OR NOT EXISTS (SELECT 1 FROM k WHERE k."NAICS_code" = l.typed_code)
GROUP BY code_text"""

_all = ", ".join(f'"{c}"' for c in LOAN_COLUMNS)
DUPLICATE_LOAN_LINES_SQL = f"""
SELECT file_id, "LoanNumber", count(*) AS copies FROM loan_records
GROUP BY file_id, {_all} HAVING count(*) > 1"""


def _profile(column: str) -> str:
    return f"""
SELECT file_id, '{column}' AS column_name, CAST(sum(n) AS BIGINT) AS lines,
       CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS nulls, count(v) AS distinct_values,
       CAST(min(length(v)) AS INT) AS min_length, CAST(max(length(v)) AS INT) AS max_length,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_lines
FROM (SELECT file_id, nullif("{column}", '') AS v, count(*) AS n FROM loan_records GROUP BY 1, 2) GROUP BY 1"""


DELIVERY_PROFILE_SQL = " UNION ALL ".join(_profile(c) for c in LOAN_COLUMNS)
