"""DuckDB statements of the typing and enrichment rules, shared by the reference queries.

Each report module keeps, beside its Spark code, a DuckDB query stating what the report
returns over the raw tables `loan_records`, `loan_files` and `naics_titles`. The tests run
both and compare. These fragments give those queries the typed lines, the typed lookup and
the enriched rows under the same rules as `loanlake.functions.typing`.
"""

from __future__ import annotations

from loanlake.schemas import ENRICHED_COLUMNS, LOAN_FIELDS, LOOKUP_FIELDS

_NUMBER = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def sql_typed(col: str, dtype: str) -> str:
    q = f'"{col}"'
    if dtype == "string":
        return f"CASE WHEN {q} <> '' THEN {q} END"
    if dtype == "int":
        return f"CASE WHEN regexp_full_match({q}, '[+-]?[0-9]+') THEN TRY_CAST({q} AS INTEGER) END"
    if dtype in ("double", "float"):
        target = "DOUBLE" if dtype == "double" else "FLOAT"
        return (
            f"CASE WHEN regexp_full_match({q}, '{_NUMBER}') THEN TRY_CAST({q} AS {target}) "
            f"WHEN {q} = 'NaN' THEN 'NaN'::{target} WHEN {q} = 'Inf' THEN 'Infinity'::{target} "
            f"WHEN {q} = '-Inf' THEN '-Infinity'::{target} END"
        )
    if dtype == "date":
        return f"CASE WHEN regexp_full_match({q}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({q} AS DATE) END"
    raise ValueError(dtype)


def sql_parse_date(col: str) -> str:
    """Default layouts: yyyy-MM-dd first, then M/d/yyyy."""
    q = f'"{col}"'
    return (
        f"COALESCE(CASE WHEN regexp_full_match({q}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({q} AS DATE) END, "
        f"CASE WHEN regexp_full_match({q}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({q}, '%m/%d/%Y') AS DATE) END)"
    )


def sql_cents(expr: str) -> str:
    return f"TRY_CAST(ROUND(CAST({expr} AS DOUBLE) * 100) AS BIGINT)"


def sql_money_sum(expr: str) -> str:
    return f"(CAST(SUM({sql_cents(expr)}) AS DOUBLE) / 100.0::DOUBLE)"


def _typed_select(fields, extra: str = "") -> str:
    cols = ", ".join(f'{sql_typed(n, t.simpleString())} AS "{n}"' for n, t in fields)
    return cols + extra


TYPED_LINES_SQL = f"SELECT {_typed_select(LOAN_FIELDS, ', file_id')} FROM loan_records"
TYPED_LOOKUP_SQL = f"SELECT {_typed_select(LOOKUP_FIELDS)} FROM naics_titles"

_enriched_cols = ", ".join(
    'split_part(l."BorrowerZip", \'-\', 1) AS "BorrowerZip"' if c == "BorrowerZip" else (
        'k."NAICS_Title"' if c == "NAICS_Title" else f'l."{c}"'
    )
    for c in ENRICHED_COLUMNS
)

ENRICHED_SQL = (
    f"SELECT {_enriched_cols}, l.file_id FROM ({TYPED_LINES_SQL}) l "
    f"LEFT JOIN ({TYPED_LOOKUP_SQL}) k ON l.\"NAICSCode\" = k.\"NAICS_code\""
)


def with_enriched(body: str) -> str:
    """A query over the CTE `enriched` (the enriched rows of all files, with file_id)."""
    return f"WITH enriched AS ({ENRICHED_SQL})\n{body}"


def with_typed(body: str) -> str:
    """A query over the CTEs `typed` (typed lines) and `lookup` (typed lookup)."""
    return f"WITH typed AS ({TYPED_LINES_SQL}), lookup AS ({TYPED_LOOKUP_SQL})\n{body}"
