"""DuckDB statements of what the loan-level jobs return, over the raw tables."""

from __future__ import annotations

from loanlake.reference_sql import ENRICHED_SQL, sql_cents, sql_money_sum, sql_parse_date, sql_typed
from loanlake.schemas import ENRICHED_COLUMNS, LOAN_COLUMNS, LOAN_FIELDS

_line_desc = ", ".join(f'c.r_{i} DESC NULLS LAST' for i, _ in enumerate(LOAN_COLUMNS))
_line_desc_plain = ", ".join(f'"{c}" DESC NULLS LAST' for c in LOAN_COLUMNS)
_enriched_cols = ", ".join(f'"{c}"' for c in ENRICHED_COLUMNS)

# Enriched rows of every line beside the line's raw texts and its file's release time.
_CANDIDATES = f"""
typed_raw AS (
  SELECT {", ".join(f'"{n}" AS r_{i}' for i, (n, _) in enumerate(LOAN_FIELDS))},
         {", ".join(f'{sql_typed(n, t.simpleString())} AS "{n}"' for n, t in LOAN_FIELDS)}, file_id FROM loan_records),
lk AS (SELECT {sql_typed('NAICS_code', 'double')} AS "NAICS_code", {sql_typed('NAICS_Title', 'string')} AS "NAICS_Title" FROM naics_titles),
cand AS (
  SELECT t.*, split_part(t."BorrowerZip", '-', 1) AS zip_clean, k."NAICS_Title" AS title, f.released_at
  FROM typed_raw t LEFT JOIN lk k ON t."NAICSCode" = k."NAICS_code" JOIN loan_files f ON t.file_id = f.file_id)"""

_cand_select = ", ".join(
    'c.zip_clean AS "BorrowerZip"' if col == "BorrowerZip" else ('c.title AS "NAICS_Title"' if col == "NAICS_Title" else f'c."{col}"')
    for col in ENRICHED_COLUMNS
)

CURRENT_STATE_SQL = f"""
WITH {_CANDIDATES},
ranked AS (
  SELECT {_cand_select}, c.file_id AS source_file_id, c.released_at,
         row_number() OVER (PARTITION BY c."LoanNumber"
                            ORDER BY c.released_at DESC, c.file_id DESC, {_line_desc}, c.title ASC NULLS FIRST) AS pos
  FROM cand c)
SELECT * EXCLUDE (pos) FROM ranked WHERE pos = 1"""

LOAN_CURRENT_STATE_MERGE_SQL = CURRENT_STATE_SQL

APPROVAL_AMOUNT_CHANGES_SQL = f"""
WITH cur AS ({CURRENT_STATE_SQL})
SELECT "LoanNumber", "NAICS_Title", "InitialApprovalAmount" AS initial_amount,
       "CurrentApprovalAmount" AS current_amount, "CurrentApprovalAmount" - "InitialApprovalAmount" AS change
FROM cur
WHERE "InitialApprovalAmount" IS NOT NULL AND "CurrentApprovalAmount" IS NOT NULL
  AND "InitialApprovalAmount" <> "CurrentApprovalAmount" """

# One line per (file, loan): the greatest line in column order, NULL lowest.
_PICKED = f"""
picked AS (
  SELECT * EXCLUDE (pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, "LoanNumber" ORDER BY {_line_desc_plain}) AS pos
    FROM loan_records) WHERE pos = 1)"""

LOAN_STATUS_HISTORY_SQL = f"""
WITH {_PICKED},
v AS (
  SELECT p."LoanNumber", p.file_id, f.released_at, {sql_typed('LoanStatus', 'string')} AS "LoanStatus",
         {sql_typed('CurrentApprovalAmount', 'double')} AS "CurrentApprovalAmount",
         {sql_typed('ForgivenessAmount', 'double')} AS "ForgivenessAmount"
  FROM picked p JOIN loan_files f ON p.file_id = f.file_id),
w AS (
  SELECT *, row_number() OVER o AS k,
         lag("LoanStatus") OVER o AS ps, lag("CurrentApprovalAmount") OVER o AS pc, lag("ForgivenessAmount") OVER o AS pf
  FROM v WINDOW o AS (PARTITION BY "LoanNumber" ORDER BY released_at, file_id)),
kept AS (
  SELECT * FROM w
  WHERE k = 1 OR "LoanStatus" IS DISTINCT FROM ps OR "CurrentApprovalAmount" IS DISTINCT FROM pc
        OR "ForgivenessAmount" IS DISTINCT FROM pf)
SELECT "LoanNumber", "LoanStatus", "CurrentApprovalAmount", "ForgivenessAmount", released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY "LoanNumber" ORDER BY released_at, file_id) AS valid_to
FROM kept"""

_diff_union = "\nUNION ALL\n".join(
    f"""SELECT c_file AS file_id, "LoanNumber", '{c}' AS column_name, o_{i} AS old_text, n_{i} AS new_text
FROM pairs WHERE has_old AND o_{i} IS DISTINCT FROM n_{i}"""
    for i, c in enumerate(LOAN_COLUMNS)
)
CORRECTION_DIFF_SQL = f"""
WITH {_PICKED},
fixes AS (SELECT file_id AS c_file, replaces_file_id AS o_file FROM loan_files WHERE kind = 'correction'),
pairs AS (
  SELECT x.c_file, n."LoanNumber", o."LoanNumber" IS NOT NULL AS has_old,
         {", ".join(f'o."{c}" AS o_{i}, n."{c}" AS n_{i}' for i, c in enumerate(LOAN_COLUMNS))}
  FROM fixes x JOIN picked n ON n.file_id = x.c_file
  LEFT JOIN picked o ON o.file_id = x.o_file AND o."LoanNumber" = n."LoanNumber")
{_diff_union}
UNION ALL
SELECT c_file, "LoanNumber", '*new*', NULL, NULL FROM pairs WHERE NOT has_old"""

_NAME_KEY = "upper(trim(regexp_replace(\"BorrowerName\", ' +', ' ', 'g')))"
_ZIP5 = "substr(split_part(\"BorrowerZip\", '-', 1), 1, 5)"

REPEAT_BORROWERS_SQL = f"""
WITH l AS (
  SELECT {_NAME_KEY} AS name_key, {_ZIP5} AS zip5, r."LoanNumber", "ProcessingMethod", r.file_id, f.released_at,
         {sql_typed('CurrentApprovalAmount', 'double')} AS amount
  FROM loan_records r JOIN loan_files f ON r.file_id = f.file_id),
i AS (SELECT * FROM l WHERE name_key IS NOT NULL AND zip5 IS NOT NULL),
per_loan AS (
  SELECT name_key, zip5, "LoanNumber",
         max(CASE WHEN "ProcessingMethod" = 'RD1' THEN 1 ELSE 0 END) AS first,
         max(CASE WHEN "ProcessingMethod" = 'RD2' THEN 1 ELSE 0 END) AS second,
         arg_max_null(amount, (released_at, file_id, COALESCE(amount, -1e308))) AS amount
  FROM i GROUP BY 1, 2, 3)
SELECT name_key, zip5, CAST(sum(first) AS BIGINT) AS first_loans, CAST(sum(second) AS BIGINT) AS second_loans,
       {sql_money_sum('amount')} AS approved_total
FROM per_loan GROUP BY 1, 2 HAVING sum(first) > 0 AND sum(second) > 0"""


def _median_sql(value: str, where: str) -> str:
    return f"""
WITH e AS ({ENRICHED_SQL}),
c AS (SELECT "NAICS_Title", {value} AS v, * EXCLUDE ("NAICS_Title") FROM e WHERE {where}),
r AS (SELECT "NAICS_Title", v, row_number() OVER (PARTITION BY "NAICS_Title" ORDER BY v) AS k,
             count(*) OVER (PARTITION BY "NAICS_Title") AS n FROM c),
m AS (SELECT "NAICS_Title", (min(v) + max(v)) / 2 AS median FROM r
      WHERE k = floor((n + 1) / 2) OR k = ceil((n + 1) / 2) GROUP BY 1)"""


MEDIAN_LOAN_BY_INDUSTRY_SQL = (
    _median_sql('"CurrentApprovalAmount"', '"CurrentApprovalAmount" IS NOT NULL AND NOT isnan("CurrentApprovalAmount")')
    + """
SELECT c."NAICS_Title", count(*) AS loans, min(v) AS min_amount, any_value(m.median) AS median_amount, max(v) AS max_amount
FROM c JOIN m ON c."NAICS_Title" IS NOT DISTINCT FROM m."NAICS_Title" GROUP BY 1"""
)

COST_PER_JOB_OUTLIERS_SQL = (
    _median_sql(
        '"CurrentApprovalAmount" / "JobsReported"', '"CurrentApprovalAmount" IS NOT NULL AND "JobsReported" > 0'
    )
    + """
SELECT c."LoanNumber", c."NAICS_Title", c.v AS dollars_per_job, m.median AS title_median
FROM c JOIN m ON c."NAICS_Title" IS NOT DISTINCT FROM m."NAICS_Title" WHERE c.v > 10 * m.median"""
)

CORRECTION_IMPACT_BY_INDUSTRY_SQL = f"""
WITH {_PICKED},
typed_picked AS (
  SELECT file_id, "LoanNumber", {sql_typed('NAICSCode', 'double')} AS code,
         {sql_typed('CurrentApprovalAmount', 'double')} AS amount
  FROM picked),
fixes AS (SELECT file_id AS c_file, replaces_file_id AS o_file FROM loan_files WHERE kind = 'correction'),
titles AS (
  SELECT {sql_typed('NAICS_code', 'double')} AS code, min({sql_typed('NAICS_Title', 'string')}) AS "NAICS_Title"
  FROM naics_titles WHERE {sql_typed('NAICS_code', 'double')} IS NOT NULL GROUP BY 1),
pairs AS (
  SELECT t."NAICS_Title", o.file_id IS NOT NULL AS restated, {sql_cents('o.amount')} AS old_c, {sql_cents('n.amount')} AS new_c
  FROM fixes x JOIN typed_picked n ON n.file_id = x.c_file
  LEFT JOIN typed_picked o ON o.file_id = x.o_file AND o."LoanNumber" = n."LoanNumber"
  LEFT JOIN titles t ON n.code = t.code)
SELECT "NAICS_Title", count(*) FILTER (WHERE restated) AS restated_loans, count(*) FILTER (WHERE NOT restated) AS new_loans,
       CAST(sum(old_c) AS DOUBLE) / 100.0::DOUBLE AS original_total,
       CAST(sum(new_c) AS DOUBLE) / 100.0::DOUBLE AS corrected_total,
       CAST(COALESCE(sum(new_c), 0) - COALESCE(sum(old_c), 0) AS DOUBLE) / 100.0::DOUBLE AS change
FROM pairs GROUP BY 1"""

FORGIVENESS_LAG_BY_STATE_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
c AS (
  SELECT "BorrowerState", CAST(date_diff('day', {sql_parse_date('DateApproved')}, {sql_parse_date('ForgivenessDate')}) AS DOUBLE) AS v
  FROM e),
k AS (SELECT * FROM c WHERE v IS NOT NULL),
r AS (SELECT "BorrowerState", v, row_number() OVER (PARTITION BY "BorrowerState" ORDER BY v) AS i,
             count(*) OVER (PARTITION BY "BorrowerState") AS n FROM k),
m AS (SELECT "BorrowerState", (min(v) + max(v)) / 2 AS median FROM r
      WHERE i = floor((n + 1) / 2) OR i = ceil((n + 1) / 2) GROUP BY 1)
SELECT k."BorrowerState", count(*) AS forgiven_loans, CAST(min(v) AS INTEGER) AS min_days,
       any_value(m.median) AS median_days, CAST(max(v) AS INTEGER) AS max_days
FROM k JOIN m ON k."BorrowerState" IS NOT DISTINCT FROM m."BorrowerState" GROUP BY 1"""


SECOND_DRAW_GAP_SQL = f"""
WITH ranked AS (
  SELECT {_NAME_KEY} AS name_key, {_ZIP5} AS zip5, r."LoanNumber", r."ProcessingMethod",
         {sql_typed('BorrowerState', 'string')} AS state, {sql_parse_date('DateApproved')} AS day,
         row_number() OVER (PARTITION BY r."LoanNumber" ORDER BY f.released_at DESC, r.file_id DESC, {_line_desc_plain}) AS pos
  FROM loan_records r JOIN loan_files f ON r.file_id = f.file_id),
loans AS (SELECT * FROM ranked WHERE pos = 1 AND name_key IS NOT NULL AND zip5 IS NOT NULL AND day IS NOT NULL),
firsts AS (SELECT name_key, zip5, min(day) AS day FROM loans WHERE "ProcessingMethod" = 'RD1' GROUP BY 1, 2),
seconds AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name_key, zip5 ORDER BY day, "LoanNumber") AS k
                 FROM loans WHERE "ProcessingMethod" = 'RD2') WHERE k = 1),
gaps AS (SELECT s.state, s.day - f.day AS gap FROM seconds s JOIN firsts f USING (name_key, zip5))
SELECT state AS "BorrowerState", count(*) FILTER (gap >= 0) AS borrowers, CAST(min(gap) FILTER (gap >= 0) AS INT) AS min_days,
       median(gap) FILTER (gap >= 0) AS median_days, CAST(max(gap) FILTER (gap >= 0) AS INT) AS max_days,
       count(*) FILTER (gap < 0) AS out_of_order
FROM gaps GROUP BY 1"""


def _clean(column: str) -> str:
    return f"""nullif(upper(trim(regexp_replace({column}, '[ \\t\\r\\n]+', ' ', 'g'))), '')"""


def _usual(column: str) -> str:
    """Per place the most frequent value, of equals the smallest."""
    return f"""(
  SELECT address, zip5, {column} FROM (
    SELECT address, zip5, {column}, row_number() OVER (PARTITION BY address, zip5 ORDER BY count(*) DESC, {column}) AS k
    FROM placed WHERE {column} IS NOT NULL GROUP BY 1, 2, 3) WHERE k = 1)"""


_SAME_PLACE = "p.address IS NOT DISTINCT FROM {0}.address AND p.zip5 IS NOT DISTINCT FROM {0}.zip5"

BUSINESS_LOCATIONS_SQL = f"""
WITH {_CANDIDATES},
cur AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c."LoanNumber"
                                   ORDER BY c.released_at DESC, c.file_id DESC, {_line_desc}, c.title ASC NULLS LAST) AS pos
    FROM cand c) WHERE pos = 1),
cleaned AS (
  SELECT {_clean('"BorrowerAddress"')} AS a, {_clean('zip_clean')} AS z, {_clean('"BorrowerName"')} AS name,
         {_clean('"BorrowerCity"')} AS city, {_clean('"BorrowerState"')} AS state, title AS industry,
         "CurrentApprovalAmount" AS amount, "JobsReported" AS jobs FROM cur),
coded AS (
  SELECT *, nullif(CASE WHEN regexp_matches(z, '^[0-9]{{5}}') THEN z[1:5]
                        WHEN regexp_matches(z, '^[0-9]{{3,4}}$') THEN lpad(z, 5, '0') END, '00000') AS code FROM cleaned),
placed AS (
  SELECT CASE WHEN a IS NOT NULL AND code IS NOT NULL THEN a END AS address,
         CASE WHEN a IS NOT NULL AND code IS NOT NULL THEN code END AS zip5, * EXCLUDE (a, z, code) FROM coded)
SELECT p.address, p.zip5, any_value(c.city) AS city, any_value(s.state) AS state, any_value(i.industry) AS industry,
       count(DISTINCT p.name) AS businesses, count(*) AS loan_count, {sql_money_sum('p.amount')} AS approved_total,
       CAST(sum(p.jobs) AS BIGINT) AS jobs_total
FROM placed p LEFT JOIN {_usual('city')} c ON {_SAME_PLACE.format('c')}
LEFT JOIN {_usual('state')} s ON {_SAME_PLACE.format('s')} LEFT JOIN {_usual('industry')} i ON {_SAME_PLACE.format('i')}
GROUP BY 1, 2"""
