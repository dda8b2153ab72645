"""DuckDB statements of what each report returns, over the raw tables.

These are the reference answers the tests compare the Spark reports with. They restate
the reports' definitions directly in SQL, row by row, with no shared execution code.
"""

from __future__ import annotations

from loanlake.operators.reports import SIZE_BANDS, TOP_BAND, program_months
from loanlake.reference_sql import sql_cents, sql_money_sum, sql_parse_date, with_enriched
from loanlake.schemas import OVERVIEW_DIMENSIONS, PROCEED_COLUMNS

_MEASURES = (
    "count(*) AS loan_count, "
    f"{sql_money_sum('CurrentApprovalAmount')} AS approved_total, "
    f"{sql_money_sum('ForgivenessAmount')} AS forgiven_total, "
    'CAST(SUM("JobsReported") AS BIGINT) AS jobs_total'
)
_CDJ = (
    "count(*) AS loan_count, "
    f"{sql_money_sum('CurrentApprovalAmount')} AS approved_total, "
    'CAST(SUM("JobsReported") AS BIGINT) AS jobs_total'
)

INDUSTRY_BREAKDOWN_SQL = with_enriched(f'SELECT "NAICS_Title", {_MEASURES} FROM enriched GROUP BY 1')

CATEGORY_OVERVIEW_SQL = with_enriched(
    "\nUNION ALL\n".join(
        [f"SELECT '{d}' AS dimension, CAST(\"{d}\" AS VARCHAR) AS value, {_MEASURES} FROM enriched GROUP BY 2" for d in OVERVIEW_DIMENSIONS]
        + [f"SELECT CAST(NULL AS VARCHAR) AS dimension, CAST(NULL AS VARCHAR) AS value, {_MEASURES} FROM enriched"]
    )
)

ZIP_SUMMARY_SQL = with_enriched(
    f'SELECT "BorrowerZip", {_MEASURES}, count(DISTINCT "BorrowerState") AS borrower_states FROM enriched GROUP BY 1'
)

LENDER_LEAGUE_TABLE_SQL = with_enriched(
    f"""
, per AS (
  SELECT "ServicingLenderName", count(*) AS loan_count, SUM({sql_cents('CurrentApprovalAmount')}) AS c
  FROM enriched WHERE "ServicingLenderName" IS NOT NULL GROUP BY 1),
grand AS (SELECT SUM({sql_cents('CurrentApprovalAmount')}) AS g FROM enriched),
ranked AS (
  SELECT p.*, 1 + (SELECT count(*) FROM per q WHERE q.c > p.c OR (p.c IS NULL AND q.c IS NOT NULL)) AS rnk FROM per p)
SELECT "ServicingLenderName", CAST(rnk AS INTEGER) AS rank, loan_count,
       CAST(c AS DOUBLE) / 100.0::DOUBLE AS approved_total,
       CAST(c AS DOUBLE) / CAST((SELECT g FROM grand) AS DOUBLE) AS share
FROM ranked WHERE rnk <= 25"""
)

LENDER_STATE_SHARE_SQL = with_enriched(
    f"""
, pairs AS (
  SELECT "BorrowerState", "ServicingLenderName", count(*) AS loan_count,
         SUM({sql_cents('CurrentApprovalAmount')}) AS c
  FROM enriched GROUP BY 1, 2),
states AS (SELECT "BorrowerState", SUM(c) AS sc FROM pairs GROUP BY 1)
SELECT p."BorrowerState", p."ServicingLenderName", p.loan_count,
       CAST(p.c AS DOUBLE) / 100.0::DOUBLE AS approved_total,
       CASE WHEN s.sc <> 0 THEN CAST(p.c AS DOUBLE) / CAST(s.sc AS DOUBLE) END AS state_share
FROM pairs p JOIN states s ON p."BorrowerState" IS NOT DISTINCT FROM s."BorrowerState"
"""
)

STATE_TOP_INDUSTRIES_SQL = with_enriched(
    f"""
, pairs AS (
  SELECT "BorrowerState", "NAICS_Title", count(*) AS loan_count,
         COALESCE(SUM({sql_cents('CurrentApprovalAmount')}), 0) AS c
  FROM enriched WHERE "BorrowerState" IS NOT NULL AND "NAICS_Title" IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, rank() OVER (PARTITION BY "BorrowerState" ORDER BY c DESC) AS rnk FROM pairs)
SELECT "BorrowerState", "NAICS_Title", CAST(rnk AS INTEGER) AS rank, loan_count,
       CAST(c AS DOUBLE) / 100.0::DOUBLE AS approved_total
FROM ranked WHERE rnk <= 5"""
)

ZIP_TOP_INDUSTRY_SQL = with_enriched(
    """
, pairs AS (
  SELECT "BorrowerZip", "NAICS_Title", count(*) AS n FROM enriched
  WHERE "BorrowerZip" IS NOT NULL AND "NAICS_Title" IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "BorrowerZip" ORDER BY n DESC, "NAICS_Title" ASC) AS pos,
         SUM(n) OVER (PARTITION BY "BorrowerZip") AS zip_loans
  FROM pairs)
SELECT "BorrowerZip", "NAICS_Title" AS top_title, n AS top_loans, CAST(zip_loans AS BIGINT) AS zip_loans
FROM ranked WHERE pos = 1"""
)

_proceed_sums = ", ".join(f'{sql_money_sum(c)} AS {short}' for c, short in PROCEED_COLUMNS)
_proceed_total = " + ".join(f"COALESCE({short}, 0.0)" for _, short in PROCEED_COLUMNS)
PROCEEDS_USE_BREAKDOWN_SQL = with_enriched(
    f"""
, g AS (SELECT "NAICS_Title", count(*) AS loan_count, {_proceed_sums} FROM enriched GROUP BY 1)
SELECT *, CASE WHEN ({_proceed_total}) <> 0 THEN payroll / ({_proceed_total}) END AS payroll_share FROM g"""
)

FORGIVENESS_BY_INDUSTRY_SQL = with_enriched(
    f"""
, g AS (
  SELECT "NAICS_Title", count(*) AS loan_count, count("ForgivenessAmount") AS forgiven_loans,
         {sql_money_sum('CurrentApprovalAmount')} AS approved_total,
         {sql_money_sum('ForgivenessAmount')} AS forgiven_total
  FROM enriched GROUP BY 1)
SELECT *, CAST(forgiven_loans AS DOUBLE) / CAST(loan_count AS DOUBLE) AS forgiven_rate,
       CASE WHEN approved_total <> 0 THEN forgiven_total / approved_total END AS dollar_rate
FROM g"""
)

_band_cases = " ".join(f"WHEN a < {upper} THEN '{label}'" for label, upper in SIZE_BANDS)
LOAN_SIZE_BANDS_SQL = with_enriched(
    f"""
, b AS (
  SELECT *, CASE WHEN a IS NULL OR isnan(a) THEN 'unknown' {_band_cases} ELSE '{TOP_BAND}' END AS band
  FROM (SELECT *, "CurrentApprovalAmount" AS a FROM enriched))
SELECT band, {_CDJ} FROM b GROUP BY 1"""
)

WEEKLY_APPROVALS_SQL = with_enriched(
    f"""
SELECT CAST(date_trunc('week', {sql_parse_date('DateApproved')}) AS DATE) AS week_start,
       count(*) AS loan_count, {sql_money_sum('CurrentApprovalAmount')} AS approved_total
FROM enriched GROUP BY 1"""
)

CUMULATIVE_APPROVALS_BY_STATE_SQL = with_enriched(
    f"""
, d AS (
  SELECT "BorrowerState", {sql_parse_date('DateApproved')} AS approval_day, "CurrentApprovalAmount" FROM enriched),
daily AS (
  SELECT "BorrowerState", approval_day, count(*) AS day_loans,
         COALESCE(SUM({sql_cents('CurrentApprovalAmount')}), 0) AS c
  FROM d WHERE approval_day IS NOT NULL GROUP BY 1, 2)
SELECT "BorrowerState", approval_day, day_loans, CAST(c AS DOUBLE) / 100.0::DOUBLE AS day_amount,
       CAST(SUM(day_loans) OVER w AS BIGINT) AS cum_loans,
       CAST(SUM(c) OVER w AS DOUBLE) / 100.0::DOUBLE AS cum_amount
FROM daily
WINDOW w AS (PARTITION BY "BorrowerState" ORDER BY approval_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

DEMOGRAPHIC_BREAKDOWN_SQL = with_enriched(
    f'SELECT "Race", "Ethnicity", "Gender", "Veteran", {_CDJ} FROM enriched GROUP BY 1, 2, 3, 4'
)
COUNTY_SUMMARY_SQL = with_enriched(f'SELECT "ProjectState", "ProjectCountyName", {_CDJ} FROM enriched GROUP BY 1, 2')
DISTRICT_SUMMARY_SQL = with_enriched(f'SELECT "CD", {_CDJ} FROM enriched GROUP BY 1')
FRANCHISE_SUMMARY_SQL = with_enriched(
    f'SELECT "FranchiseName", {_CDJ}, count(DISTINCT "BorrowerState") AS states '
    'FROM enriched WHERE "FranchiseName" IS NOT NULL GROUP BY 1'
)
LENDER_TRANSFERS_SQL = with_enriched(
    f"""
SELECT "OriginatingLender", "ServicingLenderName", count(*) AS loan_count,
       {sql_money_sum('CurrentApprovalAmount')} AS approved_total
FROM enriched
WHERE "OriginatingLender" IS NOT NULL AND "ServicingLenderName" IS NOT NULL
  AND "OriginatingLender" <> "ServicingLenderName"
GROUP BY 1, 2"""
)
JOBS_COST_BY_INDUSTRY_SQL = with_enriched(
    f"""
, g AS (
  SELECT "NAICS_Title", {_CDJ} FROM enriched
  WHERE "CurrentApprovalAmount" IS NOT NULL AND "JobsReported" > 0 GROUP BY 1)
SELECT *, approved_total / CAST(jobs_total AS DOUBLE) AS dollars_per_job FROM g"""
)

_months = program_months()
MONTHLY_STATE_PIVOT_SQL = with_enriched(
    f"""
, d AS (
  SELECT "BorrowerState", "CurrentApprovalAmount",
         'm' || strftime({sql_parse_date('DateApproved')}, '%Y_%m') AS m
  FROM enriched)
SELECT "BorrowerState",
  {", ".join(f"CAST(SUM({sql_cents('CurrentApprovalAmount')}) FILTER (WHERE m = '{m}') AS DOUBLE) / 100.0::DOUBLE AS {m}" for m in _months)},
  {sql_money_sum('CurrentApprovalAmount')} AS total
FROM d WHERE m IN ({", ".join(f"'{m}'" for m in _months)})
GROUP BY 1"""
)

LENDER_CONCENTRATION_SQL = with_enriched(
    f"""
, pairs AS (
  SELECT "BorrowerState", "ServicingLenderName", count(*) AS n, SUM({sql_cents('CurrentApprovalAmount')}) AS c
  FROM enriched GROUP BY 1, 2),
ranked AS (
  SELECT *, CASE WHEN "ServicingLenderName" IS NOT NULL AND c IS NOT NULL
                 THEN rank() OVER (PARTITION BY "BorrowerState" ORDER BY "ServicingLenderName" IS NULL, c DESC NULLS LAST) END AS rnk
  FROM pairs),
g AS (
  SELECT "BorrowerState", CAST(sum(n) AS BIGINT) AS loan_count, sum(c) AS total,
         count(*) FILTER (WHERE "ServicingLenderName" IS NOT NULL) AS lenders,
         sum(c) FILTER (WHERE rnk <= 5) AS top,
         sum(CAST(c AS DECIMAL(38,0)) * CAST(c AS DECIMAL(38,0))) FILTER (WHERE "ServicingLenderName" IS NOT NULL) AS sq
  FROM ranked GROUP BY 1)
SELECT "BorrowerState", loan_count, CAST(total AS DOUBLE) / 100.0::DOUBLE AS approved_total, lenders,
       CAST(top AS DOUBLE) / 100.0::DOUBLE AS top_lenders_total,
       CASE WHEN total <> 0 THEN CAST(top AS DOUBLE) / CAST(total AS DOUBLE) END AS top_lenders_share,
       CASE WHEN total <> 0 THEN CAST(sq AS DOUBLE) / (CAST(total AS DOUBLE) * CAST(total AS DOUBLE)) END AS herfindahl
FROM g"""
)

LENDER_VOLUME_BY_MONTH_SQL = with_enriched(
    f"""
SELECT "ServicingLenderName", CAST(date_trunc('month', {sql_parse_date('DateApproved')}) AS DATE) AS approval_month,
       count(*) AS loan_count, {sql_money_sum('CurrentApprovalAmount')} AS approved_total
FROM enriched GROUP BY 1, 2"""
)
