"""Reports against their DuckDB reference queries, plus laws a row hash cannot see."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from loanlake.operators import reports_sql as RS
from loanlake.plans import reports as P

REPORTS = [
    "industry_breakdown",
    "category_overview",
    "zip_summary",
    "lender_league_table",
    "lender_state_share",
    "state_top_industries",
    "zip_top_industry",
    "proceeds_use_breakdown",
    "forgiveness_by_industry",
    "loan_size_bands",
    "weekly_approvals",
    "cumulative_approvals_by_state",
    "demographic_breakdown",
    "franchise_summary",
    "county_summary",
    "district_summary",
    "lender_transfers",
    "jobs_cost_by_industry",
    "monthly_state_pivot",
    "lender_concentration",
    "lender_volume_by_month",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(getattr(P, name)(spark, odd_dir), getattr(RS, name.upper() + "_SQL"), odd_dir)


@pytest.mark.parametrize("name", ["industry_breakdown", "category_overview", "lender_league_table"])
def test_report_matches_reference_small(spark, small_dir, name):
    assert_same_rows(getattr(P, name)(spark, small_dir), getattr(RS, name.upper() + "_SQL"), small_dir)


def test_breakdown_counts_every_enriched_row(spark, small_dir):
    enriched = P.enriched_rows(spark, small_dir)
    total = P.industry_breakdown(spark, small_dir).agg(F.sum("loan_count")).first()[0]
    assert total == enriched.count()


def test_each_overview_dimension_sums_to_total(spark, odd_dir):
    rows = P.category_overview(spark, odd_dir).collect()
    total = [r.loan_count for r in rows if r.dimension is None]
    assert len(total) == 1
    per_dim = {}
    for r in rows:
        if r.dimension is not None:
            per_dim[r.dimension] = per_dim.get(r.dimension, 0) + r.loan_count
    assert per_dim and all(v == total[0] for v in per_dim.values())


def test_state_shares_sum_to_one(spark, small_dir):
    df = P.lender_state_share(spark, small_dir)
    sums = df.groupBy("BorrowerState").agg(F.sum("state_share").alias("s")).collect()
    assert all(r.s is None or abs(r.s - 1.0) < 1e-9 for r in sums)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_plan_broadcasts_and_prunes(spark, small_dir):
    plan = plan_text(P.industry_breakdown(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema: struct<CurrentApprovalAmount:string,JobsReported:string,NAICSCode:string,ForgivenessAmount:string>" in plan


def test_overview_is_one_scan(spark, small_dir):
    plan = plan_text(P.category_overview(spark, small_dir))
    assert plan.count(") Scan parquet") == 2  # the loan lines once, the lookup once
    assert "Expand" in plan


def test_command_line_writes_once_and_never_overwrites(spark, small_dir, tmp_path):
    from pyspark.errors import AnalysisException

    from loanlake.__main__ import main

    out = str(tmp_path / "audit")
    assert main(["lookup_key_audit", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == audit_rows(spark, small_dir)
    with pytest.raises(AnalysisException):
        main(["lookup_key_audit", small_dir, out])
    assert main(["no_such_job", small_dir, out]) == 2


def audit_rows(spark, tables_dir) -> int:
    from loanlake.plans import lines

    return lines.lookup_key_audit(spark, tables_dir).count()


def test_money_sums_leave_no_amount_out(spark):
    from loanlake.functions.text import money_sum

    rows = [("big", 1e17), ("big", 1.0), ("cents", 0.1), ("cents", 0.2), ("cents", None), ("none", None),
            ("odd", float("nan")), ("odd", 5.0), ("endless", float("inf")), ("endless", 2.5)]
    got = dict(map(tuple, spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(money_sum(F.col("v"))).collect()))
    assert got["big"] == 1e17 + 1.0 and got["cents"] == 0.3 and got["none"] is None
    assert got["odd"] != got["odd"] and got["endless"] == float("inf")


def test_unusual_amounts_show_in_every_sum(spark):
    from loanlake.operators import reports as R

    # made-up loans: an amount that is no number, one too large for whole cents, and sums of zero
    rows = [("A", "x", float("nan")), ("A", "x", 1.0), ("B", "y", 1e18), ("B", "y", 2.5), ("C", "z", 5.0), ("C", "w", -5.0)]
    loans = spark.createDataFrame(rows, "BorrowerState string, ServicingLenderName string, CurrentApprovalAmount double")
    shares = {(r.BorrowerState, r.ServicingLenderName): (r.approved_total, r.state_share) for r in R.lender_state_share(loans).collect()}
    assert str(shares["A", "x"]) == "(nan, nan)" and shares["B", "y"] == (1e18 + 2.5, 1.0)
    assert shares["C", "z"] == (5.0, None)
    league = R.lender_league_table(loans.where("BorrowerState = 'C'")).collect()
    assert [(r.ServicingLenderName, r.rank, r.share) for r in league] == [("z", 1, None), ("w", 2, None)]
