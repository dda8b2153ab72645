"""Loan history, borrower identity, order statistics, incremental state and models."""

from __future__ import annotations

import random
import re
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from loanlake.operators import borrowers as B
from loanlake.operators import history as H
from loanlake.operators.quantiles import exact_group_median
from loanlake.plans import incremental, loans, loans_sql, models, quality, reports
from loanlake.plans import lines_sql
from loanlake.sources.raw import loan_lines, loan_manifest, typed_loan_lines, typed_lookup

REFERENCE_JOBS = [
    ("loan_current_state_merge", loans.loan_current_state_merge, loans_sql.LOAN_CURRENT_STATE_MERGE_SQL),
    ("loan_status_history", loans.loan_status_history, loans_sql.LOAN_STATUS_HISTORY_SQL),
    ("correction_diff", loans.correction_diff, loans_sql.CORRECTION_DIFF_SQL),
    ("approval_amount_changes", loans.approval_amount_changes, loans_sql.APPROVAL_AMOUNT_CHANGES_SQL),
    ("repeat_borrowers", loans.repeat_borrowers, loans_sql.REPEAT_BORROWERS_SQL),
    ("median_loan_by_industry", loans.median_loan_by_industry, loans_sql.MEDIAN_LOAN_BY_INDUSTRY_SQL),
    ("cost_per_job_outliers", loans.cost_per_job_outliers, loans_sql.COST_PER_JOB_OUTLIERS_SQL),
    ("bad_line_quarantine", quality.bad_line_quarantine, lines_sql.BAD_LINE_QUARANTINE_SQL),
    ("correction_impact_by_industry", loans.correction_impact_by_industry, loans_sql.CORRECTION_IMPACT_BY_INDUSTRY_SQL),
    ("forgiveness_lag_by_state", loans.forgiveness_lag_by_state, loans_sql.FORGIVENESS_LAG_BY_STATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", REFERENCE_JOBS, ids=[j[0] for j in REFERENCE_JOBS])
def test_loan_jobs_match_reference_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_file_by_file_merge_equals_all_at_once(spark, small_dir):
    raw, manifest, lookup = loan_lines(spark, small_dir), loan_manifest(spark, small_dir), typed_lookup(spark, small_dir)
    all_at_once = H.current_state_rows(raw, manifest, lookup)
    state = None
    for f in manifest.orderBy("released_at", "file_id").collect():
        fresh = H.current_state_rows(raw.where(F.col("file_id") == f.file_id), manifest, lookup)
        state = H.merge_current_state(state, fresh).checkpoint()
    remerged = H.merge_current_state(state, H.current_state_rows(raw.where("file_id = 1"), manifest, lookup))
    expect = sorted(map(tuple, all_at_once.collect()), key=str)
    assert sorted(map(tuple, state.collect()), key=str) == expect
    assert sorted(map(tuple, remerged.collect()), key=str) == expect


def test_current_state_takes_more_tasks_as_lines_grow(spark, small_dir, monkeypatch, capsys):
    raw, manifest = loan_lines(spark, small_dir), loan_manifest(spark, small_dir)
    expect = sorted(map(tuple, H.current_lines(raw, manifest).collect()), key=str)
    monkeypatch.setattr(H, "LINES_PER_TASK", -(-raw.count() // 30))
    lines = H.current_lines(raw, manifest)
    lines.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(LoanNumber") == 1
    assert re.search(r"hashpartitioning\(LoanNumber#[0-9]+L?, 30\)", plan)
    assert sorted(map(tuple, lines.collect()), key=str) == expect


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_entity_resolution_matches_union_find(spark, odd_dir):
    lines = typed_loan_lines(spark, odd_dir)
    got = {r.LoanNumber: (r.entity_id, r.entity_loans) for r in B.borrower_entities(lines).collect()}
    rows = lines.select(
        "LoanNumber",
        B.name_key(F.col("BorrowerName")).alias("n"),
        B.address_key(F.col("BorrowerAddress")).alias("a"),
        B.zip5(F.col("BorrowerZip")).alias("z"),
    ).collect()
    keys: dict = {}
    for r in rows:
        if r.z is not None and r.n is not None:
            keys.setdefault(("N", r.z, r.n), []).append(r.LoanNumber)
        if r.z is not None and r.a is not None:
            keys.setdefault(("A", r.z, r.a), []).append(r.LoanNumber)
    pairs = [(v[0], x) for v in keys.values() for x in v[1:]]
    expect = _components(pairs, {r.LoanNumber for r in rows})
    assert got == expect


def _jaccard(a: str, b: str) -> float:
    ga = {a[i : i + 3] for i in range(len(a) - 2)}
    gb = {b[i : i + 3] for i in range(len(b) - 2)}
    return len(ga & gb) / len(ga | gb) if ga and gb else 0.0


def test_near_duplicates_are_exact(spark):
    random.seed(7)
    base = ["ACME BUILDERS LLC", "ACME BUILDER LLC", "ACME BUILDERS, LLC", "SUNRISE DENTAL CARE", "SUNRISE DENTAL CARES",
            "BLUE RIVER FARMS", "BLUE RIVER FARM", "AB", "ABC", "ABCD"]
    names = base + ["".join(random.choice("ABCDEFG ") for _ in range(random.randint(3, 12))) for _ in range(150)]
    # made-up borrowers for the test, in two postal areas
    rows = [(f"{i:010d}", n, z) for i, n in enumerate(names) for z in ("10001", "10002")[: 1 + i % 2]]
    df = spark.createDataFrame(rows, "LoanNumber string, BorrowerName string, BorrowerZip string")
    got = {(r.zip5, r.name_a, r.name_b): r.similarity for r in B.near_duplicate_names(df).collect()}
    keys = {(z, " ".join(n.split(" ")).strip().upper()) for _, n, z in rows}
    keys = {(z, " ".join(k.split())) for z, k in keys if k.strip()}
    expect = {}
    for z1, a in keys:
        for z2, b in keys:
            if z1 == z2 and a < b and _jaccard(a, b) >= 0.8:
                expect[(z1, a, b)] = _jaccard(a, b)
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-12 for k in got)


def test_near_duplicates_send_no_table_of_names_to_all(spark, capsys):
    df = spark.createDataFrame([("1", "ACME FARM", "10001")], "LoanNumber string, BorrowerName string, BorrowerZip string")
    B.near_duplicate_names(df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_exact_median_spreads_a_hot_group(spark):
    random.seed(3)
    rows = [("hot", float(random.randint(1, 10_000))) for _ in range(5000)]
    rows += [("cold", 1.0), ("cold", 4.0), (None, 2.0), (None, 3.0), (None, 10.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_group_median(df, "g", "v", partitions=16).collect()}
    hot = [v for g, v in rows if g == "hot"]
    assert got["hot"] == (5000, statistics.median(hot))
    assert got["cold"] == (2, 2.5)
    assert got[None] == (3, 3.0)


def test_approx_quantiles_within_rank_bound(spark, small_dir):
    enriched = reports.enriched_rows(spark, small_dir)
    approx = {r.NAICS_Title: r for r in loans.approx_amount_quantiles_by_industry(spark, small_dir).collect()}
    amounts: dict = {}
    for r in enriched.where("CurrentApprovalAmount IS NOT NULL").select("NAICS_Title", "CurrentApprovalAmount").collect():
        amounts.setdefault(r.NAICS_Title, []).append(r.CurrentApprovalAmount)
    import math

    for title, values in amounts.items():
        values.sort()
        row = approx[title]
        assert row.loans == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)


def test_approx_distinct_within_bound(spark, small_dir):
    lines = B.with_identity(typed_loan_lines(spark, small_dir))
    exact = {r.BorrowerState: r.n for r in lines.groupBy("BorrowerState").agg(F.count_distinct("name_key", "zip5").alias("n")).collect()}
    for r in loans.approx_distinct_borrowers_by_state(spark, small_dir).collect():
        assert abs(r.borrowers_approx - exact[r.BorrowerState]) <= max(0.05 * exact[r.BorrowerState], 3)


def test_incremental_breakdown_equals_batch(spark, small_dir):
    state = tempfile.mkdtemp(prefix="breakdown-")
    enriched = reports.enriched_rows(spark, small_dir)
    files = loan_manifest(spark, small_dir)
    early = files.where(F.col("kind") == "original")
    incremental.add_files(spark, state, enriched, early)
    incremental.add_files(spark, state, enriched, early)
    got = incremental.add_files(spark, state, enriched, files)
    again = incremental.add_files(spark, state, enriched, files)
    expect = sorted(map(tuple, reports.industry_breakdown(spark, small_dir).collect()), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == expect
    assert sorted(map(tuple, again.collect()), key=str) == expect


def test_forgiveness_model_learns_a_planted_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from loanlake.operators import models as M

    random.seed(5)
    rows = []
    # made-up loans for the test: charge-offs concentrate in one state and among cut amounts
    for i in range(3000):
        state = random.choice(["NY", "TX", "ZZ"])
        initial = random.uniform(1_000, 100_000)
        cut = random.random() < 0.3
        current = initial * (0.5 if cut else 1.0)
        risky = state == "ZZ" or cut
        status = "Open" if i % 5 == 0 else ("Charged Off" if random.random() < (0.7 if risky else 0.05) else "Paid in Full")
        rows.append((f"{i:010d}", "Farming", state, status, current, initial, 3, "05/01/2020", "LLC", "U", "N", "N", 24))
    cols = (
        "LoanNumber string, NAICS_Title string, BorrowerState string, LoanStatus string, CurrentApprovalAmount double, "
        "InitialApprovalAmount double, JobsReported int, DateApproved string, BusinessType string, "
        "RuralUrbanIndicator string, LMIIndicator string, HubzoneIndicator string, Term int"
    )
    features = M.forgiveness_features(spark.createDataFrame(rows, cols))
    train, test = M.closed_loans(features).randomSplit([0.8, 0.2], seed=11)
    model = M.fit_forgiveness(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.8
    scored = M.score_open_loans(model, features)
    assert scored.count() == 600
    assert scored.where((F.col("forgiveness_score") < 0) | (F.col("forgiveness_score") > 1)).count() == 0


def test_code_model_beats_majority_on_held_out_lines(spark, mid_dir):
    from loanlake.operators import models as M

    coded, _ = models.coded_and_uncoded(loan_lines(spark, mid_dir), typed_lookup(spark, mid_dir))
    train, test = coded.randomSplit([0.8, 0.2], seed=5)
    model, labels = M.fit_code_model(train)
    scored = M.suggest_codes(model, labels, test)
    accuracy = scored.select(F.avg((F.col("suggested_code") == F.col("code_label")).cast("double"))).first()[0]
    majority = test.groupBy("code_label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority


def test_exact_median_with_one_value_repeated(spark):
    rows = [("hot", 5.0)] * 3000 + [("hot", 1.0)] * 1000 + [("hot", 9.0)] * 1999
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_group_median(df, "g", "v", partitions=8).collect()
    assert [(r.g, r.n, r.median) for r in got] == [("hot", 5999, 5.0)]
