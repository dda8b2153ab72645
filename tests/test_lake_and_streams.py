"""Lake publishing, catalog tables, CSV scans and restartable streams on small built inputs.

The tests write their own landing folder: a few delivered files as CSV, including quoted
commas, doubled quotes, line breaks, blank-padded values, short and long lines.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from loanlake.operators import catalog as C
from loanlake.operators import lake as L
from loanlake.plans import ingest as I
from loanlake.schemas import LAKE_COLUMNS, LOAN_COLUMNS
from loanlake.sources.csv import read_loan_csv, read_lookup_csv

HEADER = ",".join(LOAN_COLUMNS)


def loan_line(number: str, code: str = "111111", amount: str = "1000.50", zip_text: str = "12345-6789", **extra) -> list[str]:
    values = {c: "" for c in LOAN_COLUMNS}
    values.update(
        LoanNumber=number,
        DateApproved="05/01/2020",
        BorrowerName=extra.get("name", "Acme, Inc."),
        BorrowerAddress=extra.get("address", "1 Main St"),
        BorrowerState="NY",
        BorrowerZip=zip_text,
        LoanStatus="Paid in Full",
        Term="24",
        CurrentApprovalAmount=amount,
        JobsReported="3",
        NAICSCode=code,
        ProcessingMethod="RD1",
    )
    return [values[c] for c in LOAN_COLUMNS]


def csv_field(v: str) -> str:
    if v == "":
        return ""
    if any(ch in v for ch in ',"\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def write_file(path: str, lines: list[list[str]], header: str = HEADER) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\n")
        for fields in lines:
            fh.write(",".join(csv_field(v) for v in fields) + "\n")


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    os.makedirs(f"{root}/landing")
    # made-up delivered files for the test
    files = {
        "a.csv": [loan_line("0000000001", name='Say "hi", ok'), loan_line("0000000002", code="999999")],
        "b.csv": [loan_line("0000000003", address="1 Main St\nSuite 2", zip_text=" 12345 -1"), loan_line("0000000003")],
        "c.csv": [loan_line("0000000004", code="31-33", amount="1,234.50")],
    }
    for i, (name, rows) in enumerate(files.items()):
        write_file(f"{root}/landing/{name}", rows)
        os.utime(f"{root}/landing/{name}", (time.time() - 100 + i, time.time() - 100 + i))
    with open(f"{root}/codes.csv", "w") as fh:
        fh.write('NAICS_code,NAICS_Title\n111111,"Farming, general"\n111111.0,Farming again\n31-33,Range\n')
    manifest = spark.createDataFrame(
        [
            (1, 0, "landing/a.csv", "original"),
            (2, 1, "landing/b.csv", "original"),
            (3, 0, "landing/c.csv", "correction"),
        ],
        "file_id long, batch_id int, file_name string, kind string",
    ).withColumn("released_at", F.to_timestamp(F.lit("2022-01-03 00:00:00")) + F.expr("make_interval(0,0,0,file_id)"))
    return root, manifest, f"{root}/codes.csv"


def test_csv_scan_keeps_text_and_rows(spark, landing):
    root, manifest, codes = landing
    typed = read_loan_csv(spark, [f"{root}/landing/a.csv", f"{root}/landing/b.csv"])
    rows = {r.LoanNumber + str(i): r for i, r in enumerate(typed.orderBy("LoanNumber", "BorrowerZip").collect())}
    assert len(rows) == 4
    names = sorted(r.BorrowerName for r in rows.values())
    assert 'Say "hi", ok' in names
    addresses = sorted(r.BorrowerAddress for r in rows.values())
    assert "1 Main St\nSuite 2" in addresses
    zips = sorted(r.BorrowerZip for r in rows.values())
    assert " 12345 -1" in zips


def test_lookup_csv_types(spark, landing):
    _, _, codes = landing
    got = sorted((r.NAICS_code, r.NAICS_Title) for r in read_lookup_csv(spark, codes).collect() if r.NAICS_code)
    assert got == [(111111.0, "Farming again"), (111111.0, "Farming, general")]
    assert read_lookup_csv(spark, codes).count() == 3


def test_short_and_long_lines(spark, tmp_path):
    path = tmp_path / "d.csv"
    full = loan_line("0000000007")
    with open(path, "w") as fh:
        fh.write(HEADER + "\n")
        fh.write(",".join(csv_field(v) for v in full[:-10]) + "\n")
        fh.write(",".join(csv_field(v) for v in full) + ",x\n")
        fh.write("\n")
    rows = read_loan_csv(spark, str(path)).collect()
    assert len(rows) == 2
    assert all(rows[0][c] is None for c in LOAN_COLUMNS[-10:])
    assert rows[1].LoanNumber == "0000000007" and rows[1].ForgivenessDate is None


def test_backfill_publish_and_empty_batch(spark, landing):
    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    I.backfill(spark, root, manifest, codes, lake)
    first = L.read_lake(spark, lake)
    first_rows = first.count()
    assert first.columns == LAKE_COLUMNS
    # the lookup lists 111111 twice, so each line with that code gives two rows
    assert sorted(r.batch_id for r in first.select("batch_id").collect()) == [0, 0, 0, 0, 1, 1, 1, 1]
    with pytest.raises(ValueError):
        I.backfill(spark, root, manifest, codes, lake, [0, 7])
    I.publish_batch_files(spark, root, manifest, codes, lake, 0, file_ids=[3])
    again = L.read_lake(spark, lake)
    assert sorted(r.LoanNumber for r in again.where("batch_id = 0").collect()) == ["0000000004"]
    assert again.where("batch_id = 1").count() == 4
    L.publish_batch(spark.createDataFrame([], again.drop("batch_id").schema), lake, 0)
    assert L.read_lake(spark, lake).where("batch_id = 0").count() == 0
    I.backfill(spark, root, manifest, codes, lake)
    assert L.read_lake(spark, lake).count() == first_rows


def test_glob_ignores_markers_and_decoys(spark, landing):
    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    I.backfill(spark, root, manifest, codes, lake)
    n = L.read_lake(spark, lake).count()
    spark.read.parquet(L.batch_path(lake, 1)).write.parquet(lake + "/../decoy")
    part = [p for p in os.listdir(lake + "/../decoy") if p.startswith("part-")][0]
    os.replace(f"{lake}/../decoy/{part}", f"{lake}/batch_id=1/decoy.parquet")
    open(f"{lake}/batch_id=1/_SUCCESS", "w").close()
    assert L.read_lake(spark, lake).count() == n


def test_external_and_clustered_tables(spark, landing):
    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    I.backfill(spark, root, manifest, codes, lake, [0])
    table = C.register_external_table(spark, "loans_test", "lake_t", lake)
    assert spark.table(table).count() == 4
    I.backfill(spark, root, manifest, codes, lake, [1])
    C.register_external_table(spark, "loans_test", "lake_t", lake)
    assert spark.table(table).count() == 8
    C.build_clustered_table(spark, table, "loans_test.by_title", files=3)
    copy = spark.table("loans_test.by_title")
    assert sorted(map(tuple, copy.collect())) == sorted(map(tuple, spark.table(table).collect()))
    picked = C.read_industries(spark, "loans_test.by_title", ["Farming again", "No such title"])
    assert {r.NAICS_Title for r in picked.collect()} == {"Farming again"}
    spark.sql("DROP TABLE loans_test.lake_t")
    assert L.read_lake(spark, lake).count() == 8


def test_clustered_files_are_sorted_and_disjoint(spark, small_dir):
    from loanlake.plans.reports import enriched_rows

    spark.sql("CREATE DATABASE IF NOT EXISTS loans_test")
    enriched_rows(spark, small_dir).withColumn("batch_id", F.lit(0)).drop("file_id").write.mode("overwrite").saveAsTable(
        "loans_test.src_rows"
    )
    C.build_clustered_table(spark, "loans_test.src_rows", "loans_test.src_by_title", files=6)
    ranges = spark.table(C.index_name("loans_test.src_by_title")).orderBy("min_title").collect()
    titled = [r for r in ranges if r.min_title is not None]
    for a, b in zip(titled, titled[1:]):
        assert a.max_title <= b.min_title
    per_file = (
        spark.table("loans_test.src_by_title")
        .select(F.col("_metadata.file_path").alias("f"), "NAICS_Title", "LoanNumber")
        .collect()
    )
    by_file: dict = {}
    for r in per_file:
        by_file.setdefault(r.f, []).append((r.NAICS_Title is not None, r.NAICS_Title or "", r.LoanNumber))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_chosen_titles_open_few_files(spark, small_dir):
    from loanlake.plans.reports import enriched_rows

    spark.sql("CREATE DATABASE IF NOT EXISTS loans_test")
    enriched_rows(spark, small_dir).drop("file_id").write.mode("overwrite").saveAsTable("loans_test.few_rows")
    C.build_clustered_table(spark, "loans_test.few_rows", "loans_test.few_by_title")
    C.build_clustered_table(spark, "loans_test.few_rows", "loans_test.few_by_title")
    copy = spark.table("loans_test.few_by_title")
    title = copy.agg(F.min("NAICS_Title")).first()[0]
    assert 0 < len(C.candidate_files(spark, "loans_test.few_by_title", [title])) < len(copy.inputFiles())
    assert copy.count() == spark.table("loans_test.few_rows").count()


def test_numbered_folders_take_batch_from_folder(spark, landing):
    root, manifest, codes = landing
    out = tempfile.mkdtemp(prefix="numbered-")
    rows = I.enriched_files(spark, root, manifest, codes)
    for b in (0, 1):
        rows.where(F.col("batch_id") == b).drop("file_id", "batch_id").write.parquet(f"{out}/{b}")
    open(f"{out}/1/_SUCCESS", "w").close()
    got = L.read_numbered_folders(spark, out)
    assert sorted(r.batch_id for r in got.select("batch_id").collect()) == [0, 0, 0, 0, 1, 1, 1, 1]


def uncommit_last(checkpoint: str) -> int:
    """Take back the stream's last commit, as if it had stopped just before it."""
    last = max(int(p) for p in os.listdir(f"{checkpoint}/commits") if p.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    return last


def test_strict_headers_refuse_a_swapped_header(spark, landing):
    root, manifest, codes = landing
    names = LOAN_COLUMNS[:]
    i, j = names.index("Race"), names.index("Ethnicity")
    names[i], names[j] = names[j], names[i]
    headed = manifest.withColumn(
        "header_line", F.when(F.col("file_id") == 2, F.lit(",".join(names))).otherwise(F.lit(HEADER))
    )
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    with pytest.raises(ValueError, match="file 2: order"):
        I.backfill(spark, root, headed, codes, lake, strict_headers=True)
    assert not os.path.exists(lake)
    I.backfill(spark, root, headed, codes, lake, [0], strict_headers=True)
    assert L.read_lake(spark, lake).count() == 4


def plan_text(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_enrichment_plan_is_one_map_stage(spark, landing):
    root, manifest, codes = landing
    plan = plan_text(I.enriched_files(spark, root, manifest, codes))
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_industry_read_pushes_the_title_filter(spark, landing):
    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    I.backfill(spark, root, manifest, codes, lake)
    table = C.register_external_table(spark, "loans_test", "plan_t", lake)
    C.build_clustered_table(spark, table, "loans_test.plan_by_title", files=2)
    plan = plan_text(C.read_industries(spark, "loans_test.plan_by_title", ["Farming again"]))
    assert "PushedFilters: [IsNotNull(NAICS_Title), EqualTo(NAICS_Title,Farming again)]" in plan


def test_scheduled_load_retries_and_rejects_unknown_runs(spark, landing):
    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    first = sorted(map(tuple, I.scheduled_batch_load(spark, root, manifest, codes, lake, 1, "loans_test", "sched_t").collect()))
    again = sorted(map(tuple, I.scheduled_batch_load(spark, root, manifest, codes, lake, 1, "loans_test", "sched_t").collect()))
    assert first == again and len(first) == 4
    for bad in (5, 13, -1):
        with pytest.raises(ValueError):
            I.scheduled_batch_load(spark, root, manifest, codes, lake, bad, "loans_test", "sched_t")
    assert L.read_lake(spark, lake).count() == 4


def test_end_to_end_breakdown_equals_enriched_breakdown(spark, landing):
    from loanlake.operators.reports import industry_breakdown

    root, manifest, codes = landing
    lake = tempfile.mkdtemp(prefix="lake-") + "/lake"
    got = I.end_to_end_load(spark, root, manifest, codes, lake, "loans_test", "e2e_lake", "e2e_by_title")
    expect = industry_breakdown(I.enriched_files(spark, root, manifest, codes))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)


def test_enrichment_can_parse_dates(spark, landing):
    import datetime as dt

    from loanlake.operators.enrich import enrich

    root, manifest, codes = landing
    typed = I.typed_files(spark, root, manifest)
    rows = enrich(typed, read_lookup_csv(spark, codes), date_layouts=("yyyy-MM-dd", "M/d/yyyy")).collect()
    assert {r.DateApproved for r in rows} == {dt.date(2020, 5, 1)}


def test_loading_from_the_command_line(spark, landing):
    from loanlake.__main__ import main

    root, manifest, codes = landing
    files = tempfile.mkdtemp() + "/files"
    manifest.write.parquet(files)
    lake, streamed = tempfile.mkdtemp() + "/lake", tempfile.mkdtemp() + "/lake"
    assert main(["backfill", root, files, codes, lake, "0"]) == 0
    assert L.read_lake(spark, lake).count() == 4
    assert main(["scheduled_load", root, files, codes, lake, "1", "loans_test", "typed_in_t"]) == 0
    assert spark.table("loans_test.typed_in_t").count() == 8
    assert main(["clustered_build", lake, "loans_test", "typed_in_t", "typed_in_by_title"]) == 0
    assert spark.table("loans_test.typed_in_by_title").count() == 8
    assert main(["stream_ingest", f"{root}/landing", files, codes, streamed, tempfile.mkdtemp() + "/cp"]) == 0
    assert L.read_lake(spark, streamed).count() == 8
    assert main(["backfill", root]) == 2
