"""Loads that share a lake, earlier versions of batches, refreshed copies and reordered headers."""

from __future__ import annotations

import itertools
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from loanlake.__main__ import main
from loanlake.operators import catalog as C
from loanlake.operators import lake as L
from loanlake.operators import versions as V
from loanlake.operators.reconcile import file_load_ledger
from loanlake.plans import ingest as I
from loanlake.schemas import LOAN_COLUMNS, LOAN_TEXT_SCHEMA
from loanlake.session import OPEN_FOLDERS_KEY
from loanlake.sources.csv import read_lookup_csv
from test_lake_and_streams import HEADER, landing, loan_line, write_file


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def new_lake() -> str:
    return tempfile.mkdtemp(prefix="lake-") + "/lake"


def test_file_names_are_not_patterns(spark, tmp_path):
    names = ["a1.csv", "a[1].csv", "b{2}.csv", "c*.csv", "cd.csv"]
    for i, name in enumerate(names):
        write_file(str(tmp_path / name), [loan_line(f"000000000{i}", code="5")])
    manifest = spark.createDataFrame([(i, 0, n) for i, n in enumerate(names)], "file_id long, batch_id int, file_name string")
    typed = I.typed_files(spark, str(tmp_path), manifest)
    assert sorted((r.file_id, r.LoanNumber) for r in typed.collect()) == [(i, f"000000000{i}") for i in range(5)]


def test_ledger_names_every_file_that_is_not_loaded_whole(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    I.backfill(spark, root, manifest, codes, lake)
    # made-up lines: file 1 was delivered with one more, file 4 is not listed
    numbers = {1: 3, 2: 2, 3: 1, 4: 1}
    lines = [(*loan_line("1", code="111111" if f == 2 or f == 1 and i == 0 else "5"), f) for f, n in numbers.items() for i in range(n)]
    raw = spark.createDataFrame(lines, LOAN_TEXT_SCHEMA.add("file_id", "long"))
    more = spark.createDataFrame([(5, 1, "landing/e.csv")], "file_id long, batch_id int, file_name string")
    listed = manifest.select("file_id", "batch_id", "file_name").unionByName(more)
    got = file_load_ledger(listed, raw, read_lookup_csv(spark, codes), L.rows_per_file(spark, lake)).collect()
    assert sorted((r.file_id, r.lines, r.expected_rows, r.loaded_rows, r.state) for r in got) == [
        (1, 3, 4, 3, "mismatch"), (2, 2, 4, 4, "loaded"), (3, 1, 1, 1, "loaded"), (4, 1, 1, 0, "unlisted"), (5, 0, 0, 0, "empty"),
    ]


def test_roll_back_goes_one_publish_back_at_a_time(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    states = []
    for files in ([1], [1, 3], [3]):
        I.publish_batch_files(spark, root, manifest, codes, lake, 0, file_ids=files)
        states.append(rows_of(L.read_lake(spark, lake)))
    I.publish_batch_files(spark, root, manifest, codes, lake, 1)
    other = rows_of(L.read_lake(spark, lake).where("batch_id = 1"))
    table = C.register_external_table(spark, "loans_test", "versions_t", lake)
    for expect in (states[1], states[0]):
        L.roll_back(spark, lake, 0)
        C.refresh_partitions(spark, table)
        assert rows_of(L.read_lake(spark, lake).where("batch_id = 0")) == expect
        assert rows_of(spark.table(table)) == sorted(expect + other, key=str)
    for batch in (0, 1, 7):
        with pytest.raises(ValueError, match="no earlier version"):
            L.roll_back(spark, lake, batch)
    assert rows_of(L.read_lake(spark, lake)) == sorted(states[0] + other, key=str)
    assert main(["roll_back", lake, "0"]) == 1


def test_an_emptied_batch_can_be_restored_to_empty(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    I.backfill(spark, root, manifest, codes, lake)
    full = rows_of(L.read_lake(spark, lake))
    L.publish_batch(I.enriched_files(spark, root, manifest, codes).limit(0), lake, 0)
    I.publish_batch_files(spark, root, manifest, codes, lake, 0)
    L.roll_back(spark, lake, 0)
    assert L.read_lake(spark, lake).where("batch_id = 0").count() == 0
    L.roll_back(spark, lake, 0)
    assert rows_of(L.read_lake(spark, lake)) == full


def test_a_cut_off_publish_keeps_the_good_version(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    I.publish_batch_files(spark, root, manifest, codes, lake, 0, file_ids=[1])
    good = rows_of(L.read_lake(spark, lake))
    L.start_publish(spark, lake, [0], V.KEEP_DAYS)
    half = I.enriched_files(spark, root, manifest, codes).limit(1)
    L.write_parquet_overwrite(L.stored(half), L.batch_path(lake, 0))  # and here the job stops
    I.publish_batch_files(spark, root, manifest, codes, lake, 0)
    L.roll_back(spark, lake, 0)
    assert rows_of(L.read_lake(spark, lake)) == good


def test_versions_past_their_time_go(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    for _ in range(2):
        I.publish_batch_files(spark, root, manifest, codes, lake, 0)
    version = V.versions_of(V.steps(spark, lake)[0])[0].version
    kept = f"{V.version_path(lake, version)}/batch_id=0"
    assert spark.read.parquet(kept).count() == 4
    V.remove_expired(spark, lake, V.steps(spark, lake), keep_days=1)
    assert spark.read.parquet(kept).count() == 4

    with pytest.raises(ValueError, match="no earlier version"):
        L.roll_back(spark, lake, 0, keep_days=0)
    V.remove_expired(spark, lake, V.steps(spark, lake), keep_days=0)
    assert spark.read.parquet(kept).count() == 0 and not V.versions_of(V.steps(spark, lake)[0])


def test_refreshed_copy_equals_a_rebuilt_one(spark, landing):
    root, manifest, codes = landing
    lake = new_lake()
    place = tempfile.mkdtemp(prefix="ware house-")  # tables whose paths hold a blank
    spark.sql(f"CREATE DATABASE IF NOT EXISTS spaced LOCATION '{place}'")
    I.publish_batch_files(spark, root, manifest, codes, lake, 0, file_ids=[1])
    source = C.register_external_table(spark, "spaced", "lake_t", lake)
    C.build_clustered_table(spark, source, "spaced.copy", by_batch=True)
    first = set(spark.table("spaced.copy").inputFiles())
    assert C.refresh_clustered_table(spark, source, "spaced.copy") == []
    assert set(spark.table("spaced.copy").inputFiles()) == first

    def check(changed):
        assert C.refresh_clustered_table(spark, source, "spaced.copy") == changed
        assert rows_of(spark.table("spaced.copy")) == rows_of(L.read_lake(spark, lake))
        for titles in (["Farming again"], ["Farming, general", "No such title"]):
            expect = L.read_lake(spark, lake).where(F.col("NAICS_Title").isin(titles))
            assert rows_of(C.read_industries(spark, "spaced.copy", titles)) == rows_of(expect)

    I.publish_batch_files(spark, root, manifest, codes, lake, 1)
    check([1])
    assert first < set(spark.table("spaced.copy").inputFiles())  # the other batch's files stayed
    I.publish_batch_files(spark, root, manifest, codes, lake, 0)
    check([0])
    L.publish_batch(I.enriched_files(spark, root, manifest, codes).limit(0), lake, 1)
    check([1])


def test_files_that_cannot_hold_a_title_are_not_opened(spark, small_dir):
    from loanlake.plans.reports import enriched_rows

    spark.sql("CREATE DATABASE IF NOT EXISTS loans_test")
    rows = enriched_rows(spark, small_dir).withColumn("batch_id", (F.col("file_id") % 3).cast("int")).drop("file_id")
    lake = new_lake()
    rows.write.partitionBy("batch_id").parquet(lake)
    source = C.register_external_table(spark, "loans_test", "skips_t", lake)
    C.build_clustered_table(spark, source, "loans_test.skips_by_title", by_batch=True)
    title = rows.agg(F.max("NAICS_Title")).first()[0]
    files = C.candidate_files(spark, "loans_test.skips_by_title", [title])
    assert 1 <= len(files) < len(spark.table("loans_test.skips_by_title").inputFiles()) / 2
    sorted_titles = spark.table("loans_test.skips_by_title").select("_metadata.file_path", "NAICS_Title").collect()
    for _, group in itertools.groupby(sorted_titles, key=lambda r: r.file_path):
        titles = [r.NAICS_Title or "" for r in group]
        assert titles == sorted(titles)
    # an index that a stopped build left behind must not hide rows
    spark.createDataFrame([], spark.table(C.index_name("loans_test.skips_by_title")).schema).write.mode("overwrite").saveAsTable(
        C.index_name("loans_test.skips_by_title")
    )
    assert C.read_industries(spark, "loans_test.skips_by_title", [title]).count() == rows.where(F.col("NAICS_Title") == title).count()


def test_reordered_headers_are_repaired(spark, landing):
    root, manifest, codes = landing
    names = LOAN_COLUMNS[:]
    i, j, k = (names.index(n) for n in ("Race", "Ethnicity", "LoanNumber"))
    names[i], names[j], names[k] = names[j], names[k], names[i]
    line = loan_line("moved number")
    line[i], line[j], line[k] = "an ethnicity", "0000000042", "a race"
    write_file(f"{root}/landing/b.csv", [line], header=",".join(names).lower())
    header = F.when(F.col("file_id") == 2, ",".join(names).lower()).when(F.col("file_id") == 3, HEADER.replace("Race", "Origin"))
    headed = manifest.withColumn("header_line", F.coalesce(header, F.lit(HEADER)))
    lake = new_lake()
    I.backfill(spark, root, headed, codes, lake)
    untouched = sorted(os.listdir(L.batch_path(lake, 0)))
    for _ in range(2):
        assert I.repair_header_order(spark, root, headed, codes, lake) == ([1], [3])
        got = L.read_lake(spark, lake).where("batch_id = 1").select("LoanNumber", "Race", "Ethnicity").distinct().collect()
        assert [tuple(r) for r in got] == [("0000000042", "a race", "an ethnicity")]
        assert sorted(os.listdir(L.batch_path(lake, 0))) == untouched


def test_commands_report_failure_and_leave_the_lake_alone(spark, landing):
    root, manifest, codes = landing
    files, lake = tempfile.mkdtemp() + "/files", new_lake()
    manifest.write.parquet(files)
    assert main(["scheduled_load", root, files, codes, lake, "13", "loans_test", "cli_t"]) == 1
    assert main(["backfill", root, files, codes, lake, "0", "9"]) == 1
    assert not os.path.exists(lake)
    assert main(["backfill", root, files, codes, lake]) == 0
    assert main(["stream_ingest", f"{root}/landing", files, codes, lake, tempfile.mkdtemp() + "/cp"]) == 0
    assert L.read_lake(spark, lake).count() == 8
    assert main(["clustered_build", lake, "loans_test", "cli_t", "cli_copy"]) == 0
    assert main(["clustered_refresh", lake, "loans_test", "cli_t", "cli_copy"]) == 0
    assert spark.table("loans_test.cli_copy").count() == 8


def test_tasks_write_batches_without_sorting_them(spark, landing, monkeypatch):
    root, manifest, codes = landing
    lake, usual, seen = new_lake(), spark.conf.get(OPEN_FOLDERS_KEY), {}
    write = DataFrameWriter.parquet

    def noting(self, path, *args, **options):
        seen[path.removeprefix(lake).split("=")[0]] = int(self._spark.conf.get(OPEN_FOLDERS_KEY))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    for _ in range(2):
        I.backfill(spark, root, manifest, codes, lake)
    assert seen[""] > 1 and seen["/_replaced/version"] > 1
    assert spark.conf.get(OPEN_FOLDERS_KEY) == usual


def test_several_tasks_share_a_published_file(spark, landing):
    root, manifest, codes = landing
    write_file(f"{root}/landing/b.csv", [loan_line(f"{i:010d}", code="5") for i in range(60)])
    lake = new_lake()
    I.publish_batch_files(spark, root, manifest, codes, lake, 1)
    rows = L.read_lake(spark, lake)
    assert len(rows.inputFiles()) > 1
    assert rows.count() == rows.select("LoanNumber").distinct().count() == 60
