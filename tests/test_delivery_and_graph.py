"""Delivered files are matched to the manifest by their real names, and graphs of any shape."""

import pytest
from pyspark.sql import functions as F

from loanlake.operators.components import connected_components
from loanlake.schemas import LOAN_FIELDS
from loanlake.sources.csv import attach_manifest, manifest_paths, read_loan_csv


def _landing(tmp_path, names):
    # Made-up files of one line each: the fields' numbers in place of values.
    for name in names:
        fields = [str(i) for i in range(len(LOAN_FIELDS))]
        (tmp_path / name).write_text(",".join(fields) + "\n" + ",".join(fields) + "\n")


def test_file_names_with_special_characters(spark, tmp_path):
    names = ["b c.csv", "50%20.csv", "a+b.csv", "plain.csv"]
    _landing(tmp_path, names)
    manifest = spark.createDataFrame([(i, 0, n) for i, n in enumerate(names)], "file_id long, batch_id int, file_name string")
    lines = read_loan_csv(spark, manifest_paths(manifest, str(tmp_path)))
    tagged = attach_manifest(lines, manifest)
    assert sorted(r.file_id for r in tagged.collect()) == [0, 1, 2, 3]


def test_unlisted_file_fails(spark, tmp_path):
    _landing(tmp_path, ["a.csv", "b.csv"])
    manifest = spark.createDataFrame([(1, 0, "a.csv")], "file_id long, batch_id int, file_name string")
    lines = attach_manifest(read_loan_csv(spark, str(tmp_path)), manifest)
    with pytest.raises(Exception, match="no manifest row for file b.csv"):
        lines.collect()


def test_components_of_a_long_chain_and_a_star(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1001, 1100).select(F.col("id").alias("a"), F.lit(1000).cast("long").alias("b"))
    loop = spark.range(5000, 5001).select(F.col("id").alias("a"), F.col("id").alias("b"))
    found = {r.node: r.component for r in connected_components(chain.union(star).union(loop)).collect()}
    assert found == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1100)}


def test_components_without_edges(spark):
    assert connected_components(spark.range(0).selectExpr("id a", "id b")).count() == 0
