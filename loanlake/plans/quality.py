"""Load jobs that keep bad lines out of the lake and account for every line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import lake as L
from loanlake.operators.enrich import bounded_broadcast, enrich
from loanlake.operators.quality import split_clean_and_bad
from loanlake.sources.csv import require_listed
from loanlake.session import fresh_dir
from loanlake.sources.raw import loan_lines, loan_manifest, type_loan_lines, typed_lookup


def quarantine_load(
    raw_lines: DataFrame, manifest: DataFrame, lookup: DataFrame, lake: str, quarantine: str
) -> DataFrame:
    """Publish clean lines to the lake and write bad lines, with reasons, to a quarantine table.

    A line is bad when any field's text fails its type. Lines are counted while both
    tables are written; the job fails unless clean plus quarantined lines equal all lines.
    Returns the quarantine table read back.
    """
    clean, bad = split_clean_and_bad(raw_lines)
    batches = bounded_broadcast(manifest.select(F.col("file_id").alias("_fid"), "batch_id"))
    clean_seen, bad_seen = Observation("clean_lines"), Observation("bad_lines")
    clean = clean.observe(clean_seen, F.count(F.lit(1)).alias("n"))
    tagged = clean.join(batches, clean["file_id"] == batches["_fid"], "left")
    tagged = tagged.where(require_listed(F.col("file_id"), F.col("_fid"))).drop("_fid")
    wanted = [r.batch_id for r in manifest.select("batch_id").distinct().collect()]
    L.publish_batches(enrich(type_loan_lines(tagged), lookup, keep=["batch_id"]), lake, wanted)
    bad.observe(bad_seen, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(quarantine)
    total = raw_lines.count()
    if clean_seen.get["n"] + bad_seen.get["n"] != total:
        raise RuntimeError(
            f"line accounting failed: {clean_seen.get['n']} clean + {bad_seen.get['n']} bad != {total} read"
        )
    return raw_lines.sparkSession.read.parquet(quarantine)


def bad_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine load of every delivered line into a fresh lake; returns the quarantined lines."""
    root = fresh_dir(spark, "quarantine-load")
    return quarantine_load(
        loan_lines(spark, tables_dir),
        loan_manifest(spark, tables_dir),
        typed_lookup(spark, tables_dir),
        f"{root}/lake",
        f"{root}/quarantine",
    )
