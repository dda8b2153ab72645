"""An industry breakdown maintained by adding newly loaded files instead of recomputing.

State lives in one folder: `contributions/` holds each counted file's per-title measures
(one partition per file; its presence records the file as counted) and `breakdown/` the
maintained table, one version folder per call (`v=<time>-<id>`), so a table handed out
earlier is never overwritten under its reader. Adding a file writes only its own
partition, so adding it again, or retrying after a failure, changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.text import money_parts, parts_total
from loanlake.operators.enrich import bounded_broadcast
from loanlake.plans.reports import enriched_rows
from loanlake.session import fresh_dir, shared_root
from loanlake.sources.raw import loan_manifest


def uncounted_files(spark: SparkSession, state_dir: str, files: DataFrame) -> DataFrame:
    """The file ids among `files` that the state does not hold yet."""
    ids = files.select(F.col("file_id").cast("bigint").alias("file_id")).distinct()
    try:
        counted = spark.read.parquet(f"{state_dir}/contributions").select("file_id").distinct()
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return ids
    return ids.join(counted, "file_id", "left_anti")


def add_files(spark: SparkSession, state_dir: str, enriched: DataFrame, files: DataFrame) -> DataFrame:
    """Count the given files (skipping counted ones) and return the maintained breakdown.

    `files` has a file_id column, and so have the enriched rows; only the new files' rows are
    counted.
    """
    shared_root(spark)  # names the checkpoint folder where the session has none
    new = uncounted_files(spark, state_dir, files).checkpoint()
    if not new.isEmpty():
        contributions = (
            enriched.join(bounded_broadcast(new), "file_id", "left_semi")
            .groupBy("file_id", "NAICS_Title")
            .agg(
                F.count(F.lit(1)).alias("loan_count"),
                *money_parts(F.col("CurrentApprovalAmount"), "approved"),
                *money_parts(F.col("ForgivenessAmount"), "forgiven"),
                F.sum(F.col("JobsReported").cast("bigint")).alias("jobs_total"),
            )
        )
        contributions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(
            f"{state_dir}/contributions"
        )
    table = (
        spark.read.parquet(f"{state_dir}/contributions")
        .groupBy("NAICS_Title")
        .agg(
            F.sum("loan_count").cast("bigint").alias("loan_count"),
            parts_total(F.sum("approved_cents"), F.sum("approved_rest")).alias("approved_total"),
            parts_total(F.sum("forgiven_cents"), F.sum("forgiven_rest")).alias("forgiven_total"),
            F.sum("jobs_total").cast("bigint").alias("jobs_total"),
        )
    )
    version = f"{state_dir}/breakdown/v={int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    table.write.mode("overwrite").parquet(version)
    return spark.read.parquet(version)


def industry_breakdown_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Originals first, then every file (originals skipped as already counted)."""
    state = fresh_dir(spark, "breakdown-state")
    files = loan_manifest(spark, tables_dir)
    enriched = enriched_rows(spark, tables_dir)
    add_files(spark, state, enriched, files.where(F.col("kind") == "original"))
    return add_files(spark, state, enriched, files)
