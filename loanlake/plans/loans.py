"""Loan-level jobs over the raw loan tables: state across deliveries, borrowers, quantiles.

Each job takes a session and the folder holding the raw tables and returns a lazy
DataFrame. Jobs that keep a table between runs (the current-state table) write it under
the session's shared checkpoint folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import borrowers as B
from loanlake.operators import history as H
from loanlake.operators import quantiles as Qn
from loanlake.operators.enrich import bounded_broadcast
from loanlake.plans.reports import enriched_rows
from loanlake.session import fresh_dir
from loanlake.sources.raw import loan_lines, loan_manifest, typed_loan_lines, typed_lookup


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-state rows of every loan from all delivered files (not persisted)."""
    return H.current_state_rows(loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir), typed_lookup(spark, tables_dir))


def upsert_files(
    spark: SparkSession,
    state_path: str | None,
    raw_lines: DataFrame,
    manifest: DataFrame,
    lookup: DataFrame,
    files: DataFrame,
    output_path: str,
) -> str:
    """Merge the given files (rows of the manifest) into the current-state table at `state_path` (None: empty).

    The merged table is written to `output_path`, a new version, because a table cannot be
    overwritten while it is being read; the previous version stays readable.
    """
    chosen = raw_lines.join(bounded_broadcast(files.select("file_id")), "file_id", "left_semi")
    fresh = H.current_state_rows(chosen, manifest, lookup)
    state = spark.read.parquet(state_path) if state_path else None
    lines = state.count() + chosen.count() if state else None
    H.merge_current_state(state, fresh, lines).write.mode("overwrite").parquet(output_path)
    return output_path


def loan_current_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current-state table delivery by delivery and read the last version back.

    Files are merged in release order in two upserts, parted at the median release time.
    Merging a file again would change nothing.
    """
    raw, manifest, lookup = loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir), typed_lookup(spark, tables_dir)
    middle = manifest.select(F.percentile_approx("released_at", 0.5)).scalar()
    earlier = F.coalesce(F.col("released_at") <= middle, F.lit(False))
    root = fresh_dir(spark, "current-state")
    first = upsert_files(spark, None, raw, manifest, lookup, manifest.where(earlier), f"{root}/v=0")
    return spark.read.parquet(
        upsert_files(spark, first, raw, manifest, lookup, manifest.where(~earlier), f"{root}/v=1")
    )


def loan_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.loan_status_history(loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir))


def correction_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.correction_diff(loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir))


def approval_amount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.approval_amount_changes(current_state(spark, tables_dir))


def repeat_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.repeat_borrowers(typed_loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir))


def second_draw_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.second_draw_gap(loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir))


def business_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of the funded businesses over the current state of each loan; a NULL title never hides another."""
    titled = typed_lookup(spark, tables_dir).where("NAICS_Title is not null")
    return B.business_locations(
        H.current_state_rows(loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir), titled)
    )


def approx_distinct_borrowers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.approx_distinct_borrowers_by_state(typed_loan_lines(spark, tables_dir))


def borrower_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.borrower_entities(typed_loan_lines(spark, tables_dir))


def borrower_name_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.near_duplicate_names(typed_loan_lines(spark, tables_dir))


def median_loan_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qn.median_loan_by_industry(enriched_rows(spark, tables_dir))


def cost_per_job_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qn.cost_per_job_outliers(enriched_rows(spark, tables_dir))


def approx_amount_quantiles_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qn.approx_amount_quantiles(enriched_rows(spark, tables_dir))


def correction_impact_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.correction_impact_by_industry(
        loan_lines(spark, tables_dir), loan_manifest(spark, tables_dir), typed_lookup(spark, tables_dir)
    )


def forgiveness_lag_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Qn.forgiveness_lag_by_state(enriched_rows(spark, tables_dir))
