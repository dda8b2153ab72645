"""Run one job from the command line.

Reports and checks read a folder of raw tables and write their result as Parquet:

    python -m loanlake <job> <tables_dir> <output_dir>
    spark-submit --py-files loanlake.zip loanlake/__main__.py <job> <tables_dir> <output_dir>

`<tables_dir>` holds `loan_records`, `loan_files` and `naics_titles` as Parquet. The output
folder must not exist yet.

Loading jobs fill a lake from delivered CSV files. `<manifest>` is the `loan_files` table as
Parquet, and its file names are relative to `<landing_root>`:

    python -m loanlake backfill <landing_root> <manifest> <lookup_csv> <lake> [<batch> ...]
    python -m loanlake scheduled_load <landing_root> <manifest> <lookup_csv> <lake> <batch> <database> <table>
    python -m loanlake stream_ingest <landing_dir> <manifest> <lookup_csv> <lake> <checkpoint>
    python -m loanlake clustered_build <lake> <database> <table> <clustered_table>
    python -m loanlake clustered_refresh <lake> <database> <table> <clustered_table>
    python -m loanlake header_repair <landing_root> <manifest> <lookup_csv> <lake>
    python -m loanlake roll_back <lake> <batch>

A job whose arguments can't be used, such as an unlisted batch, changes nothing and ends with status 1.
`clustered_refresh` writes only what changed since `clustered_build`.

The session comes from the environment (spark-submit settings, or a local session when run
directly). Tables outlast the run only with a persistent catalog. `python -m loanlake --list`
prints the job names.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from loanlake.operators import catalog
from loanlake.operators import lake as lakes
from loanlake.plans import incremental, ingest, lines, loans, models, quality, reports
from loanlake.streaming import files as streams

JOBS = {
    **{name: getattr(reports, name) for name in (
        "industry_breakdown", "category_overview", "zip_summary", "lender_league_table", "lender_state_share",
        "state_top_industries", "zip_top_industry", "proceeds_use_breakdown", "forgiveness_by_industry",
        "loan_size_bands", "weekly_approvals", "cumulative_approvals_by_state", "demographic_breakdown",
        "franchise_summary", "county_summary", "district_summary", "lender_transfers", "jobs_cost_by_industry",
        "monthly_state_pivot", "lender_concentration", "lender_volume_by_month",
    )},
    **{name: getattr(lines, name) for name in (
        "parse_dates", "zip_normalize", "industry_sector_rollup", "loan_field_validation", "header_schema_check",
        "lookup_key_audit", "unmatched_industry_codes", "delivery_profile", "duplicate_loan_lines", "industry_title_search",
    )},
    "drop_columns": lines.drop_unkept_columns,
    "lookup_left_join": lines.lookup_join,
    **{name: getattr(loans, name) for name in (
        "loan_current_state_merge", "loan_status_history", "correction_diff", "approval_amount_changes",
        "repeat_borrowers", "second_draw_gap", "business_locations", "approx_distinct_borrowers_by_state", "borrower_entity_resolution",
        "borrower_name_near_duplicates", "median_loan_by_industry", "cost_per_job_outliers",
        "approx_amount_quantiles_by_industry", "correction_impact_by_industry", "forgiveness_lag_by_state",
    )},
    "bad_line_quarantine": quality.bad_line_quarantine,
    "industry_breakdown_incremental": incremental.industry_breakdown_incremental,
    "forgiveness_prediction": models.forgiveness_prediction,
    "industry_code_imputation": models.industry_code_imputation,
}


def backfill(spark: SparkSession, landing_root: str, manifest: str, lookup: str, lake: str, *batches: str) -> None:
    chosen = [int(b) for b in batches] or None
    ingest.backfill(spark, landing_root, spark.read.parquet(manifest), lookup, lake, chosen)


def scheduled_load(
    spark: SparkSession, landing_root: str, manifest: str, lookup: str, lake: str, batch: str, database: str, table: str
) -> None:
    files = spark.read.parquet(manifest)
    ingest.scheduled_batch_load(spark, landing_root, files, lookup, lake, int(batch), database, table)


def stream_ingest(
    spark: SparkSession, landing_dir: str, manifest: str, lookup: str, lake: str, checkpoint: str
) -> None:
    """Load what has landed since the last run, then stop."""
    files = spark.read.parquet(manifest)
    streams.ingest_to_lake(spark, landing_dir, files, lookup, lake, checkpoint).awaitTermination()


def clustered_build(spark: SparkSession, lake: str, database: str, table: str, clustered_table: str) -> None:
    source = catalog.register_external_table(spark, database, table, lake)
    catalog.build_clustered_table(spark, source, f"{database}.{clustered_table}", by_batch=True)


def clustered_refresh(spark: SparkSession, lake: str, database: str, table: str, clustered_table: str) -> None:
    source = catalog.register_external_table(spark, database, table, lake)
    catalog.refresh_clustered_table(spark, source, f"{database}.{clustered_table}")


def header_repair(spark: SparkSession, landing_root: str, manifest: str, lookup: str, lake: str) -> None:
    batches, unknown = ingest.repair_header_order(spark, landing_root, spark.read.parquet(manifest), lookup, lake)
    print(f"batches published again: {batches}; files with other names in their header: {unknown}")


def roll_back(spark: SparkSession, lake: str, batch: str) -> None:
    lakes.roll_back(spark, lake, int(batch))


LOADING_JOBS = {
    "backfill": backfill,
    "scheduled_load": scheduled_load,
    "stream_ingest": stream_ingest,
    "clustered_build": clustered_build,
    "clustered_refresh": clustered_refresh,
    "header_repair": header_repair,
    "roll_back": roll_back,
}


def takes(job, arguments: list[str]) -> bool:
    """Whether the loading job can be called with these arguments after the session."""
    try:
        inspect.signature(job).bind(None, *arguments)
    except TypeError:
        return False
    return True


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(sorted([*JOBS, *LOADING_JOBS])))
        return 0
    if argv and argv[0] in LOADING_JOBS and takes(LOADING_JOBS[argv[0]], argv[1:]):
        spark = SparkSession.builder.appName(f"loanlake-{argv[0]}").getOrCreate()
        try:
            LOADING_JOBS[argv[0]](spark, *argv[1:])
        except ValueError as e:  # such as a batch that the manifest doesn't list; nothing was written
            print(f"{argv[0]}: {e}", file=sys.stderr)
            return 1
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    job, tables_dir, output_dir = argv
    spark = SparkSession.builder.appName(f"loanlake-{job}").getOrCreate()
    JOBS[job](spark, tables_dir).write.mode("errorifexists").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
