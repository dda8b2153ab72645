"""Batch loading of delivered CSV files into the lake and its catalog tables.

A manifest (one row per delivered file: file_id, batch_id, file_name, released_at, kind,
...) names the files; file names are relative to a landing root. Every job here reads the
CSV files with the fixed schema, attaches the industry title from the lookup CSV, cleans
the borrower postal code, drops the unkept columns and writes Parquet. All files of a run
are scanned in one job; only metadata (the manifest's file list and batch ids) is read on
the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.typing import apply_types
from loanlake.operators import catalog as C
from loanlake.operators import lake as L
from loanlake.operators.enrich import enrich
from loanlake.operators.quality import header_schema_check, reordered_headers
from loanlake.operators.reports import industry_breakdown
from loanlake.schemas import LOAN_COLUMNS, LOAN_FIELDS, LOAN_SCHEMA
from loanlake.sources.csv import attach_manifest, dealt_lines, manifest_paths, read_lookup_csv, scan_text

PROGRAM_BATCHES = range(0, 13)

# Typed lines tagged with their file: what `typed_files` returns, also when no file is listed.
TYPED_FILE_SCHEMA = T.StructType(
    LOAN_SCHEMA.fields + [T.StructField("file_id", T.LongType(), True), T.StructField("batch_id", T.IntegerType(), True)]
)


def typed_files(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    options: dict[str, str] | None = None,
    by_header: bool = False,
    share_files: bool = False,
) -> DataFrame:
    """Typed lines of the manifest's files, tagged with file_id and batch_id.

    Fields bind by position. With `by_header`, fields of files whose header has the expected names
    in another order go where the header says. With `share_files`, several tasks share each file if
    there are fewer files than cores, which would be idle otherwise.
    """
    paths = manifest_paths(manifest, landing_root)
    if not paths:
        return spark.createDataFrame([], TYPED_FILE_SCHEMA)
    lines = scan_text(spark, paths, LOAN_FIELDS, options)
    shared = share_files and len(paths) < spark.sparkContext.defaultParallelism
    if not by_header:
        tagged = attach_manifest(lines, manifest)
        return apply_types(dealt_lines(tagged, len(paths)) if shared else tagged, LOAN_FIELDS)
    files = manifest.join(reordered_headers(manifest), "file_id", "left")
    tagged = attach_manifest(lines, files, ["file_id", "batch_id", "field_at"])
    fields = F.array(*[F.col(c) for c in LOAN_COLUMNS])
    placed = [
        F.when(F.col("field_at").isNull(), F.col(c)).otherwise(F.get(fields, F.get("field_at", F.lit(i)) - 1)).alias(c)
        for i, c in enumerate(LOAN_COLUMNS)
    ]
    bound = tagged.select(*placed, "file_id", "batch_id")
    return apply_types(dealt_lines(bound, len(paths)) if shared else bound, LOAN_FIELDS)


def enriched_files(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    options: dict[str, str] | None = None,
    by_header: bool = False,
    share_files: bool = False,
) -> DataFrame:
    """Enriched rows (46 columns) of the manifest's files, plus file_id and batch_id."""
    lookup = read_lookup_csv(spark, lookup_path)
    typed = typed_files(spark, landing_root, manifest, options, by_header, share_files)
    return enrich(typed, lookup, keep=["file_id", "batch_id"])


def known_batches(manifest: DataFrame) -> set[int]:
    return {int(r.batch_id) for r in manifest.select("batch_id").distinct().collect()}


def check_batches(manifest: DataFrame, batch_ids: Iterable[int]) -> list[int]:
    """The requested batch ids, or an error naming those the manifest does not list."""
    wanted = sorted({int(b) for b in batch_ids})
    unknown = sorted(set(wanted) - known_batches(manifest))
    if unknown:
        raise ValueError(f"unknown batch ids: {unknown}")
    return wanted


def enrich_file(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    file_id: int,
    output_root: str,
) -> str:
    """Enrich one delivered file and write it to its own output folder, replacing earlier output.

    The folder is the file's base name without `.csv` under `output_root`; its path is
    returned.
    """
    one = manifest.where(F.col("file_id") == int(file_id))
    names = [r.file_name for r in one.select("file_name").collect()]
    if len(names) != 1:
        raise ValueError(f"file_id {file_id} is not listed exactly once in the manifest")
    base = names[0].rsplit("/", 1)[-1]
    out = f"{output_root.rstrip('/')}/{base[:-4] if base.lower().endswith('.csv') else base}"
    rows = enriched_files(spark, landing_root, one, lookup_path).drop("file_id", "batch_id")
    L.write_parquet_overwrite(rows, out)
    return out


def publish_batch_files(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    lake: str,
    batch_id: int,
    file_ids: Sequence[int] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish one batch from its files (default: all of the batch's files in the manifest).

    `options` are CSV reader options passed to the scan.
    """
    files = manifest.where(F.col("batch_id") == int(batch_id))
    if file_ids is not None:
        files = files.where(F.col("file_id").isin([int(f) for f in file_ids]))
    rows = enriched_files(spark, landing_root, files, lookup_path, options, share_files=True)
    L.publish_batch(rows, lake, batch_id)


def check_headers(files: DataFrame) -> None:
    """Fail when any listed file's header differs from the expected 53 names.

    Fields bind by position, so a file whose header swaps or renames columns would load
    values under the wrong names. The findings are one row per bad file.
    """
    bad = header_schema_check(files).collect()
    if bad:
        detail = ", ".join(f"file {r.file_id}: {r.problem} {list(r.mismatched)}" for r in bad)
        raise ValueError(f"header mismatch, nothing written: {detail}")


def backfill(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    lake: str,
    batch_ids: Iterable[int] | None = None,
    strict_headers: bool = False,
    options: dict[str, str] | None = None,
) -> list[int]:
    """Load the chosen batches (default: every batch of the manifest, 0 to 12 for the
    program) from all their files, in one job.

    Unknown batch ids fail before anything is written, and so do mismatched headers when
    `strict_headers` is set. Rerunning gives the same lake.
    """
    wanted = check_batches(manifest, known_batches(manifest) if batch_ids is None else batch_ids)
    files = manifest.where(F.col("batch_id").isin(wanted))
    if strict_headers:
        check_headers(files)
    L.publish_batches(enriched_files(spark, landing_root, files, lookup_path, options), lake, wanted)
    return wanted


def repair_header_order(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    lake: str,
    options: dict[str, str] | None = None,
) -> tuple[list[int], list[int]]:
    """Publish the batches again that hold a file whose header has the expected names in another order.

    In these files every field now goes to the column that the header names; all other files keep
    their binding by position. Returns the batches written, and the files whose headers have missing,
    unknown or repeated names, which nothing can bind by name.
    """
    moved = {r.file_id for r in reordered_headers(manifest).select("file_id").collect()}  # the manifest is metadata
    unexpected = header_schema_check(manifest).where("problem = 'names'").select("file_id").collect()
    unknown = sorted(r.file_id for r in unexpected if r.file_id not in moved)
    batches = sorted(known_batches(manifest.where(F.col("file_id").isin(moved)))) if moved else []
    files = manifest.where(F.col("batch_id").isin(batches))
    L.publish_batches(enriched_files(spark, landing_root, files, lookup_path, options, by_header=True), lake, batches)
    return batches, unknown


def scheduled_batch_load(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    lake: str,
    run_index: int,
    namespace: str,
    table: str,
) -> DataFrame:
    """One scheduled run: publish batch `run_index`, register or refresh the external table.

    The index must be 0 to 12 and listed in the manifest, else nothing is written. A retry
    replaces the batch again, so any number of retries leaves the lake of one clean run.
    Returns the batch's rows read through the external table.
    """
    if int(run_index) not in PROGRAM_BATCHES:
        raise ValueError(f"run index {run_index} is outside 0 to 12")
    check_batches(manifest, [run_index])
    publish_batch_files(spark, landing_root, manifest, lookup_path, lake, run_index)
    qualified = C.register_external_table(spark, namespace, table, lake)
    return spark.table(qualified).where(F.col("batch_id") == int(run_index))


def end_to_end_load(
    spark: SparkSession,
    landing_root: str,
    manifest: DataFrame,
    lookup_path: str,
    lake: str,
    namespace: str,
    table: str,
    clustered_table: str,
) -> DataFrame:
    """All files into the lake, the external table registered, the clustered copy rebuilt.

    Returns the industry breakdown computed over the clustered copy.
    """
    backfill(spark, landing_root, manifest, lookup_path, lake)
    qualified = C.register_external_table(spark, namespace, table, lake)
    target = f"{namespace}.{clustered_table}"
    C.build_clustered_table(spark, qualified, target)
    return industry_breakdown(spark.table(target))
