"""Row accounting of a load: delivered lines against the rows the lake holds per batch and per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.typing import double_value
from loanlake.operators.enrich import bounded_broadcast


def expected_rows(raw_lines: DataFrame, typed_lookup: DataFrame) -> DataFrame:
    """(file_id, rows): per line the number of rows it gives once enriched, as often as the lookup lists its code."""
    code_rows = bounded_broadcast(
        typed_lookup.where(F.col("NAICS_code").isNotNull()).groupBy("NAICS_code").agg(F.count(F.lit(1)).alias("_matches"))
    )
    lines = raw_lines.select("file_id", double_value(F.col("NAICSCode")).alias("_code"))
    joined = lines.join(code_rows, F.col("_code") == code_rows["NAICS_code"], "left")
    return joined.select("file_id", F.coalesce("_matches", F.lit(1)).alias("rows"))


def file_load_ledger(manifest: DataFrame, raw_lines: DataFrame, typed_lookup: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per file that is listed or was delivered: its lines, the rows they should give and those in the lake.

    `loaded` counts the lake's rows per file (`loanlake.operators.lake.rows_per_file`). state is
    'unlisted' for a file without a manifest row, 'empty' for one without lines, and else 'loaded'
    or 'mismatch'.
    """
    delivered = expected_rows(raw_lines, typed_lookup).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("rows").alias("expected_rows")
    )
    files = manifest.select("file_id", "batch_id", "file_name", F.lit(True).alias("listed"))
    held = loaded.groupBy("file_id").agg(F.sum("rows").alias("loaded_rows"))
    state = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(F.col("lines") == 0, "empty")
        .when(F.col("loaded_rows") == F.col("expected_rows"), "loaded")
        .otherwise("mismatch")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "expected_rows", "loaded_rows")]
    both = files.join(delivered, "file_id", "full").join(held, "file_id", "left")
    return both.select("file_id", F.col("batch_id").cast("int").alias("batch_id"), "file_name", "listed", *counts).select(
        "file_id", "batch_id", "file_name", "lines", "expected_rows", "loaded_rows", state.alias("state")
    )


def batch_row_reconciliation(manifest: DataFrame, raw_lines: DataFrame, typed_lookup: DataFrame, lake: DataFrame) -> DataFrame:
    """Per batch of the manifest: files, lines, expected enriched rows, lake rows, balanced.

    A line is expected to give as many rows as the lookup lists its typed code, at least
    one. Every count is an aggregation; the lookup's code counts and the manifest are
    broadcast after a size check.
    """
    files = manifest.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    file_batch = bounded_broadcast(manifest.select(F.col("file_id").alias("_fid"), F.col("batch_id").alias("_bid")))
    lines = expected_rows(raw_lines, typed_lookup)
    per_line = lines.join(file_batch, lines["file_id"] == file_batch["_fid"])
    delivered = per_line.groupBy(F.col("_bid").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("rows").cast("bigint").alias("expected_rows"),
    )
    held = lake.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lake_rows"))
    out = files.join(delivered, "batch_id", "left").join(held, "batch_id", "left")
    out = out.select(
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("files").cast("bigint").alias("files"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("expected_rows", F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
    )
    return out.withColumn("balanced", F.col("lake_rows") == F.col("expected_rows"))
