"""The Parquet lake: one folder per batch, `<lake>/batch_id=<n>/part-*.parquet`.

Publishing a batch replaces exactly that batch's folder and leaves the others alone. A
single batch is written straight to its own folder with an overwrite, which also empties
the batch when there are no rows (a dynamic partition overwrite would keep the old rows
in that case). Several batches are written in one job with a dynamic partition overwrite,
and requested batches that turn out empty are then emptied one by one. What a batch held
before is kept for a while (`loanlake.operators.versions`) and `roll_back` brings it back.

A stream adds to batches instead (`append_load`). Every stored row names the delivered file it
comes from. So the lake itself tells which files it holds and with how many rows, whichever job
loaded them, and a stream leaves out files that a published batch has already brought.

Readers select data files by name (`part*.parquet`), so commit markers, checksums and
stray files in the lake are never read as rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import versions as V
from loanlake.schemas import ENRICHED_COLUMNS
from loanlake.session import fresh_dir, writing_unsorted

DATA_FILE_PATTERN = "part*.parquet"
# The delivered file of each stored row. The lake's readers and tables don't show it.
SOURCE = "file_id"


def batch_path(lake: str, batch_id: int) -> str:
    return f"{lake.rstrip('/')}/batch_id={int(batch_id)}"


def write_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Write rows as Parquet, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def stored(enriched: DataFrame, *more: str) -> DataFrame:
    """Enriched rows as the lake stores them; rows that name no file get NULL as their source."""
    source = F.col(SOURCE) if SOURCE in enriched.columns else F.lit(None)
    return enriched.select(*ENRICHED_COLUMNS, source.cast("bigint").alias(SOURCE), *more)


def publish_batch(enriched: DataFrame, lake: str, batch_id: int, keep_days: int = V.KEEP_DAYS) -> None:
    """Replace one batch of the lake by the given enriched rows (possibly none).

    The replaced rows can be brought back for `keep_days`; 0 keeps none.
    """
    spark = enriched.sparkSession
    start_publish(spark, lake, [batch_id], keep_days)
    write_parquet_overwrite(stored(enriched), batch_path(lake, batch_id))
    if keep_days:
        V.note(spark, lake, "published", {int(batch_id): None})


def publish_batches(enriched: DataFrame, lake: str, batch_ids: Iterable[int], keep_days: int = V.KEEP_DAYS) -> None:
    """Replace the listed batches by the rows tagged with them, in one write job.

    `enriched` carries a batch_id column; rows of other batches are ignored. The replaced rows
    can be brought back for `keep_days`; 0 keeps none.
    """
    wanted = sorted({int(b) for b in batch_ids})
    if not wanted:
        return
    spark = enriched.sparkSession
    start_publish(spark, lake, wanted, keep_days)
    with writing_unsorted(spark):
        replace_batches(stored(enriched, "batch_id"), lake, wanted)
    if keep_days:
        V.note(spark, lake, "published", dict.fromkeys(wanted))


def replace_batches(rows: DataFrame, root: str, wanted: list[int]) -> None:
    """Replace the wanted batch folders under `root` by the rows tagged with them, in one write job.

    Rows per batch are counted while writing (an observation, not a second pass), so a wanted
    batch that received no rows is emptied afterwards.
    """
    rows = rows.where(F.col("batch_id").isin(wanted))
    seen = Observation("published_rows")
    counted = rows.observe(seen, *[F.count(F.when(F.col("batch_id") == b, 1)).alias(f"b{b}") for b in wanted])
    counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(root)
    written = seen.get
    empty = rows.sparkSession.createDataFrame([], rows.drop("batch_id").schema)
    for b in wanted:
        if not written.get(f"b{b}"):
            write_parquet_overwrite(empty, batch_path(root, b))


def start_publish(spark: SparkSession, lake: str, batch_ids: list[int], keep_days: int) -> None:
    """Keep what the batches hold, and drop kept versions whose time is over."""
    rows = stored_rows(spark, lake) if keep_days else None
    if rows is not None:
        log = V.steps(spark, lake)
        V.keep_replaced(rows, lake, sorted(set(data_files(rows)) & set(batch_ids)), log)
        V.remove_expired(spark, lake, log, keep_days)


def data_files(rows: DataFrame) -> dict[int, list[str]]:
    """The data files behind each batch. Every write gives its files new names, so equal names mean equal rows."""
    files: dict[int, list[str]] = {}
    for path in rows.inputFiles():
        if found := re.search("/batch_id=([0-9]+)/", path):
            files.setdefault(int(found[1]), []).append(path)
    return files


def roll_back(spark: SparkSession, lake: str, batch_id: int, keep_days: int = V.KEEP_DAYS) -> None:
    """Bring one batch back to the rows it held before its latest publish.

    Fails, with the lake unchanged, if no version was kept or its `keep_days` are over. Rolling
    back again goes one publish further back. Files that a stream added since the publish go
    with it; publish the batch from its files to have them back. A run that was stopped can be
    repeated.
    """
    kept = V.versions_of(V.steps(spark, lake).get(int(batch_id), []))
    if not kept or kept[-1].at < dt.datetime.now() - dt.timedelta(days=keep_days):
        raise ValueError(f"batch {batch_id} has no earlier version of the last {keep_days} days")
    version = kept[-1].version
    rows = stored_rows(spark, V.version_path(lake, version))
    if rows is None:  # the version holds no rows at all
        rows = spark.createDataFrame([], stored_rows(spark, lake).schema)
    write_parquet_overwrite(rows.where(F.col("batch_id") == int(batch_id)).drop("batch_id"), batch_path(lake, batch_id))
    V.note(spark, lake, "restored", {int(batch_id): version})


def append_load(enriched: DataFrame, lake: str, load: str, held: set[tuple[int, int]]) -> None:
    """Add one load's rows, tagged with batch_id, to their batches, but for the `held` (batch_id, file_id) pairs.

    `load` becomes part of the data files' names, by which `remove_load` finds them.
    """
    rows = stored(enriched, "batch_id")
    if held:
        known = F.broadcast(rows.sparkSession.createDataFrame(sorted(held), f"batch_id int, {SOURCE} bigint"))
        same = (rows["batch_id"] == known["batch_id"]) & (rows[SOURCE] == known[SOURCE])
        rows = rows.join(known, same, "left_anti")
    named = rows.write.mode("append").option("mapreduce.output.basename", f"part-{load}")
    with writing_unsorted(rows.sparkSession):
        named.partitionBy("batch_id").parquet(lake)


def held_files(spark: SparkSession, lake: str) -> set[tuple[int, int]]:
    """The (batch_id, file_id) pairs with rows in the lake: one for each delivered file, so this is metadata."""
    rows = stored_rows(spark, lake)
    if rows is None:
        return set()
    return {tuple(r) for r in rows.where(F.col(SOURCE).isNotNull()).select("batch_id", SOURCE).distinct().collect()}


def remove_load(spark: SparkSession, lake: str, load: str) -> None:
    """Write the batches that hold rows of the load again without those rows."""
    rows = stored_rows(spark, lake)
    if rows is None:
        return
    of_load = F.col("_metadata.file_name").startswith(f"part-{load}-")
    touched = [r.batch_id for r in rows.where(of_load).select("batch_id").distinct().collect()]
    if touched:
        kept = fresh_dir(spark, "kept-rows")  # a batch can't be replaced while it is being read
        rows.where(F.col("batch_id").isin(touched) & ~of_load).write.parquet(kept)
        replace_batches(spark.read.parquet(kept), lake, touched)


def stored_rows(spark: SparkSession, lake: str, pattern: str = DATA_FILE_PATTERN) -> DataFrame | None:
    """The lake's rows with their source file; None while it holds no data files."""
    try:
        rows = _scan(spark, lake, pattern)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows if SOURCE in rows.columns else rows.withColumn(SOURCE, F.lit(None).cast("bigint"))


def _scan(spark: SparkSession, lake: str, pattern: str) -> DataFrame:
    return spark.read.option("pathGlobFilter", pattern).option("basePath", lake).parquet(lake)


def read_lake(spark: SparkSession, lake: str, pattern: str = DATA_FILE_PATTERN) -> DataFrame:
    """Every data file of the lake across batch folders, batch_id from the folder name."""
    return _scan(spark, lake, pattern).drop(SOURCE)


def rows_per_file(spark: SparkSession, lake: str) -> DataFrame:
    """(batch_id, file_id, rows): what the lake holds of each delivered file."""
    rows = stored_rows(spark, lake)
    if rows is None:
        return spark.createDataFrame([], f"batch_id int, {SOURCE} bigint, rows bigint")
    return rows.groupBy("batch_id", SOURCE).agg(F.count(F.lit(1)).alias("rows"))


def read_numbered_folders(spark: SparkSession, root: str, pattern: str = DATA_FILE_PATTERN) -> DataFrame:
    """Data files in plain numbered batch folders (`<root>/<n>/part*.parquet`).

    Folder names without `batch_id=` carry no partition column, so files are listed
    recursively and batch_id is taken from each file's parent folder name.
    """
    rows = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).parquet(root)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]+)/[^/]+$", 1)
    return rows.withColumn("batch_id", F.when(folder != "", folder.cast("int")))


def union_batches(*batches: DataFrame) -> DataFrame:
    """All batches as one table, duplicates kept (UNION ALL by column name)."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
