"""Catalog tables over the lake: an external table and a clustered managed copy.

The external table is unmanaged: it points at the lake, takes its schema from the Parquet
files and copies nothing; dropping it leaves the files. Its partitions (one per batch)
are registered with `recoverPartitions`, which must run again after every publish.

The clustered copy is a managed table whose files are range-partitioned and sorted by
(NAICS_Title, LoanNumber): within a file rows are in that order and the title ranges of
different files overlap at most at their ends, so a large title can span several files.
Beside it a small file index records each file's smallest and largest title, so a read of
chosen titles opens only the files whose range can hold them; inside those files Parquet
row-group statistics skip further.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.lake import DATA_FILE_PATTERN, data_files, read_lake, replace_batches
from loanlake.session import shared_root
from loanlake.sources.csv import literal_path

# Size of a file of the clustered copy, and the fewest range partitions it gets: with one file
# no read could skip anything.
BYTES_PER_FILE = 512 * 1024**2
MIN_FILES = 16


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_external_table(spark: SparkSession, namespace: str, table: str, lake: str) -> str:
    """Create the namespace if needed and an unmanaged table over the lake; refresh partitions.

    Schema and partitioning (batch_id) are inferred from the lake's folders and files, so
    the lake must hold at least one batch. Registering twice is harmless, and a name that
    stood for another lake is pointed at this one. Returns the qualified table name.
    """
    qualified = f"{namespace}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(namespace)}")
    if spark.catalog.tableExists(qualified):
        if table_location(spark, qualified) != _plain_path(lake):
            if table_details(spark, qualified)["Type"] != "EXTERNAL":
                raise ValueError(f"{qualified} is a managed table and can't be pointed at {lake}")
            spark.sql(f"DROP TABLE {quoted(qualified)}")  # the files of an external table stay
    location = lake.replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_lake(spark, lake).schema)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(qualified)} ({columns}) USING parquet "
        f"OPTIONS (pathGlobFilter '{DATA_FILE_PATTERN}') PARTITIONED BY (batch_id) LOCATION '{location}'"
    )
    refresh_partitions(spark, qualified)
    return qualified


def table_details(spark: SparkSession, qualified: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(qualified)}").collect()}


def table_location(spark: SparkSession, qualified: str) -> str:
    return _plain_path(table_details(spark, qualified)["Location"])


def _plain_path(location: str) -> str:
    """A location without the forms in which local paths differ."""
    return re.sub("^file:/+", "/", location).rstrip("/")


def refresh_partitions(spark: SparkSession, qualified: str) -> None:
    """Make batches published since registration visible through the table."""
    spark.catalog.recoverPartitions(qualified)
    spark.catalog.refreshTable(qualified)


def index_name(target: str) -> str:
    return f"{target}__file_ranges"


def state_name(target: str) -> str:
    return f"{target}__batches"


def stored_bytes(table: DataFrame) -> int:
    """Total size of the files that hold the table's rows."""
    files = table.select("_metadata.file_path", "_metadata.file_size").distinct()
    return files.agg(F.sum("file_size")).first()[0] or 0


def arranged(rows: DataFrame, files: int, keys: Iterable[str]) -> DataFrame:
    """The rows in `files` range partitions by the keys, sorted within each; NULLs come first."""
    order = [F.col(k).asc_nulls_first() for k in keys]
    return rows.repartitionByRange(files, *order).sortWithinPartitions(*order)


def title_ranges(rows: DataFrame, title: str) -> DataFrame:
    """Per data file the smallest and largest title."""
    return (
        rows.select(F.col("_metadata.file_path").alias("file_path"), F.col(title).alias("t"))
        .groupBy("file_path")
        .agg(
            F.min("t").alias("min_title"),
            F.max("t").alias("max_title"),
            F.max(F.col("t").isNull().cast("int")).alias("has_null"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def build_clustered_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    files: int | None = None,
    keys: tuple[str, str] = ("NAICS_Title", "LoanNumber"),
    bytes_per_file: int = BYTES_PER_FILE,
    by_batch: bool = False,
) -> str:
    """Build or replace the managed clustered copy of `source_table` and its file index.

    `files` sets how many range partitions (and so files) the copy gets; by default one
    per `bytes_per_file` of the source's files and at least `MIN_FILES`, so file size stays
    the same as the lake grows. The copy is a full rebuild: batches added to the source later
    appear only after the next build, or after `refresh_clustered_table` if the copy was built
    `by_batch`. Then each batch has files of its own, arranged by title, and a read of one title
    opens about one file per batch.
    """
    if target_table == source_table:
        raise ValueError("the clustered copy cannot replace its own source")
    rows = spark.table(source_table)
    n = files or max(MIN_FILES, -(-stored_bytes(rows) // bytes_per_file))
    held = batch_states(rows)
    clustered = arranged(rows, n, ["batch_id", *keys] if by_batch else keys).write.mode("overwrite")
    (clustered.partitionBy("batch_id") if by_batch else clustered).saveAsTable(target_table)
    spark.catalog.refreshTable(target_table)
    title_ranges(spark.table(target_table), keys[0]).write.mode("overwrite").saveAsTable(index_name(target_table))
    if by_batch:
        save_states(spark, target_table, held)
    return target_table


def batch_states(source: DataFrame) -> dict[int, str]:
    """A digest of each batch's data files, which changes whenever the batch is written."""
    files = data_files(source)
    return {b: hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest() for b, paths in files.items()}


def save_states(spark: SparkSession, target_table: str, states: dict[int, str]) -> None:
    rows = spark.createDataFrame(list(states.items()), "batch_id int, files string")
    rows.coalesce(1).write.mode("overwrite").saveAsTable(state_name(target_table))


def refresh_clustered_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    keys: tuple[str, str] = ("NAICS_Title", "LoanNumber"),
    bytes_per_file: int = BYTES_PER_FILE,
) -> list[int]:
    """Bring a copy that was built `by_batch` up to date; returns the batches that were written.

    Only batches whose data files changed since the last build or refresh are read, and only
    their folders of the copy are replaced. Batches that left the source or were emptied lose
    their rows. A refresh that was stopped can be repeated.
    """
    refresh_partitions(spark, source_table)
    rows = spark.table(source_table)
    before = {r.batch_id: r.files for r in spark.table(state_name(target_table)).collect()}  # a row per batch
    now = batch_states(rows)
    changed = sorted(b for b in before.keys() | now.keys() if before.get(b) != now.get(b))
    if not changed:
        return []
    fresh = rows.where(F.col("batch_id").isin(changed))
    n = max(MIN_FILES, -(-stored_bytes(fresh) // bytes_per_file))
    replace_batches(arranged(fresh, n, ["batch_id", *keys]), table_location(spark, target_table), changed)
    refresh_partitions(spark, target_table)

    copy = spark.table(target_table)
    batch = F.regexp_extract("file_path", "/batch_id=([0-9]+)/", 1).try_cast("int")
    shared_root(spark)  # names the checkpoint folder where the session has none
    old = spark.table(index_name(target_table)).where(~batch.isin(changed)).checkpoint()
    new = title_ranges(copy.where(F.col("batch_id").isin(changed)), keys[0])
    old.unionByName(new).write.mode("overwrite").saveAsTable(index_name(target_table))
    save_states(spark, target_table, now)
    return changed


def candidate_files(spark: SparkSession, clustered_table: str, titles: Iterable[str]) -> list[str]:
    """Files of the clustered copy whose title range can hold one of the titles.

    Files that the index doesn't list, as after a build that was stopped before its index was
    written, count as candidates. The index has one row per file, so the list is metadata.
    """
    titles = [t for t in titles if t is not None]
    if not titles:
        return []
    hit = F.lit(False)
    for t in titles:
        hit |= (F.col("min_title") <= F.lit(t)) & (F.col("max_title") >= F.lit(t))
    ruled_out = spark.table(index_name(clustered_table)).where(~F.coalesce(hit, F.lit(False))).select("file_path")
    files = {_plain_path(unquote(path)) for path in spark.table(clustered_table).inputFiles()}
    return sorted(files - {_plain_path(unquote(r.file_path)) for r in ruled_out.collect()})


def read_industries(spark: SparkSession, clustered_table: str, titles: Iterable[str]) -> DataFrame:
    """Rows of the clustered copy whose title is one of `titles`, opening only candidate files."""
    titles = [t for t in titles if t is not None]
    table = spark.table(clustered_table)
    files = candidate_files(spark, clustered_table, titles)
    if not files:
        return table.where(F.lit(False))
    reader = spark.read.schema(table.schema).option("basePath", table_location(spark, clustered_table))
    scanned = reader.parquet(*map(literal_path, files))
    return scanned.where(F.col("NAICS_Title").isin(titles)).select(*table.columns)
