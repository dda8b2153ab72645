"""Typed scans of delivered CSV files and of the industry lookup CSV.

Fields bind by position to the fixed schema; header names are skipped, not checked (see
`loanlake.operators.quality.header_schema_check` for that). Files are first scanned with
every field as text, then typed by `loanlake.functions.typing`, so a bad field becomes
NULL while its row survives, short lines are padded with NULLs and long lines cut.

Quoted fields may hold commas, doubled quotes and line breaks, so files are read with
`multiLine`; each file is then parsed by one task, which is how a delivered file arrives.
`dealt_lines` lets several tasks share what follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.typing import apply_types
from loanlake.operators.enrich import bounded_broadcast
from loanlake.schemas import LOAN_FIELDS, LOOKUP_FIELDS, text_struct_of

# Reader options for the delivered files: RFC 4180 quoting, text kept exactly as written.
CSV_READ_OPTIONS: dict[str, str] = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

# Writer options that a reader with CSV_READ_OPTIONS reads back unchanged.
CSV_WRITE_OPTIONS: dict[str, str] = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

# Tasks that share the lines of one file. More would leave more small files in the lake.
TASKS_PER_FILE = 4

# Into more partitions than this, Spark sorts a file's lines in memory before it sends them.
MOST_PARTITIONS = 200


def scan_text(
    spark: SparkSession,
    paths: str | Iterable[str],
    fields: list[tuple[str, T.DataType]],
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Fields as text, bound by position, plus `_file_name` (the file's base name)."""
    opts = {**CSV_READ_OPTIONS, **(options or {})}
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.schema(text_struct_of(fields)).options(**opts).csv(paths)
    return df.withColumn("_file_name", file_base_name())


def read_loan_csv(
    spark: SparkSession, paths: str | Iterable[str], fields=LOAN_FIELDS, options: dict[str, str] | None = None
) -> DataFrame:
    """Typed loan lines of the given files (53 columns plus `_file_name`)."""
    return apply_types(scan_text(spark, paths, fields, options), fields)


def read_lookup_csv(spark: SparkSession, path: str, options: dict[str, str] | None = None) -> DataFrame:
    """Typed industry lookup: NAICS_code DOUBLE, NAICS_Title STRING; nothing deduplicated."""
    return apply_types(scan_text(spark, path, LOOKUP_FIELDS, options), LOOKUP_FIELDS).drop("_file_name")


def file_base_name() -> Column:
    """Base name of the file a row was scanned from, as the file system shows it.

    Spark gives the name escaped as in a URI, so a blank or a percent sign would never match
    the manifest. A plus sign stands for itself there.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def dealt_lines(lines: DataFrame, files: int) -> DataFrame:
    """Lines tagged with file_id, up to `files` files, so that several tasks share each file's typing, joins and write.

    There are twice as many partitions as shares where possible, as shares that meet in one take longer.
    """
    share = F.pmod(F.hash("LoanNumber", "BorrowerName", "CurrentApprovalAmount"), F.lit(TASKS_PER_FILE))
    return lines.repartition(min(2 * files * TASKS_PER_FILE, MOST_PARTITIONS), "file_id", share)


def require_listed(file: Column, found: Column) -> Column:
    """A filter that keeps rows whose file the manifest lists and fails on any other."""
    message = F.concat(F.lit("no manifest row for file "), file.cast("string"))
    return F.when(found.isNotNull(), True).otherwise(F.raise_error(message).cast("boolean"))


def manifest_paths(manifest: DataFrame, landing_root: str) -> list[str]:
    """Full paths of the manifest's files under the landing root.

    Base names must be unique, because scanned rows are matched to the manifest by them.
    The manifest holds one row per file, so listing it is metadata, not data.
    """
    names = [r.file_name for r in manifest.select("file_name").distinct().collect()]
    bases = [n.rsplit("/", 1)[-1] for n in names]
    if len(set(bases)) != len(bases):
        raise ValueError("manifest file names must have distinct base names")
    root = landing_root.rstrip("/")
    return [literal_path(f"{root}/{n}") for n in sorted(names)]


def literal_path(path: str) -> str:
    """The path as a pattern that only it matches, since Spark's readers take paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def attach_manifest(lines: DataFrame, manifest: DataFrame, columns: Iterable[str] = ("file_id", "batch_id")) -> DataFrame:
    """Tag scanned lines with their file's manifest columns, matched by file base name.

    A file that the manifest doesn't list fails the job, so none is lost unseen.
    """
    files = manifest.select(
        F.element_at(F.split(F.col("file_name"), "/"), -1).alias("_base"), *columns
    )
    side = bounded_broadcast(files)
    tagged = lines.join(side, lines["_file_name"] == side["_base"], "left")
    return tagged.where(require_listed(F.col("_file_name"), F.col("_base"))).drop("_base", "_file_name")
