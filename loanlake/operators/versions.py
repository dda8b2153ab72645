"""Earlier versions of lake batches, so that a bad load can be undone.

Publishing a batch replaces its rows. Before that they are copied to `<lake>/_replaced`, a folder
that no reader of the lake opens, as its name starts with an underscore. A log beside it notes every
step: `kept` once the copy is complete, `published` once the new rows are in place, `restored` when a
version went back into the lake, `removed` when its time was over.

A publish that was cut off leaves `kept` as the batch's last step. Its retry doesn't copy the half
written batch over the version it had.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import writing_unsorted

KEEP_DAYS = 30
LOG_SCHEMA = "batch_id int, version string, step string, at timestamp"


def _log_path(lake: str) -> str:
    return f"{lake.rstrip('/')}/_versions"


def version_path(lake: str, version: str) -> str:
    return f"{lake.rstrip('/')}/_replaced/version={version}"


def note(spark: SparkSession, lake: str, step: str, versions: dict[int, str | None]) -> None:
    """Add a step to the log for each batch, with its version."""
    if versions:
        now = dt.datetime.now(dt.UTC)
        rows = [(b, v, step, now) for b, v in versions.items()]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(lake))


def steps(spark: SparkSession, lake: str) -> dict[int, list]:
    """Each batch's steps in order of time. A publish adds two small rows, so this is metadata."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(_log_path(lake)).orderBy("at").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return {}
        raise
    found: dict[int, list] = {}
    for r in rows:
        found.setdefault(r.batch_id, []).append(r)
    return found


def versions_of(log: list) -> list:
    """The `kept` steps whose version is still there, the newest last."""
    gone = {r.version for r in log if r.step in ("restored", "removed")}
    return [r for r in log if r.step == "kept" and r.version not in gone]


def keep_replaced(rows: DataFrame, lake: str, batch_ids: Iterable[int], log: dict[int, list]) -> None:
    """Copy what the listed batches hold before they are replaced, all in one job. rows: the lake with batch_id."""
    whole = [b for b in batch_ids if not log.get(b) or log[b][-1].step != "kept"]
    if whole:
        version = uuid.uuid4().hex
        with writing_unsorted(rows.sparkSession):
            rows.where(F.col("batch_id").isin(whole)).write.partitionBy("batch_id").parquet(version_path(lake, version))
        note(rows.sparkSession, lake, "kept", dict.fromkeys(whole, version))


def remove_expired(spark: SparkSession, lake: str, log: dict[int, list], keep_days: int = KEEP_DAYS) -> None:
    """Replace the rows of versions that are older than `keep_days` by an empty table."""
    oldest = dt.datetime.now() - dt.timedelta(days=keep_days)
    for batch, of_batch in log.items():
        for r in versions_of(of_batch):
            if r.at < oldest:
                path = f"{version_path(lake, r.version)}/batch_id={batch}"
                spark.createDataFrame([], "file_id long").write.mode("overwrite").parquet(path)
                note(spark, lake, "removed", {batch: r.version})
