"""Loan state across deliveries: current state, version history and correction diffs.

A loan may be delivered many times: exact copies within a file, restatements in later
correction files, unchanged or with new status and amounts. These operators order a loan's
lines by the release time of their file (then file_id) and resolve conflicts inside one
file by a fixed rule: the line whose 53 field texts are greatest in column order wins,
NULL lowest. All work is keyed by LoanNumber, so each loan's lines meet in one task and no
group is larger than one loan's deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.enrich import bounded_broadcast, enrich
from loanlake.operators.reports import cents, dollars
from loanlake.schemas import ENRICHED_COLUMNS, LOAN_COLUMNS
from loanlake.sources.raw import type_loan_lines

STATE_COLUMNS = ENRICHED_COLUMNS + ["source_file_id", "released_at"]

# Lines that one task sorts, at several hundred bytes each.
LINES_PER_TASK = 200_000


def by_loan(rows: DataFrame, lines: int) -> DataFrame:
    """The rows, about `lines` of them, dealt by LoanNumber, so that a task's memory stays the same as they grow.

    They are dealt before anything sorts them. The session's number of partitions is used where it is enough.
    """
    tasks = -(-lines // LINES_PER_TASK)
    enough = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition("LoanNumber") if enough else rows.repartition(tasks, "LoanNumber")


def raw_line_key() -> Column:
    """The 53 field texts as one comparable value (greater wins; NULL lowest)."""
    return F.struct(*[F.col(c) for c in LOAN_COLUMNS])


def with_release(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Raw lines with their file's released_at (manifest broadcast after a size check)."""
    files = bounded_broadcast(manifest.select(F.col("file_id").alias("_fid"), "released_at"))
    return raw_lines.join(files, raw_lines["file_id"] == files["_fid"]).drop("_fid")


def current_lines(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per LoanNumber, the winning raw line: latest file, then greatest line (copies alike).

    Only the raw lines are shuffled by LoanNumber; typing and the lookup join happen after
    the winner is known, on one row per loan.
    """
    lines = with_release(raw_lines, manifest)
    lines = by_loan(lines, lines.count())
    # the fields one by one order lines as `raw_line_key` does, without a second copy of each line
    w = Window.partitionBy("LoanNumber").orderBy(*[F.col(c).desc() for c in ("released_at", "file_id", *LOAN_COLUMNS)])
    return lines.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def smallest_title_per_code(typed_lookup: DataFrame) -> DataFrame:
    """One lookup row per code: its smallest title, a NULL title counting as smallest."""
    return (
        typed_lookup.groupBy("NAICS_code")
        .agg(F.min(F.struct(F.col("NAICS_Title").isNotNull().alias("titled"), "NAICS_Title")).alias("_t"))
        .select("NAICS_code", F.col("_t.NAICS_Title").alias("NAICS_Title"))
    )


def current_state_rows(raw_lines: DataFrame, manifest: DataFrame, typed_lookup: DataFrame) -> DataFrame:
    """Current-state rows (46 enriched columns, source_file_id, released_at) of the given lines."""
    winners = type_loan_lines(current_lines(raw_lines, manifest))
    rows = enrich(winners, smallest_title_per_code(typed_lookup), keep=["file_id", "released_at"])
    return rows.select(*ENRICHED_COLUMNS, F.col("file_id").alias("source_file_id"), "released_at")


def merge_current_state(state: DataFrame | None, fresh: DataFrame, lines: int | None = None) -> DataFrame:
    """Upsert current-state rows of newly delivered files into a current-state table.

    The newest file wins per loan; merging a file already merged changes nothing, because
    the same file yields the same winning row. `lines` tells about how many rows both hold,
    where that is known, so that large tables are dealt over more tasks.
    """
    if state is None:
        return fresh
    both = state.select(*STATE_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        fresh.select(*STATE_COLUMNS).withColumn("_new", F.lit(1))
    )
    both = by_loan(both, lines or 0)
    w = Window.partitionBy("LoanNumber").orderBy(
        F.col("released_at").desc(), F.col("source_file_id").desc(), F.col("_new").desc()
    )
    return both.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).select(*STATE_COLUMNS)


def one_line_per_file(raw_lines: DataFrame) -> DataFrame:
    """Per (file, loan), the single line the conflict rule picks (copies count once)."""
    return (
        raw_lines.groupBy("file_id", "LoanNumber")
        .agg(F.max(raw_line_key()).alias("_line"))
        .select("file_id", "_line.*")
    )


def loan_status_history(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per kept version of a loan, with validity intervals.

    A version is kept when it is the loan's first or its status, current amount or
    forgiven amount differs from the version before it.
    """
    per_file = with_release(one_line_per_file(raw_lines), manifest)
    typed = type_loan_lines(per_file).select(
        "LoanNumber", "file_id", "released_at", "LoanStatus", "CurrentApprovalAmount", "ForgivenessAmount"
    )
    order = Window.partitionBy("LoanNumber").orderBy("released_at", "file_id")
    tracked = ["LoanStatus", "CurrentApprovalAmount", "ForgivenessAmount"]
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(order))
    first = F.row_number().over(order) == 1
    kept = typed.withColumn("_keep", first | changed).where(F.col("_keep"))
    return kept.select(
        "LoanNumber",
        *tracked,
        F.col("released_at").alias("valid_from"),
        F.lead("released_at").over(order).alias("valid_to"),
    )


def correction_lines(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of correction files and of the originals they replace; other files are skipped
    by a broadcast semi-join on file_id before any shuffle."""
    fixes = manifest.where(F.col("kind") == "correction")
    involved = fixes.select(F.col("file_id").alias("_fid")).unionByName(
        fixes.select(F.col("replaces_file_id").alias("_fid"))
    ).distinct()
    side = bounded_broadcast(involved)
    return raw_lines.join(side, raw_lines["file_id"] == side["_fid"], "left_semi")


def correction_diff(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per correction file and restated loan, the fields whose text changed from the original."""
    fixes = bounded_broadcast(
        manifest.where(F.col("kind") == "correction").select(
            F.col("file_id").alias("c_file"), F.col("replaces_file_id").alias("o_file")
        )
    )
    picked = one_line_per_file(correction_lines(raw_lines, manifest))
    new = picked.join(fixes, picked["file_id"] == fixes["c_file"]).select(
        "c_file", "o_file", "LoanNumber", F.struct(*LOAN_COLUMNS).alias("new")
    )
    old = picked.select(F.col("file_id").alias("o_id"), F.col("LoanNumber").alias("o_loan"), F.struct(*LOAN_COLUMNS).alias("old"))
    paired = new.join(old, (new["o_file"] == old["o_id"]) & (new["LoanNumber"] == old["o_loan"]), "left")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old.{c}").alias("old_text"),
                F.col(f"new.{c}").alias("new_text"),
            )
            for c in LOAN_COLUMNS
        ]
    )
    missing = F.array(
        F.struct(
            F.lit("*new*").alias("column_name"),
            F.lit(None).cast("string").alias("old_text"),
            F.lit(None).cast("string").alias("new_text"),
        )
    )
    diffs = F.when(
        F.col("o_id").isNull(), missing
    ).otherwise(F.filter(cells, lambda x: ~x["old_text"].eqNullSafe(x["new_text"])))
    return paired.select(F.col("c_file").alias("file_id"), "LoanNumber", F.explode(diffs).alias("d")).select(
        "file_id", "LoanNumber", "d.column_name", "d.old_text", "d.new_text"
    )


def approval_amount_changes(current: DataFrame) -> DataFrame:
    """Loans whose current approved amount differs from the initial one."""
    return current.where(
        F.col("InitialApprovalAmount").isNotNull()
        & F.col("CurrentApprovalAmount").isNotNull()
        & (F.col("InitialApprovalAmount") != F.col("CurrentApprovalAmount"))
    ).select(
        "LoanNumber",
        "NAICS_Title",
        F.col("InitialApprovalAmount").alias("initial_amount"),
        F.col("CurrentApprovalAmount").alias("current_amount"),
        (F.col("CurrentApprovalAmount") - F.col("InitialApprovalAmount")).alias("change"),
    )


def correction_impact_by_industry(raw_lines: DataFrame, manifest: DataFrame, typed_lookup: DataFrame) -> DataFrame:
    """Dollars that correction files moved, per industry of the corrected line.

    Each loan of a correction file is compared with the same loan in the original file it
    replaces (one line per file and loan, by the conflict rule). The industry is the
    smallest lookup title of the corrected line's code (NULL when it has none). Per title:
    restated loans, loans new in the correction, approved dollars before and after, and the
    change, all summed as whole cents.
    """
    fixes = bounded_broadcast(
        manifest.where(F.col("kind") == "correction").select(
            F.col("file_id").alias("c_file"), F.col("replaces_file_id").alias("o_file")
        )
    )
    picked = type_loan_lines(one_line_per_file(correction_lines(raw_lines, manifest))).select(
        "file_id", "LoanNumber", "NAICSCode", "CurrentApprovalAmount"
    )
    new = picked.join(fixes, picked["file_id"] == fixes["c_file"]).select(
        "o_file", "LoanNumber", "NAICSCode", F.col("CurrentApprovalAmount").alias("new_amount")
    )
    old = picked.select(
        F.col("file_id").alias("o_id"), F.col("LoanNumber").alias("o_loan"), F.col("CurrentApprovalAmount").alias("old_amount")
    )
    titles = bounded_broadcast(
        typed_lookup.where(F.col("NAICS_code").isNotNull())
        .groupBy(F.col("NAICS_code").alias("_code"))
        .agg(F.min("NAICS_Title").alias("NAICS_Title"))
    )
    paired = new.join(old, (new["o_file"] == old["o_id"]) & (new["LoanNumber"] == old["o_loan"]), "left").join(
        titles, F.col("NAICSCode") == titles["_code"], "left"
    )
    g = paired.groupBy("NAICS_Title").agg(
        F.count(F.when(F.col("o_id").isNotNull(), 1)).alias("restated_loans"),
        F.count(F.when(F.col("o_id").isNull(), 1)).alias("new_loans"),
        F.sum(cents(F.col("old_amount"))).alias("_old"),
        F.sum(cents(F.col("new_amount"))).alias("_new"),
    )
    return g.select(
        "NAICS_Title",
        "restated_loans",
        "new_loans",
        dollars(F.col("_old")).alias("original_total"),
        dollars(F.col("_new")).alias("corrected_total"),
        dollars(F.coalesce(F.col("_new"), F.lit(0)) - F.coalesce(F.col("_old"), F.lit(0))).alias("change"),
    )
