"""Borrower identity: repeat borrowers, distinct counts, entity resolution, near-duplicate names.

A borrower is identified by a normalised name (`name_key`: upper case, trimmed, blank runs
made one space) within a postal area (`zip5`: the cleaned borrower zip's first five
characters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.components import connected_components
from loanlake.functions.dates import parse_date
from loanlake.functions.text import address_key, clean_text, count_sum, money_sum, name_key, postal_code, zip5
from loanlake.operators.history import current_lines, with_release
from loanlake.operators.quantiles import exact_group_median
from loanlake.session import shared_root
from loanlake.sources.raw import type_loan_lines


def with_identity(typed_lines: DataFrame) -> DataFrame:
    """Lines with name_key and zip5; lines lacking either are left out."""
    return typed_lines.withColumns(
        {"name_key": name_key(F.col("BorrowerName")), "zip5": zip5(F.col("BorrowerZip"))}
    ).where(F.col("name_key").isNotNull() & F.col("zip5").isNotNull())


def repeat_borrowers(typed_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Borrowers with both a first-draw ('RD1') and a second-draw ('RD2') loan.

    Each distinct loan counts once; its amount comes from its line in the latest file
    (released_at, then file_id; within a file the largest amount).
    """
    lines = with_identity(with_release(typed_lines, manifest))
    per_loan = lines.groupBy("name_key", "zip5", "LoanNumber").agg(
        F.max((F.col("ProcessingMethod") == "RD1").cast("int")).alias("first"),
        F.max((F.col("ProcessingMethod") == "RD2").cast("int")).alias("second"),
        F.max(F.struct("released_at", "file_id", "CurrentApprovalAmount")).alias("_latest"),
    )
    per_borrower = per_loan.groupBy("name_key", "zip5").agg(
        F.sum(F.coalesce("first", F.lit(0))).cast("bigint").alias("first_loans"),
        F.sum(F.coalesce("second", F.lit(0))).cast("bigint").alias("second_loans"),
        money_sum(F.col("_latest.CurrentApprovalAmount")).alias("approved_total"),
    )
    return per_borrower.where((F.col("first_loans") > 0) & (F.col("second_loans") > 0))


def second_draw_gap(raw_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Days between a borrower's first-draw and second-draw approvals, per state of the second loan.

    Each loan counts by its current line, and a borrower by the earliest date of each kind. borrowers
    counts gaps of zero or more days, which min_days, median_days (exact) and max_days describe;
    out_of_order counts second loans approved before the first.
    """
    loans = with_identity(type_loan_lines(current_lines(raw_lines, manifest))).where(
        F.col("ProcessingMethod").isin("RD1", "RD2")
    )
    loans = loans.withColumn("day", parse_date(F.col("DateApproved"))).where("day is not null")
    second = F.when(F.col("ProcessingMethod") == "RD2", F.struct("day", "LoanNumber", "BorrowerState"))
    pairs = loans.groupBy("name_key", "zip5").agg(
        F.min(F.when(F.col("ProcessingMethod") == "RD1", F.col("day"))).alias("first"), F.min(second).alias("second")
    )
    gaps = pairs.where("first is not null and second is not null").select(
        F.col("second.BorrowerState").alias("BorrowerState"), F.datediff("second.day", "first").alias("gap")
    )
    shared_root(raw_lines.sparkSession)  # names the checkpoint folder where the session has none
    gaps = gaps.checkpoint()
    later = F.when(F.col("gap") >= 0, F.col("gap"))
    states = gaps.groupBy("BorrowerState").agg(
        F.count(later).alias("borrowers"), F.min(later).alias("min_days"), F.max(later).alias("max_days"),
        F.count(F.when(F.col("gap") < 0, 1)).alias("out_of_order"),
    )
    medians = exact_group_median(gaps.where("gap >= 0"), "BorrowerState", "gap").toDF("_state", "_n", "median_days")
    return states.join(medians, F.col("BorrowerState").eqNullSafe(F.col("_state")), "left").select(
        "BorrowerState", "borrowers", "min_days", "median_days", "max_days", "out_of_order"
    )


def business_locations(current: DataFrame) -> DataFrame:
    """Places of the funded businesses: loans, dollars, jobs, names and usual city, state and industry per address.

    `current` has one enriched row per loan. Addresses are compared without case and spacing. Loans
    that lack an address or a valid postal code share one row. The usual value is the most frequent
    one, of equals the smallest. Values are counted per place before they are compared, so the place
    of all loans without an address is no larger a group than any other.
    """
    address, area = clean_text(F.col("BorrowerAddress")), postal_code(F.col("BorrowerZip"))
    known = address.isNotNull() & area.isNotNull()
    values = {
        "loan": F.lit(""), "name": clean_text(F.col("BorrowerName")), "city": clean_text(F.col("BorrowerCity")),
        "state": clean_text(F.col("BorrowerState")), "industry": F.col("NAICS_Title"),
    }
    facts = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in values.items()])
    of_loan = F.col("kind") == "loan"
    counted = (
        current.select(
            F.when(known, address).alias("address"), F.when(known, area).alias("zip5"), "CurrentApprovalAmount",
            "JobsReported", F.inline(F.filter(facts, lambda f: f["value"].isNotNull())),
        )
        .groupBy("address", "zip5", "kind", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            money_sum(F.when(of_loan, F.col("CurrentApprovalAmount"))).alias("approved"),
            count_sum(F.when(of_loan, F.col("JobsReported"))).alias("jobs"),
        )
    )

    def usual(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("less"), "value")))["value"].alias(kind)

    return counted.groupBy("address", "zip5").agg(
        usual("city"), usual("state"), usual("industry"),
        F.count(F.when(F.col("kind") == "name", 1)).alias("businesses"),
        F.max(F.when(of_loan, F.col("n"))).alias("loan_count"),
        F.max("approved").alias("approved_total"),
        F.max("jobs").alias("jobs_total"),
    ).select("address", "zip5", "city", "state", "industry", "businesses", "loan_count", "approved_total", "jobs_total")


def approx_distinct_borrowers_by_state(typed_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact lines and HyperLogLog++ distinct borrower identities per borrower state."""
    lines = with_identity(typed_lines)
    return lines.groupBy("BorrowerState").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(F.struct("name_key", "zip5"), rsd).alias("borrowers_approx"),
    )


def borrower_entities(typed_lines: DataFrame) -> DataFrame:
    """Connected groups of loans linked by LoanNumber, (zip5, name) or (zip5, address).

    Every key links its loans to the smallest of them, so a key shared by many loans costs an
    aggregation and never a pairwise expansion. An entity is named by its smallest loan.
    """
    lines = typed_lines.select(
        "LoanNumber",
        name_key(F.col("BorrowerName")).alias("n"),
        address_key(F.col("BorrowerAddress")).alias("a"),
        zip5(F.col("BorrowerZip")).alias("z"),
    )
    by_name = lines.where(F.col("n").isNotNull() & F.col("z").isNotNull()).select(
        "LoanNumber", F.concat_ws("\u0001", F.lit("N"), "z", "n").alias("key")
    )
    by_addr = lines.where(F.col("a").isNotNull() & F.col("z").isNotNull()).select(
        "LoanNumber", F.concat_ws("\u0001", F.lit("A"), "z", "a").alias("key")
    )
    edges = by_name.unionByName(by_addr).distinct().checkpoint()
    first = edges.groupBy("key").agg(F.min("LoanNumber").alias("first"))
    groups = connected_components(edges.join(first, "key"), "first", "LoanNumber").toDF("LoanNumber", "label")
    labels = lines.select("LoanNumber").distinct().join(groups, "LoanNumber", "left")
    labels = labels.withColumn("label", F.coalesce("label", "LoanNumber"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_loans"))
    return labels.join(sizes, "label").select("LoanNumber", F.col("label").alias("entity_id"), "entity_loans")


def name_trigrams(c: Column) -> Column:
    """Distinct character 3-grams of a text, blanks included; empty below three characters."""
    grams = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(c) - 2), lambda i: F.substr(c, i, F.lit(3))))
    return F.when(F.length(c) >= 3, grams).otherwise(F.array().cast("array<string>"))


def near_duplicate_names(typed_lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct names in one postal area whose 3-gram sets have Jaccard >= threshold.

    Exact, by prefix filtering: order each name's 3-grams by global frequency (rarest
    first, ties by the gram); two sets with Jaccard >= t must share a gram among the first
    |x| - ceil(t * |x|) + 1 of either. Candidate pairs come from a join on (zip5, prefix
    gram), so common grams never generate candidates, and every candidate is verified with
    the exact Jaccard, so no true pair is missed. The per-name table (distinct names,
    far fewer than lines) is checkpointed once and feeds both sides of the join.
    """
    names = with_identity(typed_lines).select("zip5", "name_key").distinct()
    long_enough = names.where(F.length("name_key") >= 3)
    exploded = long_enough.select(
        "zip5",
        "name_key",
        F.explode(name_trigrams(F.col("name_key"))).alias("gram"),
    )
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("f"))
    ordered = (
        exploded.join(freq, "gram")
        .groupBy("zip5", "name_key")
        .agg(F.array_sort(F.collect_list(F.struct("f", "gram"))).alias("_ordered"))
    )
    n = F.size("_ordered")
    per_name = ordered.select(
        "zip5",
        "name_key",
        n.alias("size"),
        F.transform(F.slice("_ordered", F.lit(1), n - F.ceil(F.lit(threshold) * n) + 1), lambda x: x["gram"]).alias(
            "prefix"
        ),
    ).checkpoint()
    side = per_name.select("zip5", "name_key", "size", F.explode("prefix").alias("gram"))
    # Spark takes a checkpointed table for small, and would send all its names to every executor.
    a, b = side.alias("a"), side.hint("merge").alias("b")
    cand = (
        a.join(b, (F.col("a.zip5") == F.col("b.zip5")) & (F.col("a.gram") == F.col("b.gram")))
        .where(
            (F.col("a.name_key") < F.col("b.name_key"))
            & (F.col("b.size") >= F.lit(threshold) * F.col("a.size"))
            & (F.col("a.size") >= F.lit(threshold) * F.col("b.size"))
        )
        .groupBy("a.zip5", F.col("a.name_key").alias("name_a"), F.col("b.name_key").alias("name_b"))
        .agg(F.first(F.col("a.size") + F.col("b.size")).alias("sizes"))
    )
    common = F.size(F.array_intersect(name_trigrams(F.col("name_a")), name_trigrams(F.col("name_b"))))
    scored = cand.withColumn("_common", common).select(
        "zip5", "name_a", "name_b", (F.col("_common") / (F.col("sizes") - F.col("_common"))).alias("similarity")
    )
    return scored.where(F.col("similarity") >= threshold)
