"""Exact and approximate order statistics per group.

`exact_group_median` never sorts a whole group in one task, which matters because one
industry holds about a tenth of all loans. Values are range-partitioned on (group, value,
row id), so a large group, even one repeated value, is spread over many sorted partitions; each partition counts its rows per
group, a small table of those counts gives every partition its starting rank within each
group, and each partition then finds the middle values among its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.dates import DEFAULT_DATE_LAYOUTS, parse_date
from loanlake.operators.enrich import bounded_broadcast

AMOUNT = "CurrentApprovalAmount"


_NULL_KEY = "\uffff\u0000"


def _local_positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """1-based position of each row within its group, in a partition sorted by (g, v).

    Sorting makes each group one contiguous run, so only the first run of a batch can
    continue the last run of the batch before it.
    """
    last_key, last_pos = None, 0
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(pos=pd.Series(dtype="int64"))
            continue
        key = pdf["g"].astype(object).where(pdf["g"].notna(), _NULL_KEY)
        runs = (key != key.shift()).cumsum()
        pos = key.groupby(runs).cumcount().to_numpy() + 1
        if key.iloc[0] == last_key:
            pos[(runs == 1).to_numpy()] += last_pos
        last_key, last_pos = key.iloc[-1], int(pos[-1])
        yield pdf.assign(pos=pos)


def exact_group_median(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """(group, n, median) with the mean of the two middle values for an even count.

    NULL is a group of its own; NULL values are left out by the caller.
    """
    spark: SparkSession = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # a row id breaks ties, so even one value repeated across a third of the rows is spread
    # over several range partitions
    vals = df.select(
        F.col(group).alias("g"), F.col(value).cast("double").alias("v"), F.monotonically_increasing_id().alias("_t")
    )
    ranged = (
        vals.repartitionByRange(n_parts, "g", "v", "_t")
        .sortWithinPartitions("g", "v", "_t")
        .select("g", "v", F.spark_partition_id().alias("pid"))
    )
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("g", "pid").agg(F.count(F.lit(1)).alias("c"))
    per_group = Window.partitionBy("g")
    offsets = counts.select(
        "g",
        "pid",
        (F.sum("c").over(per_group.orderBy("pid")) - F.col("c")).alias("before"),
        F.sum("c").over(per_group).alias("n"),
    )
    positioned = ranged.mapInPandas(_local_positions, "g string, v double, pid int, pos long")
    side = bounded_broadcast(offsets)
    joined = positioned.join(side, positioned["g"].eqNullSafe(side["g"]) & (positioned["pid"] == side["pid"])).select(
        positioned["g"], "v", (F.col("before") + F.col("pos")).alias("rank"), "n"
    )
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    middle = joined.where((F.col("rank") == lo) | (F.col("rank") == hi))
    return middle.groupBy("g").agg(
        F.first("n").alias("n"), ((F.min("v") + F.max("v")) / 2).alias("median")
    ).withColumnRenamed("g", group)


def median_loan_by_industry(enriched: DataFrame) -> DataFrame:
    """Exact median, smallest and largest current approved amount per industry title."""
    counted = enriched.where(F.col(AMOUNT).isNotNull() & ~F.isnan(AMOUNT)).select("NAICS_Title", AMOUNT)
    medians = exact_group_median(counted, "NAICS_Title", AMOUNT)
    extremes = counted.groupBy("NAICS_Title").agg(
        F.count(F.lit(1)).alias("loans"), F.min(AMOUNT).alias("min_amount"), F.max(AMOUNT).alias("max_amount")
    )
    return extremes.join(medians, extremes["NAICS_Title"].eqNullSafe(medians["NAICS_Title"])).select(
        extremes["NAICS_Title"], "loans", "min_amount", F.col("median").alias("median_amount"), "max_amount"
    )


def cost_per_job_outliers(enriched: DataFrame, factor: float = 10.0) -> DataFrame:
    """Loans whose dollars per job exceed `factor` times their industry's median."""
    counted = enriched.where(F.col(AMOUNT).isNotNull() & (F.col("JobsReported") > 0)).select(
        "LoanNumber", "NAICS_Title", (F.col(AMOUNT) / F.col("JobsReported")).alias("dollars_per_job")
    )
    # saved once, as the size check and the join both read it
    medians = exact_group_median(counted, "NAICS_Title", "dollars_per_job").checkpoint()
    side = bounded_broadcast(medians.select(F.col("NAICS_Title").alias("t"), F.col("median").alias("title_median")))
    return (
        counted.join(side, counted["NAICS_Title"].eqNullSafe(side["t"]))
        .where(F.col("dollars_per_job") > F.lit(factor) * F.col("title_median"))
        .select("LoanNumber", "NAICS_Title", "dollars_per_job", "title_median")
    )


def approx_amount_quantiles(
    enriched: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the approved amount per title, one sketch per group.

    Each reported value is an amount of the group; its rank error is at most
    loans / accuracy.
    """
    counted = enriched.where(F.col(AMOUNT).isNotNull() & ~F.isnan(AMOUNT))
    q = counted.groupBy("NAICS_Title").agg(
        F.count(F.lit(1)).alias("loans"), F.percentile_approx(AMOUNT, list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{round(x * 100)}" for x in quantiles]
    return q.select("NAICS_Title", "loans", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def forgiveness_lag_by_state(enriched: DataFrame, layouts=DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Days from approval to forgiveness per borrower state: loans, exact median, min and max.

    Only rows with both dates parsed count; NULL state is a state of its own. The median is
    the distributed exact median, so a state holding a third of the loans is still spread
    over many tasks.
    """
    days = F.datediff(parse_date(F.col("ForgivenessDate"), tuple(layouts)), parse_date(F.col("DateApproved"), tuple(layouts)))
    counted = enriched.select("BorrowerState", days.alias("lag_days")).where(F.col("lag_days").isNotNull())
    medians = exact_group_median(counted, "BorrowerState", "lag_days")
    extremes = counted.groupBy("BorrowerState").agg(
        F.count(F.lit(1)).alias("forgiven_loans"), F.min("lag_days").alias("min_days"), F.max("lag_days").alias("max_days")
    )
    return extremes.join(medians, extremes["BorrowerState"].eqNullSafe(medians["BorrowerState"])).select(
        extremes["BorrowerState"], "forgiven_loans", "min_days", F.col("median").alias("median_days"), "max_days"
    )
