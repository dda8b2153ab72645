"""Dashboard and analysis reports over the enriched loan rows.

Every report takes the enriched rows (as the lake holds them: repeated lines and
restatements count) and returns one small table. All of them are single-pass hash
aggregations with map-side partial aggregation, so a hot key (one industry code holds
about a tenth of all rows) costs no more than any other. Ranking and running totals run
over already aggregated rows, partitioned by their natural key (state, postal code), never
over a single global partition.

Dollar sums are exact to the cent (`money_sum`), so the results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.dates import DEFAULT_DATE_LAYOUTS, parse_date, week_start
from loanlake.functions.text import count_sum, money_parts, money_sum, parts_total
from loanlake.schemas import OVERVIEW_DIMENSIONS, PROCEED_COLUMNS
from loanlake.session import shared_root

AMOUNT = "CurrentApprovalAmount"


def cents(c: Column) -> Column:
    """Dollar amount as whole cents (BIGINT); NULL, NaN and overflow give NULL."""
    return F.round(c.cast("double") * 100).try_cast("bigint")


def dollars(cents_col: Column) -> Column:
    return cents_col.cast("double") / 100.0


def loan_measures() -> list[Column]:
    """loan_count, approved_total, forgiven_total and jobs_total."""
    return [
        F.count(F.lit(1)).alias("loan_count"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        money_sum(F.col("ForgivenessAmount")).alias("forgiven_total"),
        count_sum(F.col("JobsReported")).alias("jobs_total"),
    ]


def industry_breakdown(enriched: DataFrame) -> DataFrame:
    """Loans, approved and forgiven dollars and jobs per industry title (NULL one group)."""
    return enriched.groupBy("NAICS_Title").agg(*loan_measures())


def category_overview(enriched: DataFrame, dimensions: Sequence[str] = OVERVIEW_DIMENSIONS) -> DataFrame:
    """One row per (dimension, value) for each dimension, plus a grand-total row.

    Computed in one scan with grouping sets; `grouping()` tells a NULL value of a column
    from the column being rolled up.
    """
    dims = list(dimensions)
    grouped = enriched.groupingSets([[F.col(d)] for d in dims] + [[]], *dims).agg(
        *loan_measures(), *[F.grouping(d).alias(f"_g_{i}") for i, d in enumerate(dims)]
    )
    dimension, value = None, None
    for i, d in enumerate(dims):
        active = F.col(f"_g_{i}") == 0
        dimension = F.when(active, F.lit(d)) if dimension is None else dimension.when(active, F.lit(d))
        value = F.when(active, F.col(d).cast("string")) if value is None else value.when(active, F.col(d).cast("string"))
    return grouped.select(
        dimension.alias("dimension"),
        value.alias("value"),
        "loan_count",
        "approved_total",
        "forgiven_total",
        "jobs_total",
    )


def zip_summary(enriched: DataFrame) -> DataFrame:
    """Loan measures per cleaned borrower postal code, with distinct borrower states."""
    return enriched.groupBy("BorrowerZip").agg(
        *loan_measures(), F.count_distinct("BorrowerState").alias("borrower_states")
    )


def industry_filter(table: DataFrame, titles: Iterable[str]) -> DataFrame:
    """Rows whose title equals one of the listed titles (a filter Parquet can push down)."""
    return table.where(F.col("NAICS_Title").isin(list(titles)))


def lender_league_table(enriched: DataFrame, top: int = 25) -> DataFrame:
    """Servicing lenders ranked by approved dollars: every lender with rank <= top.

    The totals per lender (the NULL name included, for the grand total) are saved once, so
    the loans are read and aggregated a single time. Spark keeps only the first `top` ranks
    of each partition before the lenders meet in one window.
    """
    shared_root(enriched.sparkSession)  # names the checkpoint folder where the session has none
    per_lender = (
        enriched.groupBy("ServicingLenderName")
        .agg(F.count(F.lit(1)).alias("loan_count"), *money_parts(F.col(AMOUNT), "_part"))
        .withColumn("approved_total", parts_total(F.col("_part_cents"), F.col("_part_rest")))
        .checkpoint()
    )
    grand = per_lender.select(parts_total(F.sum("_part_cents"), F.sum("_part_rest"))).scalar()
    ranked = per_lender.where(F.col("ServicingLenderName").isNotNull()).withColumn(
        "rank", F.rank().over(Window.orderBy(F.col("approved_total").desc_nulls_last())).cast("int")
    )
    return ranked.where(F.col("rank") <= top).select(
        "ServicingLenderName",
        "rank",
        "loan_count",
        "approved_total",
        F.try_divide("approved_total", grand).alias("share"),
    )


def lender_state_share(enriched: DataFrame) -> DataFrame:
    """Each lender's loans and dollars per borrower state, with its share of the state."""
    pairs = enriched.groupBy("BorrowerState", "ServicingLenderName").agg(
        F.count(F.lit(1)).alias("loan_count"), *money_parts(F.col(AMOUNT), "_part")
    )
    state = Window.partitionBy("BorrowerState")
    approved = parts_total(F.col("_part_cents"), F.col("_part_rest"))
    of_state = parts_total(F.sum("_part_cents").over(state), F.sum("_part_rest").over(state))
    return pairs.select(
        "BorrowerState",
        "ServicingLenderName",
        "loan_count",
        approved.alias("approved_total"),
        F.try_divide(approved, of_state).alias("state_share"),
    )


def state_top_industries(enriched: DataFrame, top: int = 5) -> DataFrame:
    """Per borrower state, the industries with the most approved dollars, ties included."""
    pairs = (
        enriched.where(F.col("BorrowerState").isNotNull() & F.col("NAICS_Title").isNotNull())
        .groupBy("BorrowerState", "NAICS_Title")
        .agg(F.count(F.lit(1)).alias("loan_count"), F.coalesce(money_sum(F.col(AMOUNT)), F.lit(0.0)).alias("approved_total"))
    )
    w = Window.partitionBy("BorrowerState").orderBy(F.col("approved_total").desc())
    return (
        pairs.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("BorrowerState", "NAICS_Title", "rank", "loan_count", "approved_total")
    )


def zip_top_industry(enriched: DataFrame) -> DataFrame:
    """Per cleaned postal code, the title with the most loans (ties: smallest title)."""
    pairs = (
        enriched.where(F.col("BorrowerZip").isNotNull() & F.col("NAICS_Title").isNotNull())
        .groupBy("BorrowerZip", "NAICS_Title")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_zip = Window.partitionBy("BorrowerZip")
    w = by_zip.orderBy(F.col("n").desc(), F.col("NAICS_Title").asc())
    return (
        pairs.withColumn("_pos", F.row_number().over(w))
        .withColumn("zip_loans", F.sum("n").over(by_zip))
        .where(F.col("_pos") == 1)
        .select("BorrowerZip", F.col("NAICS_Title").alias("top_title"), F.col("n").alias("top_loans"), "zip_loans")
    )


def proceeds_use_breakdown(enriched: DataFrame) -> DataFrame:
    """Declared uses of the money per industry, with payroll's share of all uses."""
    sums = [money_sum(F.col(c)).alias(short) for c, short in PROCEED_COLUMNS]
    grouped = enriched.groupBy("NAICS_Title").agg(F.count(F.lit(1)).alias("loan_count"), *sums)
    total = None
    for _, short in PROCEED_COLUMNS:
        term = F.coalesce(F.col(short), F.lit(0.0))
        total = term if total is None else total + term
    return grouped.withColumn("payroll_share", F.when(total != 0, F.col("payroll") / total))


def forgiveness_by_industry(enriched: DataFrame) -> DataFrame:
    """Share of each industry's loans and dollars that was forgiven."""
    g = enriched.groupBy("NAICS_Title").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.count("ForgivenessAmount").alias("forgiven_loans"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        money_sum(F.col("ForgivenessAmount")).alias("forgiven_total"),
    )
    return g.withColumns(
        {
            "forgiven_rate": F.col("forgiven_loans") / F.col("loan_count"),
            "dollar_rate": F.when(F.col("approved_total") != 0, F.col("forgiven_total") / F.col("approved_total")),
        }
    )


# Size bands of the current approved amount: (label, upper bound exclusive).
SIZE_BANDS: list[tuple[str, float]] = [
    ("under 50k", 50_000.0),
    ("50k-150k", 150_000.0),
    ("150k-350k", 350_000.0),
    ("350k-1m", 1_000_000.0),
    ("1m-2m", 2_000_000.0),
    ("2m-5m", 5_000_000.0),
]
TOP_BAND = "5m+"


def size_band(amount: Column) -> Column:
    band = F.when(amount.isNull() | F.isnan(amount), F.lit("unknown"))
    for label, upper in SIZE_BANDS:
        band = band.when(amount < upper, F.lit(label))
    return band.otherwise(F.lit(TOP_BAND))


def loan_size_bands(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(size_band(F.col(AMOUNT)).alias("band")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        count_sum(F.col("JobsReported")).alias("jobs_total"),
    )


def weekly_approvals(enriched: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Loans and dollars per approval week (named by its Monday); NULL for unparsed dates."""
    day = parse_date(F.col("DateApproved"), tuple(layouts))
    return enriched.groupBy(week_start(day).alias("week_start")).agg(
        F.count(F.lit(1)).alias("loan_count"), money_sum(F.col(AMOUNT)).alias("approved_total")
    )


def cumulative_approvals_by_state(enriched: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Per state and approval day: the day's loans and dollars and running totals."""
    day = parse_date(F.col("DateApproved"), tuple(layouts))
    daily = (
        enriched.withColumn("approval_day", day)
        .where(F.col("approval_day").isNotNull())
        .groupBy("BorrowerState", "approval_day")
        .agg(F.count(F.lit(1)).alias("day_loans"), *money_parts(F.col(AMOUNT), "_part"))
    )
    w = Window.partitionBy("BorrowerState").orderBy("approval_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "BorrowerState",
        "approval_day",
        "day_loans",
        F.coalesce(parts_total(F.col("_part_cents"), F.col("_part_rest")), F.lit(0.0)).alias("day_amount"),
        F.sum("day_loans").over(w).alias("cum_loans"),
        F.coalesce(parts_total(F.sum("_part_cents").over(w), F.sum("_part_rest").over(w)), F.lit(0.0)).alias("cum_amount"),
    )


def _counts_dollars_jobs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        count_sum(F.col("JobsReported")).alias("jobs_total"),
    )


def demographic_breakdown(enriched: DataFrame) -> DataFrame:
    return _counts_dollars_jobs(enriched, ["Race", "Ethnicity", "Gender", "Veteran"])


def county_summary(enriched: DataFrame) -> DataFrame:
    return _counts_dollars_jobs(enriched, ["ProjectState", "ProjectCountyName"])


def district_summary(enriched: DataFrame) -> DataFrame:
    return _counts_dollars_jobs(enriched, ["CD"])


def franchise_summary(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("FranchiseName").isNotNull())
        .groupBy("FranchiseName")
        .agg(
            F.count(F.lit(1)).alias("loan_count"),
            money_sum(F.col(AMOUNT)).alias("approved_total"),
            count_sum(F.col("JobsReported")).alias("jobs_total"),
            F.count_distinct("BorrowerState").alias("states"),
        )
    )


def lender_transfers(enriched: DataFrame) -> DataFrame:
    """Loans serviced by a lender other than the one that made them, per lender pair."""
    moved = enriched.where(
        F.col("OriginatingLender").isNotNull()
        & F.col("ServicingLenderName").isNotNull()
        & (F.col("OriginatingLender") != F.col("ServicingLenderName"))
    )
    return moved.groupBy("OriginatingLender", "ServicingLenderName").agg(
        F.count(F.lit(1)).alias("loan_count"), money_sum(F.col(AMOUNT)).alias("approved_total")
    )


def jobs_cost_by_industry(enriched: DataFrame) -> DataFrame:
    """Approved dollars per reported job, over rows with an amount and at least one job."""
    counted = enriched.where(F.col(AMOUNT).isNotNull() & (F.col("JobsReported") > 0))
    g = counted.groupBy("NAICS_Title").agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        count_sum(F.col("JobsReported")).alias("jobs_total"),
    )
    return g.withColumn("dollars_per_job", F.col("approved_total") / F.col("jobs_total"))


def program_months(first: tuple[int, int] = (2020, 4), last: tuple[int, int] = (2021, 5)) -> list[str]:
    """Month keys m<yyyy>_<mm> from first to last inclusive."""
    (y, m), out = first, []
    while (y, m) <= last:
        out.append(f"m{y:04d}_{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def monthly_state_pivot(
    enriched: DataFrame,
    months: Sequence[str] | None = None,
    layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS,
) -> DataFrame:
    """Approved dollars per state and approval month, one column per program month."""
    months = list(months or program_months())
    day = parse_date(F.col("DateApproved"), tuple(layouts))
    keyed = enriched.withColumn("_month", F.concat(F.lit("m"), F.date_format(day, "yyyy_MM"))).where(
        F.col("_month").isin(months)
    )
    return keyed.groupBy("BorrowerState").agg(
        *[money_sum(F.when(F.col("_month") == m, F.col(AMOUNT))).alias(m) for m in months],
        money_sum(F.col(AMOUNT)).alias("total"),
    )


def industry_sector_rollup(typed_lines: DataFrame) -> DataFrame:
    """Lines and dollars per six-digit industry, three-digit subsector, two-digit sector and total.

    A line has a code when its typed NAICSCode is a whole number from 100000 to 999999.
    One rollup over (sector, subsector, industry) computes every level in one scan; the
    groups that uncoded lines form below the total are dropped.
    """
    code = F.col("NAICSCode")
    coded = code.isNotNull() & ~F.isnan(code) & (code == F.floor(code)) & code.between(100000, 999999)
    digits = F.when(coded, code.cast("bigint").cast("string"))
    lines = typed_lines.select(
        F.substring(digits, 1, 2).alias("sector"),
        F.substring(digits, 1, 3).alias("subsector"),
        digits.alias("industry"),
        F.col(AMOUNT),
    )
    g = lines.rollup("sector", "subsector", "industry").agg(
        F.count(F.lit(1)).alias("loan_count"),
        money_sum(F.col(AMOUNT)).alias("approved_total"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("industry"))
        .when(F.col("_gid") == 1, F.lit("subsector"))
        .when(F.col("_gid") == 3, F.lit("sector"))
        .otherwise(F.lit("total"))
    )
    code_text = (
        F.when(F.col("_gid") == 0, F.col("industry"))
        .when(F.col("_gid") == 1, F.col("subsector"))
        .when(F.col("_gid") == 3, F.col("sector"))
    )
    out = g.select(level.alias("level"), code_text.alias("code"), "loan_count", "approved_total")
    return out.where((F.col("level") == "total") | F.col("code").isNotNull())


def lender_concentration(enriched: DataFrame, top: int = 5) -> DataFrame:
    """How concentrated each borrower state's money is among its servicing lenders.

    Per state (NULL a state of its own): loans, approved dollars, named lenders, the
    dollars and share held by the `top` largest lenders (ties at the cut included) and the
    Herfindahl index of lender shares. Lender totals are whole cents and the index is
    summed from squared cents in 38-digit decimals, so every figure is exact before the
    final division. Ranking runs per state over already aggregated lender rows.
    """
    pairs = enriched.groupBy("BorrowerState", "ServicingLenderName").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col(AMOUNT))).alias("_c")
    )
    by_state = Window.partitionBy("BorrowerState")
    ranked = pairs.withColumn(
        "_rank",
        F.when(
            F.col("ServicingLenderName").isNotNull() & F.col("_c").isNotNull(),
            F.rank().over(by_state.orderBy(F.col("ServicingLenderName").isNull(), F.col("_c").desc_nulls_last())),
        ),
    )
    named = F.col("ServicingLenderName").isNotNull()
    squared = F.col("_c").cast("decimal(38,0)") * F.col("_c").cast("decimal(38,0)")
    g = ranked.groupBy("BorrowerState").agg(
        F.sum("n").cast("bigint").alias("loan_count"),
        F.sum("_c").alias("_total"),
        F.count(F.when(named, 1)).alias("lenders"),
        F.sum(F.when(F.col("_rank") <= top, F.col("_c"))).alias("_top"),
        F.sum(F.when(named, squared)).alias("_sq"),
    )
    total = F.col("_total").cast("double")
    return g.select(
        "BorrowerState",
        "loan_count",
        dollars(F.col("_total")).alias("approved_total"),
        "lenders",
        dollars(F.col("_top")).alias("top_lenders_total"),
        F.when(F.col("_total") != 0, F.col("_top").cast("double") / total).alias("top_lenders_share"),
        F.when(F.col("_total") != 0, F.col("_sq").cast("double") / (total * total)).alias("herfindahl"),
    )


def lender_volume_by_month(enriched: DataFrame, layouts: Sequence[str] = DEFAULT_DATE_LAYOUTS) -> DataFrame:
    """Loans and dollars per servicing lender and approval month (first day of the month).

    Shows how each lender's lending moved between the program's waves. Lines without a
    parsed approval date form the NULL month; NULL lender names form their own lender.
    """
    month = F.trunc(parse_date(F.col("DateApproved"), tuple(layouts)), "month")
    return enriched.groupBy("ServicingLenderName", month.alias("approval_month")).agg(
        F.count(F.lit(1)).alias("loan_count"), money_sum(F.col(AMOUNT)).alias("approved_total")
    )
