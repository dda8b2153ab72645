"""Model jobs over the raw loan tables: forgiveness scores and industry code suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import models as M
from loanlake.operators.enrich import bounded_broadcast
from loanlake.plans.loans import current_state
from loanlake.session import fresh_dir
from loanlake.sources.raw import loan_lines, type_loan_lines, typed_lookup


def forgiveness_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every open loan (current state) with a model trained on closed loans."""
    features = M.forgiveness_features(current_state(spark, tables_dir)).checkpoint()
    model = M.fit_forgiveness(features, fresh_dir(spark, "forgiveness-model"))
    return M.score_open_loans(model, features)


def coded_and_uncoded(raw_lines: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines whose typed code has a title, lines with a missing, unknown or non-numeric code)."""
    lines = type_loan_lines(raw_lines.withColumn("code_text", F.col("NAICSCode")))
    codes = bounded_broadcast(
        lookup.where(F.col("NAICS_code").isNotNull() & F.col("NAICS_Title").isNotNull())
        .select(F.col("NAICS_code").alias("_code"))
        .distinct()
    )
    coded = lines.join(codes, lines["NAICSCode"] == codes["_code"], "left_semi").withColumn(
        "code_label", F.col("NAICSCode").cast("bigint").cast("string")
    )
    uncoded = lines.join(codes, lines["NAICSCode"] == codes["_code"], "left_anti")
    return coded, uncoded


def industry_code_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested code and title for every line lacking a usable industry code."""
    lookup = typed_lookup(spark, tables_dir)
    coded, uncoded = coded_and_uncoded(loan_lines(spark, tables_dir), lookup)
    model, labels = M.fit_code_model(coded)
    suggested = M.suggest_codes(model, labels, uncoded)
    titles = bounded_broadcast(
        lookup.where(F.col("NAICS_code").isNotNull())
        .groupBy(F.col("NAICS_code").cast("bigint").cast("string").alias("_code"))
        .agg(F.min("NAICS_Title").alias("suggested_title"))
    )
    return suggested.join(titles, suggested["suggested_code"] == titles["_code"], "left").select(
        "LoanNumber", "file_id", "code_text", "suggested_code", "suggested_title", "confidence"
    )


