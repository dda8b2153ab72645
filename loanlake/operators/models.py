"""Learned scores: which open loans will be forgiven, and industry codes for uncoded lines.

Both are Spark ML pipelines: feature extraction runs as DataFrame expressions and the
models train with distributed aggregations, so they scale with the rows. Model sizes are
fixed by the pipeline parameters (hashed feature width, category counts), not by the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.dates import parse_date
from loanlake.session import fresh_dir

CLOSED_STATUSES = ("PAID IN FULL", "CHARGED OFF")
FORGIVEN_STATUS = "PAID IN FULL"
CATEGORIES = ["state", "business_type", "rural_urban", "lmi", "hubzone", "industry", "term"]


def _status(c):
    return F.upper(F.trim(c))


def _finite(column: str):
    """The number, or NULL if it is NaN or infinite."""
    return F.when(F.abs(F.col(column)) < float("inf"), F.col(column))


def forgiveness_features(current: DataFrame) -> DataFrame:
    """Per-loan features from the current state: amounts, jobs, term, approval day, categories."""
    day = parse_date(F.col("DateApproved"))
    amount, initial = _finite("CurrentApprovalAmount"), _finite("InitialApprovalAmount")
    return current.select(
        "LoanNumber",
        "NAICS_Title",
        "BorrowerState",
        _status(F.col("LoanStatus")).alias("status"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(F.coalesce(F.col("JobsReported"), F.lit(0)), F.lit(0)).cast("double")).alias("log_jobs"),
        F.coalesce(F.datediff(day, F.lit("2020-04-01")), F.lit(-1)).cast("double").alias("approval_day"),
        F.coalesce(initial - amount, F.lit(0.0)).alias("amount_cut"),
        F.coalesce(F.col("BorrowerState"), F.lit("?")).alias("state"),
        F.coalesce(F.col("BusinessType"), F.lit("?")).alias("business_type"),
        F.coalesce(F.col("RuralUrbanIndicator"), F.lit("?")).alias("rural_urban"),
        F.coalesce(F.col("LMIIndicator"), F.lit("?")).alias("lmi"),
        F.coalesce(F.col("HubzoneIndicator"), F.lit("?")).alias("hubzone"),
        F.coalesce(F.col("NAICS_Title"), F.lit("?")).alias("industry"),
        F.coalesce(F.col("Term").cast("string"), F.lit("?")).alias("term"),
    )


def _forgiveness_pipeline() -> Pipeline:
    cats = CATEGORIES
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["log_amount", "log_jobs", "approval_day", "amount_cut"] + [f"{c}_v" for c in cats],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def closed_loans(features: DataFrame) -> DataFrame:
    return features.where(F.col("status").isin(list(CLOSED_STATUSES))).withColumn(
        "label", (F.col("status") == FORGIVEN_STATUS).cast("double")
    )


def fit_forgiveness(features: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Train on closed loans: forgiven (paid in full) against charged off.

    The fitted pipeline is saved to `model_dir` (default: a new folder under the session's
    checkpoint folder) and the saved copy is returned. The saved copy carries no training
    summary, which holds the session and cannot be shipped to executors once the session
    has observed metrics.
    """
    model = _forgiveness_pipeline().fit(closed_loans(features))
    model_dir = model_dir or fresh_dir(features.sparkSession, "forgiveness-model")
    model.write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def score_open_loans(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of forgiveness for each loan that is not closed."""
    open_loans = features.where(~F.col("status").isin(list(CLOSED_STATUSES)) | F.col("status").isNull())
    scored = model.transform(open_loans)
    return scored.select(
        "LoanNumber",
        "NAICS_Title",
        "BorrowerState",
        vector_to_array("probability")[1].alias("forgiveness_score"),
        (vector_to_array("probability")[1] >= 0.5).alias("likely_forgiven"),
    )


def imputation_text(lines: DataFrame) -> DataFrame:
    """Words of the borrower name, business type and franchise brand, as one text."""
    return lines.withColumn(
        "_text",
        F.lower(F.concat_ws(" ", F.col("BorrowerName"), F.col("BusinessType"), F.col("FranchiseName"))),
    )


def _imputation_pipeline(features: int) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text", outputCol="_words", pattern="[^\\p{L}\\p{N}]+", minTokenLength=2),
            HashingTF(inputCol="_words", outputCol="_tf", numFeatures=features),
            IDF(inputCol="_tf", outputCol="_features"),
            NaiveBayes(featuresCol="_features", labelCol="label", smoothing=0.5, modelType="multinomial"),
        ]
    )


def fit_code_model(coded: DataFrame, features: int = 1 << 12) -> tuple[PipelineModel, list[str]]:
    """Multinomial naive Bayes from hashed words to the code of coded lines.

    `coded` carries the code as text in `code_label`. Returns the model and the code of
    each class index.
    """
    indexer = StringIndexer(inputCol="code_label", outputCol="label").fit(coded)
    model = _imputation_pipeline(features).fit(imputation_text(indexer.transform(coded)))
    return model, list(indexer.labels)


def suggest_codes(model: PipelineModel, labels: list[str], lines: DataFrame) -> DataFrame:
    """The most likely code for each line, with the model's confidence."""
    scored = model.transform(imputation_text(lines))
    back = IndexToString(inputCol="prediction", outputCol="suggested_code", labels=labels)
    return back.transform(scored).withColumn("confidence", F.array_max(vector_to_array("probability")))
