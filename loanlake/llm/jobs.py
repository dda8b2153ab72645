"""Jobs that apply the operators to a folder of tables.

Each job takes a session and the folder that holds `documents.parquet`, `pages.parquet`,
`embeddings.parquet`, `benchmark.parquet` and `labels.parquet`, as Spark reads them, and
returns a DataFrame over all rows of its table. Spans are written as `kind:start:end`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import decontaminate, jaccard_join, line_dedup, main_text, private_data, secrets, sentencepiece
from loanlake.llm import simhash, token_alignment, top_k, toxicity, warc
from loanlake.session import fresh_dir

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_columns(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, a count per kind, a digest of the spans of these kinds, and all spans."""

    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(of(k).alias(f"n_{k}") for k in kinds),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col(spans)).alias("spans"),
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document."""
    found = secrets.scan_secrets(_table(spark, tables, "documents"))
    return _span_columns(found, "secrets", ("assign", "access", "hex"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece.encode_and_verify(_table(spark, tables, "documents"), model)


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose five-word shingles are alike."""
    return jaccard_join.link_documents(_table(spark, tables, "documents"))


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to a tenth of its characters edited."""
    return decontaminate.find_benchmark_passages(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(_table(spark, tables, "documents")).select("doc_id", "text")


def private_data_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, and the words that reveal it."""
    found = private_data.find_private_data(_table(spark, tables, "documents"))
    return _span_columns(found, "private", ("email", "ip", "card", "phone"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its record in the archives that this job writes and reads back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(_table(spark, tables, "pages"), path)
    return warc.read_archives(spark, path).drop("url")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product."""
    return top_k.top_products(_table(spark, tables, "embeddings"), "vec_id % 100 = 0")


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled rows that aren't held out."""
    documents = _table(spark, tables, "documents")
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(documents, _table(spark, tables, "labels")))
    return toxicity.score_toxicity(documents, lexicon).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables, "pages")
    # Two rows with one id and different addresses keep their own, as both travel as the key.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    texts = main_text.extract_main_text(keyed, key="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual their links are."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL)]
    aligned = token_alignment.align_tokens(_table(spark, tables, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = fresh_dir(spark, "aligned")
    aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.option(
        "compression", "zstd"
    ).parquet(path)
    saved = spark.read.parquet(path)
    return token_alignment.rate_links(saved, token_alignment.link_counts(saved))


def fingerprint_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.link_fingerprints(_table(spark, tables, "documents"))
