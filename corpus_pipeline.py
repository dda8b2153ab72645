"""Cleaning a corpus for training: stages that run one after the other over `documents`.

A stage gets the session, the documents that the stages before it kept, and the folder of
tables. All but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm import decontaminate, jaccard_join, line_dedup, sentencepiece, toxicity
from loanlake.llm.jobs import PIECE_MODEL
from loanlake.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that aren't toxic, by a lexicon learned from the labelled ones."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of each document, ready for training."""
    return sentencepiece.encode_and_verify(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages; each result is written and read again, which also cuts the lineage."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
