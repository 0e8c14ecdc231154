"""Preparing documents for training: each stage reads what the one before it kept.

run(spark, folder) applies all stages to the folder's documents. Between stages the documents are
written as Parquet to the shared folder named in spark.checkpoint.dir and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.near_duplicates import without_near_duplicates
from starling.llm.packing import pack_documents
from starling.llm.quality_rules import with_quality_rules
from starling.llm.storage import stored
from starling.llm.tokens import tokenizer_path
from starling.llm.toxicity import with_toxicity
from starling.sources.tables import read_table


def kept_by(judge: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """The rows that `judge` keeps, with their own columns, even those named like one it adds."""
    aside = {name: f"own_column_{number}" for number, name in enumerate(docs.columns)
             if name not in ("doc_id", "text")}
    kept = judge(docs.withColumnsRenamed(aside))
    return kept.select(*[F.col(aside.get(name, name)).alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which the classifier, fitted on the folder's labels, finds no insults. Null and
    empty texts and repeated rows stay; an empty table stays empty."""
    labels = read_table(spark, folder, "labels")
    return kept_by(lambda own: with_toxicity(own, labels, only_clean=True), docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; those labelled good are the trusted ones. Null and
    empty texts go; repeated rows are judged alike; an empty table stays empty."""
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return kept_by(lambda own: with_quality_rules(own, trusted, only_kept=True), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: rows with the smallest doc_id. Rows without a
    doc_id stay; an empty table stays empty."""
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents in training sequences of 2048 tokens. Null and empty texts are an
    end mark alone; repeated rows are packed each for itself; an empty table gives no rows."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of the kept documents in their sequences."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs = stored(docs, "pipeline")
    return docs
