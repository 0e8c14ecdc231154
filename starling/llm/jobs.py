"""Corpus jobs over a folder of input tables: each applies one operator to its whole table.

A job is a function (spark, folder) returning a DataFrame. The folder holds documents.parquet
(doc_id, text, lang, source, n_chars), labels.parquet (doc_id, quality, toxic), benchmark.parquet
(item_id, text) and embeddings.parquet (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.compression_quality import with_compression_quality
from starling.llm.filter_audit import audit_filters
from starling.llm.id_archive import id_checksums, write_archive
from starling.llm.labelled import held_out
from starling.llm.lexical_scan import rank_documents
from starling.llm.license_scan import with_licenses
from starling.llm.near_duplicates import duplicate_classes
from starling.llm.packing import pack_documents
from starling.llm.piece_matching import with_pieces
from starling.llm.quality_rules import with_quality_rules
from starling.llm.token_counts import with_token_counts
from starling.llm.tokens import tokenizer_path
from starling.llm.top_k_search import top_k
from starling.llm.toxicity import with_toxicity
from starling.session import scratch_path
from starling.sources.tables import read_table


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 byte-level tokens."""
    return pack_documents(read_table(spark, folder, "documents"),
                          tokenizer_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and word-end BPE tokens of every document, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_path("word_bpe_49k.json")).drop("text")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near duplicates it belongs to."""
    return duplicate_classes(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_licenses(docs).drop("text")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, likelihood ratio and verdict of the quality rules for every document. Documents
    that labels mark as good are the trusted ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    trusted = read_table(spark, folder, "labels").where("quality = 1")
    return with_quality_rules(docs, trusted).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return (with_toxicity(docs, labels).drop("text")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def document_compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return (with_compression_quality(docs, labels).drop("text")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector, against all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_pieces(docs, tokenizer_path("piece_bpe_32k.model")).drop("text")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their common terms."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def archived_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to an archive of token ids and read back by their keys."""
    docs, archive = read_table(spark, folder, "documents"), scratch_path(spark, "id-archive")
    write_archive(docs, archive, tokenizer_path("byte_bpe_50k.json"))
    return id_checksums(spark, archive, docs)
