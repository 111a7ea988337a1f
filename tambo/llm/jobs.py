"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.decontaminate import benchmark_overlaps
from tambo.llm.language import held_out, identify, train
from tambo.llm.licenses import scan_licenses
from tambo.llm.near_dedup import near_duplicates
from tambo.llm.nearest import nearest_vectors
from tambo.llm.packing import packed_documents
from tambo.llm.page_text import extract_text
from tambo.llm.repeated_passages import remove_repeated_passages
from tambo.llm.secret_scan import scan_secrets, secret_summary
from tambo.llm.top_products import largest_products
from tambo.llm.vector_codes import compress_vectors
from tambo.llm.warc import archived_pages


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on two-word shingles at similarity 0.8."""
    return near_duplicates(_table(spark, source_dir, "documents"), words=2, percent=80)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the standalone finds and all spans."""
    return secret_summary(scan_secrets(_table(spark, source_dir, "documents")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents tokenised and packed into sequences of at most 2048 tokens."""
    return packed_documents(_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest rows of every embedding whose vec_id is divisible by 50."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def highest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five rows with the largest inner product for every embedding whose vec_id is divisible by 50."""
    vectors = _table(spark, source_dir, "embeddings")
    return largest_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings as four-byte codes, with the error of each and of all that share its label."""
    coded, codebooks = compress_vectors(_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the item and the place of each."""
    return benchmark_overlaps(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word counts and a digest of every document after removing 13-word passages of earlier documents."""
    kept = remove_repeated_passages(_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    found = identify(docs.select("doc_id", "text", "held_out"), train(docs.where("NOT held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def archived_page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to web archives that store equal payloads once, as read back from them."""
    found = archived_pages(_table(spark, source_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return scan_licenses(_table(spark, source_dir, "documents"))
