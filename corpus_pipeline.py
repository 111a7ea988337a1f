"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, source_dir) and works on everything the stage
before it kept. All but the last return the columns of ``documents``, whatever
further columns the caller has and however they are called. An empty table
stays empty, and null texts are dropped by the first stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.decontaminate import benchmark_overlaps
from tambo.llm.language import UNKNOWN, held_out, identify, train
from tambo.llm.near_dedup import near_duplicates
from tambo.llm.packing import packed_documents
from tambo.llm.secret_scan import mask_secrets
from tambo.llm.staging import staged


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ_COLUMNS = ("doc_id", "text", "lang")


def keeps_columns(stage: Stage) -> Stage:
    """A stage that only drops rows, made safe for columns named like those that it adds on its way."""

    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        names = [c if c in READ_COLUMNS else f"column_{n}" for n, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), source_dir).select(*names).toDF(*docs.columns)

    return kept


@keeps_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null texts and texts without letters."""
    model = train(docs.where(~held_out()))
    if not model.languages:  # nothing is labelled, so only the letters count
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


@keeps_columns
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, once.

    Rows that share a doc_id but hold unlike texts are different documents.
    """
    keys = ["doc_id", "text_key"]
    kept = near_duplicates(docs, keyed=True).where("kept AND doc_id IS NOT NULL")
    kept = kept.groupBy("doc_id", "part", F.when(F.col("part").isNull(), F.col("text_key")).alias("wordless"))
    kept = kept.agg(F.min("text_key").alias("text_key")).select(*keys)
    named = docs.withColumn("text_key", F.xxhash64("text")).join(kept, keys, "left_semi").dropDuplicates(keys)
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark; each row is judged by its own text."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text")
    leaks = benchmark_overlaps(texts, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(leaks, "row_key", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written once as Parquet."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
