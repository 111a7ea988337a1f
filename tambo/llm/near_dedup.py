"""Near-duplicate documents by min-max hashing of their word shingles.

Every permutation of the shingle space gives two signature values, the smallest
and the largest shingle under it, so a signature costs half the hash
evaluations of plain MinHash. Bands of values put similar documents into shared
buckets. Buckets only propose: a link is made where the full shingle sets have
the asked similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.llm.components import connected_components
from tambo.llm.staging import bound_batches, staged
from tambo.llm.words import mixed, shingle_set

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BAND_VALUES = 6
BANDS = 40  # a pair at similarity 0.8 shares no bucket with probability 0.000005
QUERY_BLOCK = 256
MEMBER_BLOCK = 4096

_PERMUTATIONS = BANDS // 2 * BAND_VALUES
_FACTORS = np.random.default_rng(1).integers(0, 2**63, (2, _PERMUTATIONS, 1), dtype=np.uint64)
_SLICE = 4096


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def signature_buckets(shingles: np.ndarray) -> np.ndarray:
    """One bucket number per band: half of the bands hold minima, half maxima."""
    low = np.full(_PERMUTATIONS, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(_PERMUTATIONS, dtype=np.uint64)
    scale, shift = _FACTORS[0] | np.uint64(1), _FACTORS[1]
    for start in range(0, len(shingles), _SLICE):
        hashed = shingles[start : start + _SLICE] * scale + shift
        np.minimum(low, hashed.min(axis=1), out=low)
        np.maximum(high, hashed.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES)
    bucket = np.arange(BANDS, dtype=np.uint64)
    for column in values.T:
        bucket = mixed(bucket * np.uint64(31) + column)
    return bucket.view(np.int64)


def _sketches(docs: DataFrame, words: int, keyed: bool) -> DataFrame:
    own = ["doc_id", "text_key"] if keyed else ["doc_id"]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, buckets = [], [], []
            for text in batch.column("data").to_pylist():
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                buckets.append(signature_buckets(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))],
                names=[*own, "n_shingles", "set_key", "buckets"],
            )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("data"))
    return texts.select(*own, "data").mapInArrow(
        sketch, ", ".join(f"{c} long" for c in own) + ", n_shingles long, set_key binary, buckets array<long>"
    )


def _shingle_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full shingle sets of the documents named in ``wanted`` (doc_id, set_key), one per set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets = [], []
            for text, key in zip(batch.column("data").to_pylist(), batch.column("set_key").to_pylist(), strict=True):
                shingles = shingle_set(text, words)
                if _set_key(shingles) == key:  # another text may carry the same doc_id
                    keys.append(key)
                    sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(sets, pa.list_(pa.int64()))], names=["set_key", "shingles"]
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"))
    return texts.join(wanted, "doc_id").mapInArrow(read, "set_key binary, shingles array<long>")


def _confirmed(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between queries and members of the same group, on full sets.

    ``members`` has ``group``, ``set_key`` and ``query`` (whether the row is
    compared with all rows of its group, or only with the queries). Groups are
    cut into blocks of bounded size; a block of members meets each block of
    queries in one task, which keeps the queries in memory, streams the members
    past them and returns the links alone.
    """
    sizes = members.groupBy("group").agg(
        F.ceil(F.count_if("query") / QUERY_BLOCK).alias("query_blocks"),
        F.ceil(F.count("*") / MEMBER_BLOCK).alias("member_blocks"),
    )
    dealt = members.join(sizes, "group")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("set_key"), F.col(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    queries = dealt.where("query").select(
        "group", "set_key", F.lit(0).alias("role"), block("query_blocks").alias("q"), every("member_blocks").alias("m")
    )
    others = dealt.select(
        "group", "set_key", F.lit(1).alias("role"), every("query_blocks").alias("q"), block("member_blocks").alias("m")
    )
    rows = queries.unionByName(others).join(sets, "set_key")
    order = ["group", "q", "m", "role"]
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "group", "q", "m").sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, keys, sets_of, joined = None, [], [], None
        for batch in batches:
            left, right = [], []
            shingles = batch.column("shingles")
            ends = shingles.offsets.to_numpy()
            flat = shingles.values.to_numpy(zero_copy_only=False).view(np.uint64)
            columns = [batch.column(c).to_pylist() for c in (*order, "set_key")]
            for row, (*place, role, key) in enumerate(zip(*columns, strict=True)):
                own = flat[ends[row] : ends[row + 1]]
                if place != task:
                    task, keys, sets_of, joined = place, [], [], None
                if role == 0:
                    keys.append(key)
                    sets_of.append(own.copy())
                    continue
                if not keys:
                    continue
                if joined is None:
                    lengths = np.array([len(s) for s in sets_of])
                    joined = np.concatenate(sets_of), np.cumsum(lengths) - lengths, lengths
                pool, starts, lengths = joined
                at = np.minimum(np.searchsorted(own, pool), len(own) - 1)
                common = np.add.reduceat((own[at] == pool).astype(np.int64), starts)
                for found in np.flatnonzero(100 * common >= percent * (lengths + len(own) - common)):
                    if keys[found] != key:
                        left.append(keys[found])
                        right.append(key)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["a", "b"])

    return rows.select(*order, "set_key", "shingles").mapInArrow(compare, "a binary, b binary")


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, keyed: bool = False
) -> DataFrame:
    """Group documents linked by a shingle-set similarity of at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id reachable over links, itself included) and ``kept``
    (whether it is that document).

    Texts without words, null texts among them, link with nothing. Rows with a
    null doc_id link with nothing, have a null component_id and are kept. Rows
    that repeat a doc_id each get a row, judged by its own text. Only ``doc_id`` and ``text`` are read,
    so further columns may have any names.

    ``keyed`` adds what tells rows of one doc_id apart: ``text_key``, the
    ``xxhash64`` of the text, and ``part``, which only linked texts share (null
    for texts that link with nothing because they have no words or no doc_id).

    Equal sets count once, however many copies there are. Each set is first
    compared with the set it shares most buckets with among the smallest of
    each bucket. What still lies in different components of one bucket is then
    compared in full, so no link between bucket neighbours is lost and no
    bucket is expanded into pairs.
    """
    bound_batches(docs.sparkSession)
    sketches = staged(_sketches(docs, words, keyed), "sketches")
    named = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = named.groupBy("set_key").agg(F.min(F.struct("doc_id", "buckets")).alias("first"))
    placed = classes.select("set_key", F.col("first.doc_id").alias("doc_id"), F.explode("first.buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.count("*").alias("n"))
    members = staged(placed.join(shared.where("n > 1").select("bucket", "low"), "bucket"), "buckets")
    wanted = members.select("doc_id", "set_key").distinct()
    sets = staged(_shingle_sets(docs, wanted, words), "sets")

    votes = members.where("doc_id <> low").groupBy("set_key", "low").agg(F.count("*").alias("n"))
    nearest = votes.groupBy("set_key").agg(F.max(F.struct("n", (-F.col("low")).alias("back"))).alias("best"))
    nearest = nearest.select((-F.col("best.back")).alias("group"), "set_key", F.lit(False).alias("query"))
    centres = wanted.join(nearest.select(F.col("group").alias("doc_id")).distinct(), "doc_id")
    centres = centres.select(F.col("doc_id").alias("group"), "set_key", F.lit(True).alias("query"))
    links = staged(_confirmed(nearest.unionByName(centres), sets, percent), "links")

    parts = connected_components(links).withColumnRenamed("node", "set_key")
    members = members.join(parts, "set_key", "left").select(
        "bucket", "set_key", F.coalesce("component", "set_key").alias("part")
    )
    open_buckets = members.groupBy("bucket").agg(F.min("part").alias("group"), F.max("part").alias("last"))
    rest = members.join(open_buckets.where("group <> last").select("bucket", "group"), "bucket")
    rest = rest.select("group", "set_key", (F.col("part") != F.col("group")).alias("query")).distinct()
    links = links.unionByName(_confirmed(rest, sets, percent))

    parts = connected_components(links).withColumnRenamed("node", "set_key")
    grouped = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).join(parts, "set_key", "left")
    grouped = grouped.select("set_key", "doc_id", F.coalesce("component", "set_key").alias("part"))
    lowest = grouped.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(lowest, "part").select("set_key", "component_id", *(["part"] if keyed else []))
    result = sketches.drop("buckets").join(staged(found, "components"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"), *(["text_key", "part"] if keyed else []),
    )
