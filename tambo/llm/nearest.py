"""Approximate nearest vectors by collision-counting hashing.

Vectors are projected on random lines. A block of vectors keeps one sorted array
per line. A query opens a window around its own projection on every line and
widens all windows step by step (virtual rehashing: no table is built anew). A
vector that has fallen into enough windows is a candidate, and candidates are
verified with their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 64
COLLISION_SHARE = 0.55
FIRST_WIDTH = 0.5
WIDENING = 1.15
VERIFIED_SHARE = 0.3  # widening stops once this share of a block is verified,
VERIFIED_LEAST = 1_000  # and at least so many of its rows besides those asked for
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 1_024


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.stack(rows.to_numpy()).astype(np.float64)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest  # squares of very large or small components stay in range
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


class SortedProjections:
    """The index of one block: for each line, projections in order and the rows they belong to."""

    def __init__(self, units: np.ndarray) -> None:
        self.lines = np.random.default_rng(10).standard_normal((units.shape[1], LINES))
        projected = (units @ self.lines).T
        self.rows = np.argsort(projected, axis=1, kind="stable")
        self.values = np.take_along_axis(projected, self.rows, axis=1)

    def candidates(self, unit: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that share enough windows with the query, once at least ``wanted`` do."""
        count = self.rows.shape[1]
        target = min(count, wanted + VERIFIED_LEAST + int(VERIFIED_SHARE * count))
        centre = unit @ self.lines
        hits = np.zeros(count, dtype=np.int64)
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(self.values, centre, strict=True)])
        width = FIRST_WIDTH
        while True:
            new_low = np.array([np.searchsorted(v, c - width) for v, c in zip(self.values, centre, strict=True)])
            new_high = np.array([np.searchsorted(v, c + width, "right") for v, c in zip(self.values, centre, strict=True)])
            opened = [r[a:b] for r, a, b in zip(self.rows, new_low, low, strict=True)]
            opened += [r[a:b] for r, a, b in zip(self.rows, high, new_high, strict=True)]
            hits += np.bincount(np.concatenate(opened), minlength=count)
            found = np.flatnonzero(hits >= COLLISION_SHARE * LINES)
            if len(found) >= target:
                return found
            low, high, width = new_low, new_high, width * WIDENING


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine found for each query.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (exact cosine in double
    precision), nearest first, ties to the smaller vec_id. Rows that carry the
    query's own id are no candidates. Vectors that are null, zero or hold null
    or non-finite components, rows without an id and vectors of another length
    than the query's take no part. Of queries that repeat an id one is asked;
    candidates that repeat an id each count.

    Vectors and queries are cut into blocks of bounded size, and each pair of
    blocks is one group, so no task holds more than one block of either.
    """
    def valid(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(usable("embedding") & F.col("vec_id").isNotNull())

    asked = valid(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    stored = valid(vectors)
    query_blocks, vector_blocks = -(-asked.count() // QUERY_BLOCK) or 1, -(-stored.count() // VECTOR_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select(
            "vec_id", "embedding", F.size("embedding").alias("dimension"),
            F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        def found() -> Iterator[pd.DataFrame]:
            if len(asked) and len(stored):
                ids = stored["vec_id"].to_numpy()
                raw, norms = _unit(stored["embedding"])
                index = SortedProjections(raw / norms[:, None])
                query_raw, query_norms = _unit(asked["embedding"])
                for query, vector, norm in zip(asked["vec_id"], query_raw, query_norms, strict=True):
                    rows = index.candidates(vector / norm, k + int((ids == query).sum()))
                    rows = rows[ids[rows] != query]
                    score = (raw[rows] * vector).sum(axis=1) / (norms[rows] * norm)
                    best = np.lexsort((ids[rows], -score))[:k]
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[rows][best], "score": score[best]})

        parts = list(found())
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["dimension", "query_block", "vector_block"]
    left = dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    right = dealt(stored, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    pairs = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
