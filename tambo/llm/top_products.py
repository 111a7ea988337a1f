"""Exact search for the largest inner products by pivot-table elimination.

Some vectors of a block serve as pivots. The distances of all others to the pivots
are computed once and kept in a table. With a query's own distances to the pivots
they give the least distance that query and vector can have. As few pivots tell
little about vectors of many dimensions, the bound takes all pivots together: they
span a simplex, the distances fix where a vector stands over it and how high, and
two vectors are at least as far apart as these places. No bound from a single pivot,
``|d(q, p) - d(v, p)|``, is ever larger.

A least distance gives a largest possible product. Vectors are scored in the order of
that bound until it falls below the worst of the best products found, so the result
is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.whole_vectors import can_be_whole, whole

PIVOTS = 56
PIVOT_SAMPLE = 2_048  # rows of a block among which pivots are chosen
LEAST_HEIGHT = 1e-3  # pivots nearer than this share to the span of those before tell nothing new
ROUNDING = 1e-6  # of the largest squares, added to bounds so that rounding never hides a vector
SCORED_AT_ONCE = 256
QUERIES_AT_ONCE = 64
VECTOR_BLOCK = 16_384
QUERY_BLOCK = 16_384


def chosen_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` rows besides a first one, each the farthest from the span of those before."""
    left = sample - sample[0]
    heights = np.sqrt((left * left).sum(axis=1))
    least, chosen = LEAST_HEIGHT * heights.max(), [0]
    while len(chosen) <= min(PIVOTS, sample.shape[1]):
        farthest = int(heights.argmax())
        if heights[farthest] <= least:
            break
        chosen.append(farthest)
        axis = left[farthest] / heights[farthest]
        left = left - np.outer(left @ axis, axis)
        heights = np.sqrt((left * left).sum(axis=1))
    return sample[chosen]


class PivotTable:
    """The vectors of one block with their places over the simplex of its pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        step = -(-len(vectors) // PIVOT_SAMPLE)
        self.pivots = chosen_pivots(vectors[::step].astype(np.float64))
        edges = self.pivots[1:] - self.pivots[0]
        self.corner = np.linalg.cholesky(edges @ edges.T)
        self.edge_squares = (edges * edges).sum(axis=1)
        self.places, self.rests = self.placed(vectors)
        self.scored = 0

    def placed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places over the simplex, height last, and what their squares lack to a vector's own."""
        rows = vectors.astype(np.float64)
        squares = (rows * rows).sum(axis=1)
        distances = squares[:, None] + (self.pivots * self.pivots).sum(axis=1) - 2 * rows @ self.pivots.T
        along = (distances[:, :1] + self.edge_squares - distances[:, 1:]) / 2
        places = np.linalg.solve(self.corner, along.T).T
        height = np.sqrt(np.maximum(distances[:, 0] - (places * places).sum(axis=1), 0))
        return np.column_stack([places, height]), (squares - distances[:, 0]) / 2 + ROUNDING * (squares + distances[:, 0])

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's id with the ids and products of its ``k`` best vectors here, itself left out."""
        places, rests = self.placed(queries)
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            bounds = places[part] @ self.places.T + rests[part, None] + self.rests + 1
            for query_id, query, bound in zip(query_ids[part], queries[part], bounds, strict=True):
                bound[self.ids == query_id] = -np.inf
                yield query_id, *self.descend(query, bound, k)

    def descend(self, query: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Score vectors from the largest bound down until no other can be among the best ``k``."""
        first = np.argpartition(-bound, min(2 * k, len(bound) - 1))[: 2 * k]
        first = first[bound[first] > -np.inf]
        scores = self.vectors[first] @ query
        worst = np.sort(scores)[-k] if len(scores) >= k else -np.inf
        open_rows = np.flatnonzero((bound >= worst) & (bound > -np.inf))
        open_rows = np.setdiff1d(open_rows, first, assume_unique=True)
        open_rows = open_rows[np.argsort(-bound[open_rows], kind="stable")]
        rows = first
        for start in range(0, len(open_rows), SCORED_AT_ONCE):
            if bound[open_rows[start]] < worst:
                break
            more = open_rows[start : start + SCORED_AT_ONCE]
            rows, scores = np.append(rows, more), np.append(scores, self.vectors[more] @ query)
            order = np.lexsort((self.ids[rows], -scores))[:k]
            self.scored += len(more)
            rows, scores = rows[order], scores[order]
            worst = scores[-1] if len(scores) == k else -np.inf
        self.scored += len(first)
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]


def largest_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both tables have ``vec_id`` and ``embedding``; each component x counts as
    floor(``scale`` * x). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``
    (long), highest first, ties to the smaller vec_id; fewer rows where there are fewer
    candidates. Rows with the query's own id are no candidates. Vectors that are null, empty,
    hold null or non-finite components or are too large for exact 64-bit products, rows without
    an id and vectors of another length than the query's take no part. Of queries that repeat an
    id one is asked; candidates that repeat an id each count.

    Vectors and queries are cut into blocks of bounded size; a task holds one block of each.
    """

    def valid(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(can_be_whole("embedding", scale) & F.col("vec_id").isNotNull())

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
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(stored):
            table = PivotTable(stored["vec_id"].to_numpy(), whole(np.stack(stored["embedding"].to_numpy()), scale))
            asked_vectors = whole(np.stack(asked["embedding"].to_numpy()), scale)
            for query_id, ids, scores in table.best(asked["vec_id"].to_numpy(), asked_vectors, k):
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    keys = ["dimension", "query_block", "vector_block"]
    left = dealt(asked, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    right = dealt(stored, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    pairs = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
