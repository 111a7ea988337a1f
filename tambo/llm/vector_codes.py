"""Vector compression with codebooks learned by dual-tree Lloyd rounds.

A vector is cut into parts, and each part is replaced by the number of the nearest
entry of its codebook. Both the parts of a block and the entries of a codebook are
sorted into trees of boxes. Walking both trees together, a pair of boxes is dropped once
another box of entries is nearer for certain. Where one entry is left for a whole box
of parts, the box's cached sum and count go to it at once; in the boxes that stay
uncertain every part is compared with the entries left. All numbers are whole, so the
result doesn't depend on how rows are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tambo.llm.staging import staged
from tambo.llm.whole_vectors import can_be_whole, exact_type, whole

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LEAF_ROWS = 32


class BoxTree:
    """Rows sorted into a balanced tree; the boxes of a level are consecutive runs of rows."""

    def __init__(self, rows: np.ndarray, leaf_rows: int) -> None:
        self.depth = max(0, int(np.log2(len(rows) / leaf_rows)))  # so no leaf has fewer rows, or twice as many
        self.edges = np.linspace(0, len(rows), 2**self.depth + 1).astype(int)
        self.order = np.arange(len(rows))
        for level in range(self.depth):
            step = 2 ** (self.depth - level)
            for node in range(0, 2**self.depth, step):
                low, middle, high = self.edges[[node, node + step // 2, node + step]]
                run = self.order[low:high]
                values = rows[run]
                widest = (values.max(axis=0) - values.min(axis=0)).argmax()
                self.order[low:high] = run[np.argpartition(values[:, widest], middle - low)]
        self.rows = rows[self.order]
        starts = [self.edges[: -1 : 2 ** (self.depth - level)] for level in range(self.depth + 1)]
        self.lows = [np.minimum.reduceat(self.rows, s) for s in starts]
        self.highs = [np.maximum.reduceat(self.rows, s) for s in starts]
        self.sums = [np.add.reduceat(self.rows, s) for s in starts]

    def run(self, level: int, node: int) -> slice:
        step = 2 ** (self.depth - level)
        return slice(self.edges[node * step], self.edges[(node + 1) * step])


@dataclass
class Assigned:
    """Rows ``run`` of a tree with their entry: one number for a whole box with its ``total``, else one for each row."""

    run: slice
    entry: np.ndarray | int
    total: np.ndarray | None = None


def nearest_entries(parts: BoxTree, entries: BoxTree) -> Iterator[Assigned]:
    """Every row of ``parts`` once, with its nearest entry; of equally near ones the first."""
    kind = exact_type(parts.rows, entries.rows)
    points, centres = parts.rows.astype(kind), entries.rows.astype(kind)
    squares = (centres * centres).sum(axis=1)
    boxes, rivals = np.zeros(1, dtype=int), np.zeros(1, dtype=int)
    for step in range(max(parts.depth, entries.depth) + 1):
        if not len(boxes):
            return
        if step:
            if step <= parts.depth:
                boxes, rivals = np.concatenate([2 * boxes, 2 * boxes + 1]), np.tile(rivals, 2)
            if step <= entries.depth:
                boxes, rivals = np.tile(boxes, 2), np.concatenate([2 * rivals, 2 * rivals + 1])
        level, rival_level = min(step, parts.depth), min(step, entries.depth)
        above = parts.lows[level][boxes] - entries.highs[rival_level][rivals]
        below = entries.lows[rival_level][rivals] - parts.highs[level][boxes]
        gap = np.maximum(np.maximum(above, below), 0).astype(kind)
        reach = np.maximum(np.abs(above), np.abs(below)).astype(kind)
        least, most = (gap * gap).sum(axis=1), (reach * reach).sum(axis=1)
        limit = np.full(2**level, most.max())
        np.minimum.at(limit, boxes, most)
        near = least <= limit[boxes]
        boxes, rivals = boxes[near], rivals[near]
        if rival_level == entries.depth:
            alone = (np.bincount(boxes, minlength=2**level)[boxes] == 1) & (np.diff(entries.edges)[rivals] == 1)
            for box, rival in zip(boxes[alone], rivals[alone], strict=True):
                yield Assigned(parts.run(level, box), int(entries.order[entries.edges[rival]]), parts.sums[level][box])
            boxes, rivals = boxes[~alone], rivals[~alone]
    by_box = np.argsort(boxes, kind="stable")
    boxes, rivals = boxes[by_box], rivals[by_box]
    starts = np.flatnonzero(np.diff(boxes, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(boxes)], strict=True):
        run = parts.run(parts.depth, boxes[start])
        left = np.union1d(entries.edges[rivals[start:end]], entries.edges[rivals[start:end] + 1] - 1)  # one or two each
        left = left[np.argsort(entries.order[left])]
        distances = squares[left] - 2 * (points[run] @ centres[left].T)
        yield Assigned(run, entries.order[left][distances.argmin(axis=1)])


def entry_totals(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """For each entry the sum of the parts nearest to it, with their number as a last column."""
    totals = np.zeros((len(codebook), parts.shape[1] + 1), dtype=np.int64)
    tree = BoxTree(parts, LEAF_ROWS)
    for found in nearest_entries(tree, BoxTree(codebook, 1)):
        if found.total is not None:
            totals[found.entry, :-1] += found.total
            totals[found.entry, -1] += found.run.stop - found.run.start
        else:
            np.add.at(totals[:, :-1], found.entry, tree.rows[found.run])
            totals[:, -1] += np.bincount(found.entry, minlength=len(codebook))
    return totals


def entry_numbers(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """The number of the nearest entry for each part."""
    numbers = np.empty(len(parts), dtype=np.int64)
    tree = BoxTree(parts, LEAF_ROWS)
    for found in nearest_entries(tree, BoxTree(codebook, 1)):
        numbers[tree.order[found.run]] = found.entry
    return numbers


def _parts(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The parts of a batch's vectors by part, row and component."""
    flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return whole(flat, SCALE).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2)


def _learned(vectors: DataFrame, width: int, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the floored mean of its parts."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                totals += [entry_totals(p, c) for p, c in zip(_parts(batch, width), codebooks, strict=True)]
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(totals.ravel()[cells])], ["cell", "total"])

    sums = vectors.select("embedding").mapInArrow(summed, "cell long, total long").groupBy("cell").agg(F.sum("total"))
    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    for cell, total in sums.collect():  # at most one row for each number in the codebooks
        totals.ravel()[cell] = total
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a short ``code`` and its ``error`` in place of ``embedding``, and the codebooks.

    The codebooks start as the parts of the 256 rows with the smallest ``vec_id`` (all rows, if
    fewer; rows without an id never start an entry) and are refined in four rounds; an entry
    that no part is nearest to stays. ``code`` holds one entry number for each of the four
    parts, two hex digits each; ``error`` is the exact squared distance in units of 1/1024.
    Codebooks are whole numbers by part, entry and component. All other columns are kept; columns
    named ``code`` or ``error`` are replaced.

    Vectors that are null, empty, hold null or non-finite components or are too large for exact
    64-bit distances are dropped, as are those of another length than the first row's, or whose
    length isn't a multiple of four. Without any vector the result is empty, with codebooks
    without entries.
    """
    usable = vectors.drop("code", "error").where(can_be_whole("embedding", SCALE) & (F.size("embedding") % PARTS == 0))
    first = usable.where("vec_id IS NOT NULL").select("vec_id", "embedding").orderBy("vec_id", "embedding")
    starts = [row.embedding for row in first.limit(ENTRIES).collect()]
    width = len(starts[0]) if starts else 0
    starts = [s for s in starts if len(s) == width]
    rows = whole(np.array(starts), SCALE).reshape(len(starts), PARTS, width // PARTS)
    codebooks = rows.transpose(1, 0, 2)
    usable = staged(usable.where(F.size("embedding") == width if starts else F.lit(False)), "vectors")
    for _ in range(ROUNDS if starts else 0):
        codebooks = _learned(usable, width, codebooks)
    kept = [name for name in usable.columns if name != "embedding"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = _parts(batch, width)
                numbers = np.array([entry_numbers(p, c) for p, c in zip(parts, codebooks, strict=True)])
                misses = parts - np.array([c[n] for c, n in zip(codebooks, numbers, strict=True)])
                codes = [row.tobytes().hex() for row in np.ascontiguousarray(numbers.T.astype(np.uint8))]
                columns = [batch.column(name) for name in kept]
                columns += [pa.array(codes, pa.string()), pa.array((misses * misses).sum(axis=(0, 2)))]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    schema = StructType([usable.schema[name] for name in kept]).add("code", StringType()).add("error", LongType())
    return usable.mapInArrow(coded, schema), codebooks
