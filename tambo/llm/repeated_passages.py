"""Removal of word passages that an earlier document already holds.

A passage repeats where the suffix trees of two documents share a branch of at
least ``length`` words. No tree over all texts is built. Suffixes are grouped by
a prefix, each group is small enough to be read as a stream, and its subtree is
kept only down to the depth that matters: a branch at that depth with leaves in
several documents is a repeat.

Prefixes vary in length. One of ``PREFIX_WORDS`` words is enough for most
groups. A prefix that would crowd a task is lengthened to the whole passage, and
of equal passages under it only the smallest doc_id of each batch of documents
is sent on; the others are known to be repeats where they are read.

Not every suffix is sent to a group. Of the prefixes inside a passage only the
one with the smallest fingerprint is used, which equal passages choose alike.
It carries the branches of all passages that chose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches, staged
from tambo.llm.words import mixed, sequence_fingerprints, word_fingerprints

PASSAGE_WORDS = 13
PREFIX_WORDS = 5
# A prefix crowds a task if it holds this part of the rows of an average task, and at least CROWD_ROWS.
CROWD_SHARE = 0.25
CROWD_ROWS = 1000
KNOWN = -1  # depth of rows whose passages are all known to be repeats


def _branch_codes(passages: np.ndarray) -> np.ndarray:
    """32-bit codes of passages; they are compared only below a common 64-bit prefix."""
    return passages.view(np.int64).astype(np.int32)


def _chosen_prefixes(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefixes that passages choose, the first passage of each run that chose one, and how deep it stands there."""
    grams = sequence_fingerprints(words, PREFIX_WORDS)
    chosen = np.lib.stride_tricks.sliding_window_view(grams, length - PREFIX_WORDS + 1).argmin(axis=1)
    chosen += np.arange(len(chosen))
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    return grams[chosen[first]], first, chosen[first] - first


def _crowded_prefixes(texts: DataFrame, length: int) -> np.ndarray:
    """Sorted prefixes that would crowd a task; never more than shuffle partitions / ``CROWD_SHARE``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (word_fingerprints(text) for text in batch.column("data").to_pylist())
            found = [_chosen_prefixes(w, length)[0] for w in words if len(w) >= length]
            if found:
                prefixes, n = np.unique(np.concatenate(found), return_counts=True)
                often = n > 1
                keys = pa.array([None, *prefixes[often].view(np.int64).tolist()], pa.int64())
                yield pa.RecordBatch.from_arrays([keys, pa.array([n.sum(), *n[often]], pa.int64())], names=["prefix", "n"])

    counts = texts.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    counts = staged(counts.where((F.col("n") >= CROWD_ROWS) | F.col("prefix").isNull()), "prefixes")
    total = counts.where("prefix IS NULL").agg(F.sum("n")).first()[0] or 0
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crowded = counts.where(F.col("prefix").isNotNull() & (F.col("n") > CROWD_SHARE * total / parts)).select("prefix")
    return np.sort(np.array([row.prefix for row in crowded.collect()], dtype=np.int64).view(np.uint64))


def _lengthened(
    crowded: np.ndarray, prefixes: np.ndarray, ids: np.ndarray, firsts: np.ndarray, depths: np.ndarray,
    counts: np.ndarray, passages: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """The same rows with crowded prefixes made as long as a passage, or marked ``KNOWN`` if a repeat of this batch."""
    long = np.isin(prefixes, crowded)
    if not long.any():
        return prefixes, ids, firsts, depths, counts, passages
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    under = np.flatnonzero(long[row])
    order = under[np.lexsort((ids[row[under]], passages[under]))]
    new = np.diff(passages[order], prepend=~passages[order[:1]]) != 0
    smallest = ids[row[order]][new][np.cumsum(new) - 1]
    known = long.copy()
    known[row[order[ids[row[order]] == smallest]]] = False
    depths[known] = KNOWN
    prefixes[known] = mixed(ids[known].view(np.uint64) + firsts[known].astype(np.uint64))
    long &= ~known
    alone = np.flatnonzero(long[row])
    return (
        np.concatenate([prefixes[~long], passages[alone]]),
        np.concatenate([ids[~long], ids[row[alone]]]),
        np.concatenate([firsts[~long], firsts[row[alone]] + place[alone]]),
        np.concatenate([depths[~long], np.zeros(len(alone), dtype=depths.dtype)]),
        np.concatenate([counts[~long], np.ones(len(alone), dtype=counts.dtype)]),
        np.concatenate([passages[~long[row]], passages[alone]]),
    )


def _suffix_groups(docs: DataFrame, length: int) -> DataFrame:
    """One row per chosen prefix: where it stands, and the branches of the passages around it."""
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("data"))
    crowded = _crowded_prefixes(texts, length)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data")), strict=True):
                words = word_fingerprints(text)
                if len(words) < length:
                    continue
                prefixes, first, depth = _chosen_prefixes(words, length)
                passages = sequence_fingerprints(words, length)
                ids = np.full(len(first), doc_id, dtype=np.int64)
                found.append((prefixes, ids, first, depth, np.diff(first, append=len(passages)), passages))
            if found:
                columns = (np.concatenate(c) for c in zip(*found, strict=True))
                prefixes, ids, firsts, depths, counts, passages = _lengthened(crowded, *columns)
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                branches = pa.ListArray.from_arrays(pa.array(ends), pa.array(_branch_codes(passages)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prefixes.view(np.int64)), pa.array(ids), pa.array(firsts.astype(np.int32)),
                     pa.array(depths.astype(np.int32)), branches],
                    names=["prefix", "doc_id", "first", "depth", "branches"],
                )

    return texts.mapInArrow(read, "prefix long, doc_id long, first int, depth int, branches array<int>")


def _repeats(groups: DataFrame) -> DataFrame:
    """Passages (doc_id, first words, branches) whose branch has a leaf in a smaller doc_id."""
    parts = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = groups.repartition(parts, "prefix").sortWithinPartitions("prefix", "doc_id")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leaves = None, {}
        for batch in batches:
            prefix = batch.column("prefix").to_numpy()
            same = prefix[1:] == prefix[:-1]
            shared = np.concatenate([[True], same]) | np.concatenate([same, [True]])
            shared |= batch.column("depth").to_numpy() == KNOWN
            rows = np.flatnonzero(shared)  # other prefixes stand in one document alone
            held = batch.take(pa.array(rows))
            found = []
            for key, doc_id, first, depth, branches in zip(*(c.to_pylist() for c in held.columns), strict=True):
                if depth == KNOWN:
                    found.append((doc_id, range(first, first + len(branches)), branches))
                    continue
                if key != last:
                    last, leaves = key, {}
                repeated = [
                    (first + at, branch) for at, branch in enumerate(branches)
                    if leaves.setdefault((at - depth, branch), doc_id) < doc_id
                ]
                if repeated:
                    found.append((doc_id, *zip(*repeated, strict=True)))
            ids, firsts, codes = zip(*found, strict=True) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(firsts, pa.list_(pa.int32())), pa.array(codes, pa.list_(pa.int32()))],
                names=["doc_id", "firsts", "codes"],
            )

    return ordered.mapInArrow(walk, "doc_id long, firsts array<int>, codes array<int>")


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Every document without the words that repeat a passage of a smaller doc_id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words
    joined by one space) per row. A passage is ``length`` consecutive words;
    passages are judged on the input, so removals do not depend on each other.

    A null text counts as empty. Texts shorter than a passage lose nothing, nor
    do rows without a doc_id. Rows that repeat a doc_id are judged one by one
    and never against each other. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    repeats = staged(_repeats(_suffix_groups(docs, length)), "repeats")
    repeats = repeats.groupBy("doc_id").agg(
        F.flatten(F.collect_list("firsts")).alias("firsts"), F.flatten(F.collect_list("codes")).alias("codes")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, firsts, codes in zip(*(batch.column(c).to_pylist() for c in ("data", "firsts", "codes")), strict=True):
                words = (text or b"").split()
                keep = np.ones(len(words), dtype=bool)
                if firsts:
                    own = _branch_codes(sequence_fingerprints(word_fingerprints(text), length))
                    # Another row may carry the same doc_id: only passages that stand here count.
                    here = [at for at, code in zip(firsts, codes, strict=True) if at < len(own) and own[at] == code]
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, here, 1)
                    np.add.at(change, np.array(here, dtype=np.int64) + length, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(keep)]
                sizes.append(len(keep))
                removed.append(len(keep) - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data")).join(repeats, "doc_id", "left")
    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")
