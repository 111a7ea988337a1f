"""Benchmark passages in training documents, found by spaced seeds.

A seed is a few words picked by a fixed mask, so a replaced word at an ignored
position leaves it whole. Seeds of documents and benchmark items are joined;
around each common seed the item is laid over the document word by word, and the
overlap counts if enough of its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches, staged
from tambo.llm.words import mixed, word_fingerprints

# Together these hit every passage that counts, wherever its replaced words are, in items of seven words or more.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7), (0, 1, 4, 6, 7), (0, 1, 2, 5, 6))
# Items of five or six words with one replaced may have no five words in such a place.
SHORT_MASKS = ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4))
LEAST_WORDS, SHORT_WORDS = 5, 6
AGREEMENT_PERCENT = 80
PASSAGE_WORDS = 13
FILTER_BITS = 1 << 26  # 8 MB however many benchmark items there are


def _words(text: bytes | None) -> np.ndarray:
    return word_fingerprints(text.lower() if text else None)


def seeds(words: np.ndarray, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Seed fingerprints of all masks, those for short items only if asked, and the word each one starts at."""
    found, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, mask in enumerate(MASKS + SHORT_MASKS if short else MASKS, 1):
        count = len(words) - mask[-1]
        if count > 0:
            seed = np.full(count, number, dtype=np.uint64)
            for offset in mask:
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + count]
            found.append(mixed(seed))
            starts.append(np.arange(count))
    return np.concatenate(found), np.concatenate(starts)


def common_shifts(doc_seeds: np.ndarray, doc_starts: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Each place, once, at which an item laid over a document shares a seed with it.

    ``doc_seeds`` are in ascending order. Places are marked rather than listed, as texts that repeat a word
    thousands of times share millions of pairs of seeds.
    """
    found, starts = seeds(item, len(item) <= SHORT_WORDS)
    first, end = np.searchsorted(doc_seeds, found), np.searchsorted(doc_seeds, found, "right")
    shared = np.flatnonzero(first < end)
    marked = np.zeros(int(doc_starts.max(initial=0)) + len(item) + 1, dtype=bool)
    for low, high, start in zip(first[shared], end[shared], starts[shared], strict=True):
        marked[doc_starts[low:high] - start + len(item)] = True
    return np.flatnonzero(marked) - len(item)


def agreeing_stretch(doc: np.ndarray, item: np.ndarray, shift: int, percent: int, least: int) -> tuple[int, int, int]:
    """First word, length and agreeing words of a stretch of an item laid over a document at ``shift``.

    At least ``percent`` of its words agree. It is the stretch whose agreeing
    words most outweigh the replaced ones. If fewer than ``least`` words agree
    there, it is the stretch with the most agreeing words.
    """
    start = max(0, shift)
    size = min(len(doc), shift + len(item)) - start
    same = doc[start : start + size] == item[start - shift : start - shift + size]
    score = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    low = np.minimum.accumulate(score)
    end = int(np.argmax(score - low))
    begin = int(np.flatnonzero(score[: end + 1] == low[end])[0])
    if same[begin:end].sum() < least:
        # A stretch agrees enough if the score is no lower at its end than at its start.
        begins = np.searchsorted(-low, -score)
        agreeing = np.concatenate([[0], np.cumsum(same)])
        end = int(np.argmax(agreeing - agreeing[begins]))
        begin = int(begins[end])
        while begin < end and not same[begin]:
            begin += 1
    return start + begin, end - begin, int(same[begin:end].sum())


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, percent: int = AGREEMENT_PERCENT, least_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Documents that hold a benchmark item, or a passage of one, with few words replaced.

    One row per document and item: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``n_agreeing`` of the longest overlap. A stretch counts if
    at least ``percent`` of its words agree and ``least_words`` do, or, for
    items too short for that, ``percent`` of the item. Replaced words near the
    ends are left out where the rest still counts. Letter case of A-Z is
    ignored.

    Null or empty texts, items of under five words and rows without an id match
    nothing. Of rows that repeat an id the best overlap is given. Clean
    documents have no row. Other columns are not read.

    Documents are searched through a bit map of benchmark seeds of fixed size.
    It only spares the join most seeds that cannot match: the join decides.
    """
    bound_batches(docs.sparkSession)

    def read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(text) for text in batch.column("data").to_pylist()]
            found = [np.unique(seeds(w, LEAST_WORDS <= len(w) <= SHORT_WORDS)[0]) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array([w.view(np.int64) for w in words], pa.list_(pa.int64())),
                 pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                names=["item_id", "words", "seeds"],
            )

    items = benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("data"))
    items = staged(items.mapInArrow(read_items, "item_id long, words array<long>, seeds array<long>"), "items")
    entries = items.select("item_id", F.explode("seeds").alias("seed"))

    # One 64-bit word of the map per row, so its size depends on FILTER_BITS alone.
    place = F.pmod("seed", F.lit(FILTER_BITS))
    cells = entries.groupBy(F.shiftright(place, 6).alias("cell")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(seed, {FILTER_BITS}) % 64 as int))")).alias("bits")
    )
    bitmap = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for cell, bits in cells.toLocalIterator():
        bitmap[cell] = bits
    known = docs.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))
    short = not items.where(F.size("words").between(LEAST_WORDS, SHORT_WORDS)).isEmpty()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value
        for batch in batches:
            ids, hits = [], []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data")), strict=True):
                found = seeds(_words(text), short)[0]
                spot = found.view(np.int64) % FILTER_BITS
                hit = np.unique(found[np.flatnonzero(bits[spot >> 3] >> (spot & 7).astype(np.uint8) & 1)])
                ids.append(np.full(len(hit), doc_id, dtype=np.int64))
                hits.append(hit.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, hits)], names=["doc_id", "seed"])

    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("data"))
    hits = texts.mapInArrow(search, "doc_id long, seed long").join(entries, "seed")
    laid = hits.select("doc_id", "item_id").distinct()
    laid = staged(laid, "seed-hits").join(items.select("item_id", "words"), "item_id")
    laid = laid.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words")).alias("laid"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, laid in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "data", "laid")), strict=True):
                doc, best = _words(text), {}
                doc_seeds, doc_starts = seeds(doc, short)
                order = np.argsort(doc_seeds)
                doc_seeds, doc_starts = doc_seeds[order], doc_starts[order]
                for one in laid:
                    item = np.array(one["words"], dtype=np.int64).view(np.uint64)
                    least = min(least_words, -(-percent * len(item) // 100))
                    for shift in common_shifts(doc_seeds, doc_starts, item).tolist():
                        first, size, same = agreeing_stretch(doc, item, shift, percent, least)
                        if same >= least:
                            best[one["item_id"]] = max(best.get(one["item_id"], (0,)), (same, -first, size))
                rows += [(doc_id, item_id, -back, size, same) for item_id, (same, back, size) in best.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "item_id", "first_word", "n_words", "n_agreeing"],
            )

    found = texts.join(laid, "doc_id").mapInArrow(
        verify, "doc_id long, item_id long, first_word int, n_words int, n_agreeing int"
    )
    best = found.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_agreeing", (-F.col("first_word")).alias("back"), "n_words")).alias("best")
    )
    return best.select(
        "doc_id", "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.n_agreeing"
    )
