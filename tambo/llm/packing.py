"""Packing tokenised documents into as few training sequences as possible.

Documents are tokenised and cut in one pass that keeps only lengths and
checksums. Pieces are then dealt by hash into groups of bounded size. Each group
is packed best fit first and improved by local search: underfull sequences
exchange one piece for one, two for one, or move a piece, always towards a
larger sum of squared fills, until sequences empty out.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches, staged

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 20_000
END_OF_TEXT = "<|endoftext|>"
# Split pattern of the byte-level vocabulary. Its look-ahead matters only in
# texts with consecutive white space; without it the same matches are found faster.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
_SPLIT_RUNS, _SPLIT_SINGLE = _SPLIT + r"\s+(?!\S)|\s+", _SPLIT + r"\s+"


def load_encoders(ranks_path: str) -> tuple:
    """Encoders for texts without and with runs of white space, from a file of base64 tokens and ranks."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tuple(
        tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
        for pattern in (_SPLIT_SINGLE, _SPLIT_RUNS)
    )


def token_ids(text: str | None, encoders: tuple) -> list[int]:
    """Ids of a whole text; the end-of-text string is one special token, as in the vocabulary's own tokenizer."""
    text = text or ""
    encoder = encoders[bool(re.search(r"\s\s", text))]
    if END_OF_TEXT in text:
        return encoder.encode(text, allowed_special="all")
    return encoder.encode_ordinary(text)


def tokenised_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids; only longer documents are cut, their first piece taking the remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = load_encoders(ranks_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = np.array([*token_ids(text, encoders), END_ID], dtype="<u4")
                end = len(ids) % capacity or capacity
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest pieces first, each into the fullest sequence that has room; sequences list piece numbers."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has room r
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, into = capacity, len(bins)
            bins.append([])
        bins[into].append(item)
        room -= length
        by_room[room].append(into)
        rooms |= 1 << room
    return bins


def exchange_pieces(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search between underfull sequences; each step raises the sum of squared fills."""
    fill = [sum(lengths[i] for i in items) for items in bins]
    offers: dict[int, dict[int, tuple[int, ...]]] = {}
    sizes = 0  # bit s is set if an underfull sequence offers one or two pieces of total length s

    def parts(items: list[int]) -> dict[int, tuple[int, ...]]:
        """One or two pieces for every total length that a sequence can give."""
        first = {lengths[i]: i for i in reversed(items)}
        last = {lengths[i]: i for i in items}
        twins = {2 * size: (first[size], last[size]) for size in first if first[size] != last[size]}
        pairs = {lengths[a] + lengths[b]: (a, b) for a, b in combinations(first.values(), 2)}
        return twins | pairs | {size: (i,) for size, i in first.items()}

    def publish(b: int, offered: bool) -> None:
        nonlocal sizes
        for size, part in parts(bins[b]).items():
            held = offers.setdefault(size, {})
            if offered:
                held[b] = part
                sizes |= 1 << size
            else:
                held.pop(b, None)
                if not held:
                    sizes &= ~(1 << size)

    def improve(a: int) -> bool:
        room = capacity - fill[a]
        best = None
        for given in [(), *((i,) for i in {lengths[i]: i for i in bins[a]}.values())]:
            own = sum(lengths[i] for i in given)
            if own == fill[a]:
                continue  # to give all for something longer can't raise the sum
            below = sizes & ((1 << (own + room + 1)) - 1)
            while (gain := (size := below.bit_length() - 1) - own) > (best[0] if best else 0):
                found = next(((b, p) for b, p in offers[size].items() if fill[b] < fill[a] + gain), None)
                if found:
                    best = gain, given, *found
                    break
                below ^= 1 << size
        if not best:
            return False
        gain, given, b, taken = best
        publish(b, False)
        bins[a] = [i for i in bins[a] if i not in given] + list(taken)
        bins[b] = [i for i in bins[b] if i not in taken] + list(given)
        fill[a] += gain
        fill[b] -= gain
        publish(b, True)
        return True

    underfull = [b for b in range(len(bins)) if fill[b] < capacity]
    for b in underfull:
        publish(b, True)
    moved = True
    while moved:
        moved = False
        for a in sorted(underfull, key=fill.__getitem__, reverse=True):
            if 0 < fill[a] < capacity:
                publish(a, False)
                while fill[a] < capacity and improve(a):
                    moved = True
                if fill[a] < capacity:
                    publish(a, True)
        underfull = [b for b in underfull if 0 < fill[b] < capacity]
    return [items for items in bins if items]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Places in a sequence are gapless from 0. Any further columns stay as they
    are. An empty table gives an empty result.
    """
    pieces = staged(pieces, "pieces")
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def arrange(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        bins = exchange_pieces(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = int(rows["packing_group"].iloc[0]) << 32
        for number, items in enumerate(bins):
            place = 0
            for item in items:
                sequence[item], offset[item] = first + number, place
                place += lengths[item]
        return rows.drop(columns="packing_group").assign(sequence_id=sequence, offset=offset)

    # The row's place in the written table keeps equal rows from meeting in one group.
    deal = F.xxhash64(*pieces.columns, F.monotonically_increasing_id())
    dealt = pieces.withColumn("packing_group", F.pmod(deal, F.lit(groups)))
    schema = pieces.limit(0).withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return dealt.groupBy("packing_group").applyInPandas(arrange, schema)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack every document; one row per piece.

    A null text counts as empty and gives one piece that holds only the end id.
    Rows that repeat a doc_id, or have none, are documents of their own.
    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds
    ``byte_bpe_50k.tiktoken`` and must be at the same path on every executor.
    """
    bound_batches(docs.sparkSession)
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(tokenised_pieces(docs, ranks_path, capacity), capacity)
