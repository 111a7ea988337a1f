import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tambo.llm.nearest import nearest_vectors
from tambo.llm.packing import best_fit, exchange_pieces, pack, packed_documents


def test_packed_pieces_hold_the_tokenizer_ids(documents, odd_rows):
    rows = [*odd_rows, (200, "a  b \n\n c<|endoftext|>d　e's 12"), (201, "é" * 5000)]
    found = packed_documents(documents(rows)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        start, end, piece = 0, len(ids) % 2048 or 2048, 0
        while start < len(ids):
            expected[doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())] += 1
            start, end, piece = end, end + 2048, piece + 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    ends = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packed_documents(documents([])).collect() == []


def test_exchanges_empty_sequences():
    lengths = [6, 6, 5, 5, 4, 4]  # best fit needs four sequences of 10 for [6,4] [6,4] [5,5] at worst order
    apart = [[i] for i in range(6)]
    packed = exchange_pieces(apart, lengths, 10)
    assert len(packed) == 3
    rng = random.Random(2)
    lengths = [rng.randrange(300, 1400) for _ in range(3000)]
    first = best_fit(lengths, 2048)
    better = exchange_pieces([list(b) for b in first], lengths, 2048)
    assert sorted(i for b in better for i in b) == list(range(3000))
    assert max(sum(lengths[i] for i in b) for b in better) <= 2048
    assert len(better) <= len(first)


def test_sequences_of_small_sets_are_as_few_as_possible():
    def fewest(left, rooms):
        """The least number of sequences, by trying every place for every piece."""
        if not left:
            return len(rooms)
        tried = {room: n for n, room in enumerate(rooms) if room >= left[0]}
        options = [fewest(left[1:], [r - left[0] * (i == n) for i, r in enumerate(rooms)]) for n in tried.values()]
        return min([*options, fewest(left[1:], [*rooms, 20 - left[0]])])

    rng = random.Random(4)
    more = 0
    for _ in range(60):
        lengths = [rng.randrange(2, 14) for _ in range(8)]
        found = exchange_pieces(best_fit(lengths, 20), lengths, 20)
        assert sorted(i for b in found for i in b) == list(range(8))
        assert max(sum(lengths[i] for i in b) for b in found) <= 20
        more += len(found) - fewest(sorted(lengths, reverse=True), [])
    assert 0 <= more <= 2


def test_equal_pieces_are_spread_over_groups(spark):
    pieces = spark.range(100_000).selectExpr("CAST(NULL AS LONG) AS doc_id", "7L AS length")
    found = pack(pieces).selectExpr("sequence_id >> 32 AS packed_together", "sequence_id", "offset")
    assert found.distinct().count() == 100_000
    assert found.groupBy("packed_together").count().agg({"count": "max"}).first()[0] < 25_000


def test_nearest_vectors_equal_brute_force_on_small_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = [(n, rng.standard_normal(12).tolist()) for n in range(300)]
    vectors += [(300 + n, vectors[7][1]) for n in range(12)]  # ties
    odd = [(400, None), (401, [0.0] * 12), (402, [float("nan")] * 12), (403, [None] * 12), (None, vectors[3][1]),
           (404, [1.0, 2.0]), (405, []), (50, vectors[50][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = nearest_vectors(table.where("vec_id % 50 = 0 OR vec_id = 7"), table, k=5).collect()
    ids = np.array([i for i, _ in vectors])
    units = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    for query in (0, 7, 50, 100, 150, 200, 250, 300):
        score = np.round(units @ units[query], 12)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != query][:5]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r.vec_id for r in got] == ids[order].tolist()
        assert np.allclose([r.score for r in got], score[order])
    assert len(found) == 40
    assert nearest_vectors(table.limit(0), table, k=5).collect() == []
