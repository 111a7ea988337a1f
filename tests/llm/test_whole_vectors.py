import hashlib

import numpy as np
import pytest

from tambo.llm import jobs
from tambo.llm.top_products import PivotTable, largest_products
from tambo.llm.vector_codes import BoxTree, compress_vectors, entry_numbers, entry_totals

ODD = [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (403, [float("inf")] * 12), (404, []),
       (405, [3e38] * 12), (None, [0.5] * 12), (406, [1.0, 2.0, 3.0, 4.0])]
SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank int"


def plain_products(ids, vectors, query, k):
    scores = vectors @ vectors[ids == query][0]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return [(int(ids[i]), int(scores[i])) for i in order]


def test_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(n, (rng.standard_normal(12) * 0.3).tolist()) for n in range(300)]
    rows += [(300 + n, rows[7][1]) for n in range(9)] + [(350, [0.0] * 12)]  # ties and a zero vector
    table = spark.createDataFrame([(i, v, 1, "x", 2) for i, v in rows + ODD], SCHEMA)
    found = {}
    for r in largest_products(table.where("vec_id % 50 = 0 OR vec_id = 7"), table, k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array([i for i, _ in rows])
    vectors = np.floor(256 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int)
    for query in (0, 7, 50, 100, 150, 200, 250, 300, 350):
        assert [(i, s) for _, i, s in sorted(found.pop(query))] == plain_products(ids, vectors, query, 5)
    assert found == {}  # the vector of another length is alone, so it finds nothing
    few = table.where("vec_id < 3")
    assert largest_products(few, few, k=5).count() == 6
    assert largest_products(table.limit(0), table, k=5).collect() == []


def test_bounds_spare_most_vectors_and_lose_none():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((5000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.int64)
    ids = np.arange(5000)
    table = PivotTable(ids, vectors)
    for query, found, scores in table.best(ids[:100], vectors[:100], 5):
        assert list(zip(found.tolist(), scores.tolist(), strict=True)) == plain_products(ids, vectors, query, 5)
    assert table.scored < 0.1 * 100 * 5000
    same = PivotTable(ids[:40], np.repeat(vectors[:1], 40, axis=0))
    assert [found.tolist() for _, found, _ in same.best(ids[:2], vectors[[0, 0]], 3)] == [[1, 2, 3], [0, 2, 3]]


def plain_codes(vectors, order, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.floor(1024 * vectors.astype(float)).astype(int).reshape(len(vectors), 4, -1).transpose(1, 0, 2)
    books = [p[order[:entries]].copy() for p in parts]
    for turn in range(rounds + 1):
        distances = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(parts, books, strict=True)]
        nearest = [d.argmin(axis=1) for d in distances]
        if turn < rounds:
            for p, b, n in zip(parts, books, nearest, strict=True):
                for entry in np.unique(n):
                    b[entry] = p[n == entry].sum(axis=0) // (n == entry).sum()
    codes = ["".join(f"{n[i]:02x}" for n in nearest) for i in range(len(vectors))]
    return codes, sum(d.min(axis=1) for d in distances), np.array(books)


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 12))
    rows = [(n, (centres[n % 40] + 0.05 * rng.standard_normal(12)).tolist()) for n in range(900)]
    rows += [(1000 + n, rows[5][1]) for n in range(300)]
    table = spark.createDataFrame([(i, v, i % 3, "x", 2) for i, v in rows] + [(*r, None, "x", 2) for r in ODD[:-2]], SCHEMA)
    coded, codebooks = compress_vectors(table.repartition(5))
    codes, errors, books = plain_codes(np.array([v for _, v in rows], dtype=np.float32), np.arange(len(rows)))
    assert np.array_equal(codebooks, books)
    assert {r.vec_id: (r.code, r.error, r.label, r["rank"]) for r in coded.collect()} == {
        i: (c, e, i % 3, 2) for (i, _), c, e in zip(rows, codes, errors.tolist(), strict=True)
    }
    empty, books = compress_vectors(table.limit(0))
    assert empty.collect() == [] and books.size == 0
    few, books = compress_vectors(table.where("vec_id < 5"))
    assert {r.error for r in few.collect()} == {0} and books.shape == (4, 5, 3)


@pytest.mark.parametrize("entries", [1, 3, 100, 256])
def test_trees_assign_every_part_to_its_nearest_entry(entries):
    rng = np.random.default_rng(entries)
    parts = np.concatenate([rng.integers(-50, 50, (700, 3)), np.repeat([[900, 900, 900]], 300, axis=0)])
    codebook = parts[rng.permutation(len(parts))[:entries]]
    nearest = ((parts[:, None] - codebook) ** 2).sum(axis=2).argmin(axis=1)
    assert np.array_equal(entry_numbers(parts, codebook), nearest)
    totals = entry_totals(parts, codebook)
    assert np.array_equal(totals[:, -1], np.bincount(nearest, minlength=entries))
    assert np.array_equal(totals[:, :-1], [parts[nearest == e].sum(axis=0) for e in range(entries)])
    tree = BoxTree(parts, 32)
    assert np.array_equal(np.sort(tree.order), np.arange(len(parts)))


def test_sample_embeddings_have_the_codes_of_brute_force(spark, sample_dir):
    found = {r.vec_id: r for r in jobs.embedding_codes(spark, sample_dir).collect()}
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").orderBy("vec_id").collect()
    codes, errors, books = plain_codes(np.array([r.embedding for r in rows], dtype=np.float32), np.arange(len(rows)))
    labels = {}
    for row, error in zip(rows, errors.tolist(), strict=True):
        labels[row.label] = labels.get(row.label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    for row, code, error in zip(rows, codes, errors.tolist(), strict=True):
        assert tuple(found[row.vec_id]) == (row.vec_id, code, error, labels[row.label], digest)
    assert len(found) == len(rows)
