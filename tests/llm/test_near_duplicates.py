import random

import numpy as np
import pytest

from tambo.llm.components import connected_components
from tambo.llm.near_dedup import near_duplicates
from tambo.llm.words import word_fingerprints


def components(nodes, linked):
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(documents, odd_rows, size):
    found = near_duplicates(documents(odd_rows), words=size, percent=80).collect()
    sets = [shingles(t, size) if i is not None else set() for i, t in odd_rows]
    rows = range(len(sets))
    linked = [
        (a, b) for a in rows for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    group = components(rows, linked)
    expected = [
        (odd_rows[a][0], min(odd_rows[b][0] for b in rows if group[b] == group[a])) for a in rows if odd_rows[a][0] is not None
    ]
    assert len(found) == len(odd_rows)
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == sorted(expected)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert sorted(r.n_shingles for r in found) == sorted(len(shingles(t, size)) for _, t in odd_rows)


def test_no_documents(documents):
    assert near_duplicates(documents([])).collect() == []


def test_components_of_long_chains_and_hubs(spark):
    rng = random.Random(3)
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 180)] + [(5, 5), (None, 4)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    real = [x for x in links if None not in x and x[0] != x[1]]
    assert {r.node: r.component for r in found.collect()} == components({n for x in real for n in x}, real)


def test_fingerprints_depend_on_the_word_alone():
    long_text = b"alpha beta " * 100_000
    found = word_fingerprints(long_text)
    assert len(found) == 200_000
    assert len(np.unique(found)) == 2
    assert found[0] == word_fingerprints(b"\n alpha")[0]
