import random

from tambo.llm.decontaminate import benchmark_overlaps
from tambo.llm.repeated_passages import _crowded_prefixes, remove_repeated_passages


def brute_force(rows, length=13):
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in texts:
        for at in range(len(words) - length + 1):
            if i is not None:
                key = tuple(words[at : at + length])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - length + 1):
            if i is not None and first[tuple(words[at : at + length])] < i:
                gone |= set(range(at, at + length))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        expected.append((i, len(words), len(gone), kept))
    return expected


def test_removal_equals_brute_force(documents, odd_rows):
    found = remove_repeated_passages(documents(odd_rows)).collect()
    expected = brute_force(odd_rows)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(row[2] for row in expected)


def test_lines_in_most_documents_are_split_over_tasks(documents):
    rng = random.Random(3)
    line = [f"l{n}" for n in range(16)]
    rows = []
    for number in range(2500):
        own = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(12))]
        # Some texts change the line's end, so that one frequent prefix leads to several passages.
        rows.append((number // 2 * 2, " ".join(own + line[: rng.choice((16, 16, 9))] + own[::-1])))
    docs = documents(rows)
    assert len(_crowded_prefixes(docs.selectExpr("doc_id", "cast(text AS binary) AS data"), 13)) > 0
    found = remove_repeated_passages(docs.repartition(6)).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows))


def test_benchmark_passages_are_found_despite_replaced_words(spark, documents):
    item = [f"q{n}" for n in range(40)]
    replaced = [w if n % 9 else "other" for n, w in enumerate(item)]
    noise = [f"n{n}" for n in range(50)]
    docs = documents([
        (1, " ".join(noise + item + noise)), (2, " ".join(noise + replaced).upper()), (3, " ".join(noise)),
        (4, " ".join(noise + item[10:30])), (5, " ".join(noise + item[:6])), (6, None), (None, " ".join(item)),
        (7, "s1 s2 s3 s4 s5 s6"), (7, "nothing here"),
    ])
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, "s1 s2 s3 s4 s5 s6"), (3, None), (4, ""), (5, "n1 n2"), (None, " ".join(noise))],
        "item_id long, text string",
    )
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 1), (7, 2)}
    assert (found[1, 1].first_word, found[1, 1].n_words, found[1, 1].n_agreeing) == (50, 40, 40)
    # Replaced words at both ends are no part of the overlap; the three inside it are.
    assert (found[2, 1].first_word, found[2, 1].n_words, found[2, 1].n_agreeing) == (51, 35, 32)
    assert benchmark_overlaps(docs, benchmark.limit(0)).collect() == []
    assert benchmark_overlaps(documents([]), benchmark).collect() == []


def test_every_passage_that_counts_is_found(spark, documents):
    rng = random.Random(5)
    items, docs, expected = [], [], set()
    for number in range(1500):
        item = [f"i{number}w{n}" for n in range(rng.choice((*range(5, 16), *range(16, 31), *range(16, 31))))]
        replaced = set(rng.sample(range(len(item)), rng.randrange(1, 6)))
        text = [f"other{n}" if n in replaced else word for n, word in enumerate(item)]
        items.append((number, " ".join(item)))
        docs.append((number, " ".join(["before"] * 9 + text + ["after"] * 9)))
        least = min(13, -(-80 * len(item) // 100))
        stretches = ((end - begin, sum(n not in replaced for n in range(begin, end)))
                     for begin in range(len(item)) for end in range(begin + 1, len(item) + 1))
        if any(same >= least and 100 * same >= 80 * size for size, same in stretches):
            expected.add((number, number))
    found = benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert all(100 * r.n_agreeing >= 80 * r.n_words for r in found)


def test_no_documents(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_texts_of_one_repeated_word_are_compared(spark, documents):
    """A document and an item that repeat one word thousands of times share millions of pairs of seeds."""
    items = [(1, "la " * 4000), (2, " ".join(f"w{n}" for n in range(20)))]
    docs = [(1, "la " * 16000), (2, "la " * 9 + items[1][1]), (3, "so " * 16000)]
    found = benchmark_overlaps(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_agreeing) for r in found} == {
        (1, 1): (0, 4000, 4000), (2, 2): (9, 20, 20)}
