import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, `group` string, score int, seed int, words int"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) rows, with further columns whose names operators use themselves."""
    return lambda rows: spark.createDataFrame([(i, t, None, "x", 1, 2, 3) for i, t in rows], DOC_SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Invented texts: near and exact copies, shared passages, nulls, empty and very long texts, repeated ids."""
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(400)]

    def text(size):
        return [rng.choice(vocabulary) for _ in range(size)]

    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (None, "one two"), (7, "\x1c  x")]
    base = text(60)
    for number in range(10, 40):
        copy = list(base)
        for _ in range(rng.randrange(0, 8)):
            copy[rng.randrange(60)] = rng.choice(vocabulary)
        rows.append((number, " ".join(copy)))
    passage = text(20)
    rows += [(n, " ".join(text(15) + passage + text(n - 40))) for n in range(50, 70)]
    rows += [(80, " ".join(base)), (80, " ".join(base)), (80, " ".join(text(30) + passage)), (None, " ".join(base))]
    rows += [(90, " ".join(text(30_000))), (91, "a " * 500), (92, "a " * 400)]
    return rows
