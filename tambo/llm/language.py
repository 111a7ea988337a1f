"""Language identification by error-correcting output codes.

Each language gets a codeword. For every bit of the code one binary classifier
tells from letter n-grams on which side a text lies. The language whose codeword
is nearest, by a loss that grows with how firmly a classifier disagrees, is
chosen, so single wrong bits are corrected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches

UNKNOWN = "und"
FEATURES = 1 << 14
EXHAUSTIVE_LANGUAGES = 5
CODE_BITS = 31
AMBIGUOUS_BELOW = 0.6
SHARPNESS = 8.0


def letter_grams(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams and pairs of a whole text, letter case ignored.

    Anything but a letter is a gap between words; runs of gaps count as one.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(letters[codes], codes, 0)
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[(codes != 0) | (np.roll(codes, 1) != 0)]
    if len(codes) < 2:
        return np.zeros(FEATURES, dtype=np.int64)
    codes = np.concatenate([[0], codes]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - 14)
    return np.bincount(pairs >> shift, minlength=FEATURES) + np.bincount(triples >> shift, minlength=FEATURES)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def code_matrix(languages: int) -> np.ndarray:
    """Codewords of -1 and 1, one row per language, no two columns splitting the languages alike.

    Few languages get every possible split; more get the best of many random codes.
    """
    if languages < 2:
        return np.zeros((languages, 0))
    if languages <= EXHAUSTIVE_LANGUAGES:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits, dtype=np.float64).T.reshape(languages, -1)
    random = np.random.default_rng(4)
    bits = CODE_BITS + 2 * int(np.log2(languages))
    best, distance = None, -1
    for _ in range(200):
        code = random.choice([-1.0, 1.0], size=(languages, bits))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        agreement = code @ code.T - 2 * code.shape[1] * np.eye(languages)
        least = (code.shape[1] - agreement.max()) / 2
        if least > distance:
            best, distance = code, least
    return best


class LanguageModel:
    """Binary n-gram classifiers, one per code bit, and the codewords of the languages."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        self.languages = languages
        self.code = code_matrix(len(languages))
        shares = (counts + 1.0) / (counts + 1.0).sum(axis=1, keepdims=True)
        weights = []
        for bit in self.code.T:
            sides = [shares[bit == side].mean(axis=0) for side in (1, -1)]
            weights.append(np.log(sides[0] / sides[1]))
        self.weights = np.array(weights, dtype=np.float64).reshape(-1, counts.shape[1]).T
        # A classifier's unit of confidence is its mean margin on the languages it was trained on.
        margins = shares @ self.weights
        self.units = np.abs(margins).mean(axis=0) if len(languages) > 1 else np.ones(0)

    def decide(self, grams: np.ndarray) -> tuple[str, float, bool]:
        """Language, score from 0 to 1 and whether a second codeword is nearly as close."""
        total = grams.sum()
        if not total or not self.languages:
            return UNKNOWN, 0.0, True
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        margins = grams @ self.weights / total / self.units
        loss = np.log1p(np.exp(-2 * self.code * np.clip(margins, -5, 5))).mean(axis=1)
        chance = np.exp(-SHARPNESS * (loss - loss.min()))
        best = int(np.argmin(loss))
        score = float(chance[best] / chance.sum())
        return self.languages[best], score, score < AMBIGUOUS_BELOW


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every row with a ``lang``.

    Counts are summed on the executors; the driver gets one number per language
    and feature, whatever the size of the corpus.
    """
    bound_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = letter_table(), {}
        for batch in batches:
            for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True):
                sums[lang] = sums.get(lang, 0) + letter_grams(text, letters)
        for lang, grams in sums.items():
            used = np.flatnonzero(grams)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(grams[used])],
                names=["lang", "feature", "n"],
            )

    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sums = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[np.searchsorted(languages, table["lang"]) if languages else [], table["feature"].astype(int)] = table["n"]
    return LanguageModel(languages, counts)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, ``score`` and ``ambiguous``, judged from the whole text.

    A text that is null or has no letters is ``und`` with score 0. Columns that
    already have one of the three names are replaced.
    """
    bound_batches(docs.sparkSession)
    own = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*own)
    schema = docs.limit(0).selectExpr("*", "'' AS lang_pred", "0D AS score", "true AS ambiguous").schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = [model.decide(letter_grams(text, letters)) for text in batch.column("text").to_pylist()]
            columns = zip(*found, strict=True) if found else [[]] * 3
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                names=[*batch.schema.names, *own],
            )

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, chosen by their id, from which nothing is learned; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
