"""Secrets in texts, found alone or by linking the parts of a credential.

Some patterns are secrets on their own. Others are weak: a long mixed token, an
account name or an endpoint says little alone, but together within one scope
they make a usable credential. Weak parts are therefore joined by interval and
reported only where the complementary parts lie within reach. Parts complement
each other only if they stand apart: an account name or an address is never its
own secret.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.llm.staging import bound_batches

SCOPE_CHARS = 200
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""",
    re.ASCII | re.IGNORECASE,
)
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}""")

Span = tuple[int, int, str]


def standalone_secrets(text: str) -> list[Span]:
    """Spans (start, end, kind) that are secrets without further evidence."""
    spans: list[Span] = []
    folded = text.lower()
    if any(word in folded for word in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return spans


def _near(spans: list[Span], others: list[Span]) -> list[Span]:
    """Spans with one of ``others`` in their scope but apart from them: an interval join that keeps the left side."""
    if not others:
        return []
    starts = sorted(s for s, _, _ in others)
    ends = sorted(e for _, e, _ in others)

    def meeting(start: int, end: int) -> int:
        """How many others share a character with an interval: those begun before its end, less those ended by its start."""
        return bisect_left(starts, end) - bisect_right(ends, start)

    return [x for x in spans if meeting(x[0] - SCOPE_CHARS, x[1] + SCOPE_CHARS) > meeting(x[0], x[1])]


def linked_parts(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts of credentials whose complementary parts lie in the same scope."""
    identifiers = [x for x in strong if x[2] == "access"] + [(*m.span(), "identifier") for m in _IDENTIFIER.finditer(text)]
    if not identifiers:
        return []
    endpoints = [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)] if "://" in text else []
    taken = sorted(strong + identifiers + endpoints)
    starts = [x[0] for x in taken]
    reach = [-1, *accumulate((x[1] for x in taken), max)]  # the largest end among the spans so far

    def free(span: Span) -> bool:
        return reach[bisect_left(starts, span[1])] <= span[0]

    tokens = [(*m.span(), "secret") for m in _TOKEN.finditer(text)
              if re.search(r"\d", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
    secrets = [x for x in strong if x[2] != "access"] + [x for x in tokens if free(x)]
    secrets = _near(secrets, identifiers)
    identifiers = _near(identifiers, secrets)
    endpoints = _near(_near(endpoints, secrets), identifiers)
    return [x for x in secrets + identifiers + endpoints if x[2] in KINDS[3:]]


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text by start, then in the order of ``KINDS``; none for null."""
    strong = standalone_secrets(text or "")
    return sorted(strong + linked_parts(text or "", strong), key=lambda x: (x[0], KINDS.index(x[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (start, end, kind; code points, end exclusive) for every row.

    A null or empty text has no secrets. Rows that repeat a doc_id, or have
    none, each get a row. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(text)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<start: int, end: int, kind: string>>"
    )


def secret_summary(secrets: DataFrame) -> DataFrame:
    """Counts per standalone kind, a digest of the standalone spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    standalone = F.filter("secrets", lambda x: x["kind"].isin(*KINDS[:3]))
    return secrets.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(standalone), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret and linked part replaced by ``mask``.

    Only ``text`` changes, and ``n_chars`` where present; null texts stay null.
    """
    bound_batches(docs.sparkSession)
    columns = docs.columns

    def clean(text: str) -> str:
        parts, at = [], 0
        for start, end, _ in find_secrets(text):
            if end > at:
                if start >= at:
                    parts += [text[at:start], mask]
                at = end
        return "".join([*parts, text[at:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([None if t is None else clean(t) for t in batch.column("text").to_pylist()], pa.string())
            yield batch.set_column(columns.index("text"), "text", text)

    masked = docs.mapInArrow(rewrite, docs.schema)
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), "n_chars"))
    return masked.select(*columns)
