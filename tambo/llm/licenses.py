"""Licences in texts, recognised by their sentences.

A text is cut into sentences, and each is normalised and looked up among known
licence sentences, however its lines are wrapped, indented or marked as
comments. Rules then say which sentences, in which order, make a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tambo.llm.staging import bound_batches

_UNDER = r"(?:this (?:\w+ ){1,5}(?:is|are) )?(?:dual )?(?:released|licensed|distributed|available|made available) under (?:the terms of )?(?:the |an? )?"
_GNU = {"gpl": r"general public licen[sc]e", "lgpl": r"(?:lesser|library) general public licen[sc]e", "agpl": r"affero general public licen[sc]e"}
_VERSION = r"(?:version |v ?)?(?P<version>[123](?:\.[01])?)"
_LATER = r"(?: of the licen[sc]e)?(?: only| or(?: at your option)?(?: any)? later(?: version)?| or)?"
_FSF = r"(?: as published by the free software foundation(?: inc)?)?"
_SEE = r"(?: see (?:\w+ ){1,10}for (?:more |full |further )?(?:details|information))?"
_NAMED = r"(?:spdx )?licen[sc]e(?: identifier)? "  # as in file headers and package data
_MODIFY = r"you (?:can|may) redistribute (?:it|this \w+) and or modify (?:it )?under the terms of the gnu "

# Known licence sentences by identifier, as patterns over normalised words: lower case, one space,
# no punctuation but dots inside numbers.
SENTENCES = {
    "all-rights": r"(?:copyright [^\n]* )?all rights reserved",
    "mit-notice": _UNDER + r"(?:mit|expat|x11) licen[sc]e(?: mit)?" + _SEE,
    "mit-style": r"use of this source code is governed by an mit style licen[sc]e .*",
    "apache-2-notice": _UNDER + r"apache licen[sc]e (?:version |v ?)?2(?:\.0)?(?: the licen[sc]e)?" + _SEE,
    "apache-2-asf": r"the asf licenses this file to you under the apache license version 2\.0(?: the license)?",
    "apache-2-title": r"apache license version 2\.0 january 2004",
    **{f"{name}-notice": _UNDER + rf"(?:gnu )?(?:{words}|{name})(?: {name})? ?{_VERSION}{_LATER}{_SEE}" for name, words in _GNU.items()},
    **{f"{name}-title": rf"gnu {words} {_VERSION} (?:\d+ )?[a-z]+ \d{{4}}" for name, words in _GNU.items()},
    **{f"{name}-named": _NAMED + rf"(?:gnu )?(?:{words}|{name}) ?{_VERSION}{_LATER}" for name, words in _GNU.items()},
    "mit-named": _NAMED + r"(?:mit|expat)(?: licen[sc]e)?",
    "isc-named": _NAMED + r"isc(?: licen[sc]e)?",
    "apache-2-named": _NAMED + r"apache (?:licen[sc]e )?(?:version |v ?)?2(?:\.0)?",
    "bsd-named": _NAMED + r"bsd (?P<clauses>[234]) clause(?: licen[sc]e)?",
    "mpl-named": _NAMED + r"mpl (?P<version>1\.[01]|2\.0)",
    "mpl-title": r"mozilla public licen[sc]e version (?P<version>1\.[01]|2\.0)",
    "mpl-under": _UNDER + r"mozilla public licen[sc]e (?:version |v ?)?(?P<version>1\.[01]|2\.0)" + _SEE,
    **{f"{name}-grant": _MODIFY + rf"{words} {_VERSION}{_LATER}{_FSF}{_LATER}" for name, words in _GNU.items()},
    **{f"{name}-grant-later": _MODIFY + rf"{words}{_FSF} (?:either )?{_VERSION}{_LATER}" for name, words in _GNU.items()},
    # Older notices have a semicolon before the version.
    **{f"{name}-terms": _MODIFY + rf"{words}{_FSF}" for name, words in _GNU.items()},
    "gnu-version": rf"either {_VERSION}{_LATER}",
    "cc-notice": _UNDER + r"(?:cc|creative commons) (?P<cc>(?:by|attribution)(?: (?:nc|non ?commercial))?(?: (?:nd|no ?deriv(?:ative)?s|sa|share ?alike))?)"
    r" (?P<version>[1-4]\.[05])(?: (?:international|unported|generic))?(?: licen[sc]e)?(?: cc by[a-z ]* [1-4]\.[05])?",
    "cc0": r"to the extent possible under law .* waived all copyright and related or neighbou?ring rights .*",
    "mpl-2-notice": r"this source code form is subject to the terms of the mozilla public license v(?:ersion)?(?: 2\.0)?",
    "mpl-1-notice": r"the contents of this file are subject to the mozilla public license version (?P<version>1\.[01])(?: the license)?",
    "epl-notice": _UNDER + r"eclipse public licen[sc]e (?:version |v ?)?(?P<version>[12]\.0)(?: which .*)?",
    "boost-notice": _UNDER + r"boost software licen[sc]e version 1\.0",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications .*",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted .*",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "mit-condition": r"the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies .*",
    "as-is": r"(?:the|this) software is provided (?:by (?:\w+ ){1,15})?as is .*",
    "bsd-notice": _UNDER + r"(?:bsd )?(?P<clauses>[23]) clause (?:bsd )?licen[sc]e" + _SEE,
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted .*",
    "bsd-source": r"(?:\w )?redistributions of source code must retain the above copyright notice .*",
    "bsd-binary": r"(?:\w )?redistributions in binary form must reproduce the above copyright notice .*",
    "bsd-advertising": r"(?:\w )?all advertising materials mentioning features or use of this software must display .*",
    "bsd-names": r"(?:\w )?(?:neither )?the names? of .* (?:may|must) (?:not )?be used to endorse or promote products .*",
}
# Licences as sequences of sentences, longer ones first: a sentence counts for one licence only.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "as-is")),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("ISC", ("isc-grant", "as-is")),
    *((f"{name.upper()}-{{version}}", (f"{name}-terms", "gnu-version")) for name in _GNU),
    *((f"{name.upper()}-{{version}}", (f"{name}-{kind}",)) for name in _GNU for kind in ("notice", "grant", "grant-later", "title", "named")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-style",)),
    ("MIT", ("mit-named",)),
    ("ISC", ("isc-named",)),
    ("Apache-2.0", ("apache-2-named",)),
    ("BSD-{clauses}-Clause", ("bsd-named",)),
    *(("MPL-{version}", (f"mpl-{kind}",)) for kind in ("named", "title", "under")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-asf",)),
    ("Apache-2.0", ("apache-2-title",)),
    ("BSD-{clauses}-Clause", ("bsd-notice",)),
    ("CC-{cc}-{version}", ("cc-notice",)),
    ("CC0-1.0", ("cc0",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    ("MPL-{version}", ("mpl-1-notice",)),
    ("EPL-{version}", ("epl-notice",)),
    ("BSL-1.0", ("boost-notice",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("All-Rights-Reserved", ("all-rights",)),
)
MOST_BETWEEN = 2  # other sentences allowed between two sentences of a rule


# A known sentence starts and ends where a line or a sentence does; its words may stand on several lines.
_KNOWN = {name: re.compile(f"^(?:{pattern})$".replace(" ", r"\s"), re.DOTALL | re.MULTILINE) for name, pattern in SENTENCES.items()}
_CLUES = ("licen", "rights", "permission", "redistribution", "software")
_CC_WORDS = (("attribution", "by"), (r"non\s?commercial", "nc"), (r"no\s?deriv(ative)?s", "nd"), (r"share\s?alike", "sa"))
# A line that only names a licence stands alone, whatever follows it.
_LINE = re.compile(
    r"^[^\w\n]*(?:SPDX-)?[Ll]icense(?:-Identifier)?:[ \t]*[\w.+-]+(?: [Ll]icense)?[^\w\n]*$|(?:[^.!?;:\n]|[.:](?=\S)|\n(?=[a-z(]))+",
    re.MULTILINE,
)
_WRAP = re.compile(r"\n[^\w\n]*")  # one line break, with the next line's indent and comment signs
_WORD = re.compile(r"\w")
_NOT_WORDS = re.compile(r"[^a-z0-9.]+|\.(?!\d)")

Line = tuple[int, int, int, str]
Sentence = tuple[str, int, int, int, int, dict[str, str]]


def _wrapped_lines(text: str) -> Iterator[list[Line]]:
    """Lines that may belong to one sentence: number among all, start, end and normalised words."""
    lines: list[Line] = []
    number = 0
    for span in _LINE.finditer(text):
        start, end = span.span()
        if not _WORD.search(text, start, end):
            continue
        number += 1
        if lines and not _WRAP.fullmatch(text, lines[-1][2], start):
            yield lines
            lines = []
        if words := " ".join(_NOT_WORDS.sub(" ", span[0].lower()).split()):
            lines.append((number, start, end, words))
    if lines:
        yield lines


def known_sentences(text: str) -> list[Sentence]:
    """Known sentences of a text: identifier, numbers of the first and last line, start, end and the pattern's values."""
    found: list[Sentence] = []
    for lines in _wrapped_lines(text):
        joined = "\n".join(words for *_, words in lines)
        if not any(clue in joined for clue in _CLUES):
            continue
        starts, ends, at = {}, {}, 0
        for line in lines:
            starts[at], ends[at + len(line[3])] = line, line
            at += len(line[3]) + 1
        matches = [(m.start(), -m.end(), name, m.groupdict()) for name, known in _KNOWN.items() for m in known.finditer(joined)]
        kept: list[tuple[int, int, str, dict[str, str]]] = []
        for start, end, name, values in sorted(matches, key=lambda m: m[:2]):
            if kept and start < kept[-1][1]:
                before = kept[-1]
                if start == before[0] or not SENTENCES[before[2]].endswith(".*"):
                    continue
                kept[-1] = before[0], start - 1, *before[2:]  # its open end stops at the next known sentence
            kept.append((start, -end, name, values))
        for start, end, name, values in kept:
            found.append((name, starts[start][0], ends[end][0], starts[start][1], ends[end][2], values))
    return found


def _value(name: str, value: str) -> str:
    """A pattern's value as licence names have it."""
    if name == "version":
        return value if "." in value else f"{value}.0"
    for long, short in _CC_WORDS:
        value = re.sub(long, short, value)
    return "-".join(value.upper().split())


def find_licenses(text: str | None) -> list[tuple[str, int, int]]:
    """Licences of a text with start and end (code points, end exclusive), by start."""
    text = text or ""
    folded = text.lower()
    left = known_sentences(text) if any(clue in folded for clue in _CLUES) else []
    found = []
    for license_name, sequence in RULES:
        first = 0
        while first < len(left):
            chain: list[Sentence] = []
            for sentence in left[first:]:
                if chain and sentence[1] - chain[-1][2] > MOST_BETWEEN + 1:
                    break
                if sentence[0] == sequence[len(chain)]:
                    chain.append(sentence)
                    if len(chain) == len(sequence):
                        break
                elif not chain:
                    break
            if len(chain) == len(sequence):
                values = {k: _value(k, v) for s in chain for k, v in s[5].items() if v}
                found.append((license_name.format(**values), chain[0][3], chain[-1][4]))
                left = [s for s in left if s not in chain]
            else:
                first += 1
    return sorted(found, key=lambda x: x[1:])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per licence found: ``doc_id``, ``license``, ``start_char`` and ``end_char``.

    Null and empty texts and texts without known sentences have no rows. Rows
    that repeat a doc_id, or have none, are scanned one by one. Other columns
    are not read.
    """
    bound_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
            rows = [(doc_id, *found) for doc_id, text in texts for found in find_licenses(text)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["doc_id", "license", "start_char", "end_char"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, start_char int, end_char int")
