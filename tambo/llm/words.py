"""Word and word-sequence fingerprints of whole texts, computed with numpy.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
A word's 64-bit fingerprint depends on its bytes alone, so it is the same in
every task, on every machine and in every table.
"""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd multiplier and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        inverse = pow(int(_MULTIPLIER), -1, 2**64)
        for name, base in (("up", int(_MULTIPLIER)), ("down", inverse)):
            steps = np.full(2 * size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _chunks(data: bytes):
    """Pieces of about ``CHUNK`` bytes that end between words."""
    start = 0
    while start < len(data):
        end = min(len(data), start + CHUNK)
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def word_fingerprints(data: bytes | None) -> np.ndarray:
    """One 64-bit fingerprint per word of a UTF-8 text, in order; none for null."""
    found = []
    for chunk in _chunks(data or b""):
        codes = np.frombuffer(chunk, dtype=np.uint8)
        up, down = _power_tables(len(codes) + 1)
        edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[codes] * up[: len(codes)], out=sums[1:])
        starts, ends = edges[::2], edges[1::2]
        found.append((sums[ends] - sums[starts]) * down[starts])
    return mixed(np.concatenate(found)) if found else np.zeros(0, dtype=np.uint64)


def sequence_fingerprints(words: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint for each run of ``length`` consecutive words; none if the text is shorter."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for step in range(1, length):
        total *= _MULTIPLIER
        total += words[step : step + count]
    return mixed(total)


def shingle_set(data: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct word shingles, ASCII letters folded to lower case.

    A text with fewer words than ``length`` has its whole sequence as its one
    shingle; a text without words has none.
    """
    words = word_fingerprints(data.lower() if data else None)
    if 0 < len(words) < length:
        return sequence_fingerprints(words, len(words))
    return np.unique(sequence_fingerprints(words, length))
