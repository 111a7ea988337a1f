"""One line for each conversation: what was wrong with it and what its repair did."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEGAL_PAIRS = {"su", "ua", "au"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SCHEMA = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"


class Line:
    """The figures of one conversation, gathered from its repaired rows in order; texts are hashed, not kept."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.counts = conv_id, dict.fromkeys(COUNTS, 0)
        self.letters: list[str] = []
        self.digest, self.started = hashlib.sha256(), False
        self.last_turn = self.last_initial = None

    def add(self, edit: str, fault: str | None, turn: int | None, old_role: str | None, role: str, text: str,
            cost: int) -> None:
        self.letters.append(edit)
        self.counts["cost"] += cost
        if fault:
            self.counts[fault] += 1
        if edit != "I":
            initial = old_role[:1]
            if self.last_initial is not None and self.last_initial + initial not in LEGAL_PAIRS:
                self.counts["illegal"] += 1
            self.last_initial = initial
            if turn is not None:
                if self.last_turn is not None and turn > self.last_turn:
                    self.counts["gaps"] += turn - self.last_turn - 1
                self.last_turn = turn
        if edit != "D":
            self.digest.update(f"{chr(10) * self.started}{role}:{text}".encode())
            self.started = True

    def row(self) -> tuple:
        return self.conv_id, *self.counts.values(), "".join(self.letters), self.digest.hexdigest()


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line = None
    for batch in batches:
        done = []
        names = ("conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text", "cost")
        for conv_id, step, *rest in zip(*[batch.column(n).to_pylist() for n in names], strict=True):
            if step == 1:
                done += [line.row()] if line else []
                line = Line(conv_id)
            line.add(*rest)
        yield _batch(done)
    yield _batch([line.row()] if line else [])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * (1 + len(COUNTS)) + [pa.string()] * 2
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    names = ["conv_id", *COUNTS, "audit", "repaired_sha256"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def conversation_report(repaired: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row for each distinct ``conv_id`` of ``conv_ids``, from the rows of ``repair_conversations``.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``, ``duplicate`` and
    ``truncated`` the faulty turns, ``illegal`` the neighbours whose roles may not follow each other
    before the repair. ``cost`` and ``audit`` are the repair's cost and letters, and ``repaired_sha256``
    is the digest of its ``role:text`` lines. A conversation without rows has zeros, an empty
    audit and the digest of nothing.
    """
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(_lines, SCHEMA)
    every = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    out = every.join(lines, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return out.select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
