"""Repair of conversation structure by a Viterbi search that settles edits as soon as they are certain.

A sound conversation is an optional system turn and then user and assistant in turn,
ending with the assistant. Damaged ones are mended with the cheapest edits:

====== ============================================== =====
letter edit                                           costs
====== ============================================== =====
K      keep a turn                                        0
R      give a turn to the user or the assistant           1
D      delete a turn; blank and repeated ones must go     2
I      insert an empty turn                               5
====== ============================================== =====

and 5 more for each turn that breaks off in mid-sentence and stays. Of equally cheap repairs
the one whose letters come first in ASCII order is taken.

The search reads a conversation turn by turn and keeps the best repair so far for each
role that may have come last. These survivors share most of their past, held once in a tree of
back pointers. References to its nodes are counted: branches without any are cut, and once all
survivors share an ancestor the edits up to it are settled and leave memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # what came last
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
HOPELESS = 2 * INSERT  # two inserts lead from any last role to whatever another one allows
MUST_GO = ("blank", "duplicate")
EDITS_AT_ONCE = 10_000


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(last role before, after, cost, letters) of all sensible ways past a turn, inserts before it included."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in NEXT:
        last = before
        for inserts in range(3):
            ways = [(last, DELETE, "D")]
            if fault not in MUST_GO:
                extra = CUT_OFF if fault == "truncated" else 0
                ways.append((NEXT[last], REROLE + extra, "R"))
                role = INITIALS.get(initial)
                if role == NEXT[last] or (role == SYSTEM and last == NOTHING):
                    ways.append((role, KEEP + extra, "K"))
            for after, cost, letter in ways:
                way = (cost + inserts * INSERT, "I" * inserts + letter)
                best[before, after] = min(way, best.get((before, after), way))
            last = NEXT[last]
    return [(before, after, *way) for (before, after), way in best.items()]


MOVES = {
    (initial, fault): _moves(initial, fault)
    for initial in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")
}
ENDINGS = {NOTHING: (0, ""), ASSISTANT: (0, ""), USER: (INSERT, "I"), SYSTEM: (2 * INSERT, "II")}


class Node:
    """A turn's edits on one or more surviving repairs; the number of ``children`` counts its references."""

    __slots__ = ("parent", "last", "letters", "children")

    def __init__(self, parent: Node | None, last: int, letters: str) -> None:
        self.parent, self.last, self.letters, self.children = parent, last, letters, []


class Repair:
    """The search over one conversation. ``settled`` edits are (letter, new role or None) by turn."""

    def __init__(self) -> None:
        self.root = Node(None, NOTHING, "")
        self.survivors = [(0, self.root)]  # cost and node, in ASCII order of all their letters
        self.settled: list[list[tuple[str, str | None]]] = []

    def read(self, initial: str, fault: str | None) -> None:
        """Take in the next turn, told by its role's initial and its fault.

        No turn's letters begin another's, so two repairs of equal cost compare as their places in
        ``survivors`` do and, from the same survivor, as the new letters. That equals comparing all
        their unsettled letters.
        """
        found: dict[int, tuple[int, int, str]] = {}
        moves = MOVES[initial if initial in INITIALS else "", fault]
        for place, (cost, node) in enumerate(self.survivors):
            for before, after, more, letters in moves:
                if before == node.last:
                    way = (cost + more, place, letters)
                    if after not in found or way < found[after]:
                        found[after] = way
        limit = min(found.values())[0] + HOPELESS
        grown = []
        for after, (cost, place, letters) in sorted(found.items(), key=lambda item: item[1][1:]):
            if cost <= limit:
                parent = self.survivors[place][1]
                parent.children.append(Node(parent, after, letters))
                grown.append((cost, parent.children[-1]))
        for _, node in self.survivors:
            self._cut(node)
        self.survivors = grown
        while len(self.root.children) == 1:
            self._settle(self.root.children[0])

    def _cut(self, node: Node) -> None:
        while not node.children and node.parent:
            parent = node.parent
            parent.children.remove(node)
            node = parent

    def _settle(self, node: Node) -> None:
        last, edits = self.root.last, []
        for letter in node.letters:
            if letter in "IR":
                edits.append((letter, NAMES[NEXT[last]]))
                last = NEXT[last]
            else:
                edits.append((letter, None))
        self.settled.append(edits)
        node.parent, self.root = None, node

    def end(self) -> None:
        """Settle all edits, those after the last turn as one more entry."""
        ways = [(cost + ENDINGS[node.last][0], place) for place, (cost, node) in enumerate(self.survivors)]
        node = self.survivors[min(ways)[1]][1]
        path = [Node(None, ASSISTANT, ENDINGS[node.last][1])]
        while node is not self.root:
            path.append(node)
            node = node.parent
        for step in reversed(path):
            self._settle(step)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of all conversations, whose turns come one after another and in order."""
    names = ["conv_id", "step", "position", "edit", "new_role"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    rows: list[tuple] = []
    repair, current, step, position = Repair(), None, 0, 0

    def collect() -> None:
        nonlocal step, position
        for edits in repair.settled:
            position += 1
            for letter, role in edits:
                step += 1
                rows.append((current, step, None if letter == "I" else position, letter, role))
        repair.settled.clear()

    def batch() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for turns in batches:
        columns = [turns.column(name).to_pylist() for name in ("conv_id", "position", "initial", "fault")]
        for conv_id, place, initial, fault in zip(*columns, strict=True):
            if place == 1:
                repair.end()
                collect()
                repair, current, step, position = Repair(), conv_id, 0, 0
            repair.read(initial, fault)
            if repair.settled:
                collect()
            if len(rows) >= EDITS_AT_ONCE:
                yield batch()
    repair.end()
    collect()
    yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` and every inserted one, with the edit that mends its conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or
    text counts as one space. Turns are taken by ``turn`` (nulls first), then role and text, so
    repeated rows lie side by side. Returns ``conv_id``, ``step`` (order from 1), ``edit`` (K, R, D or I),
    ``fault`` (``blank``: nothing but white space; ``duplicate``: role and text came before;
    ``truncated``: ends without ``.``, ``!`` or ``?``; else null; the first that holds), ``turn``,
    ``old_role``, ``role`` after the repair, ``text`` and the edit's ``cost``. The repaired conversation is
    all rows but those with edit D. A conversation without rows has no repair. A null ``conv_id`` is a
    conversation of its own.

    The search sees one letter and one fault for each turn, never a text, and keeps only edits that are
    still open; texts join their edits afterwards.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    marked = staged(
        rows.withColumn("position", F.row_number().over(in_order).cast("long"))
        .withColumn("seen", F.row_number().over(same) > 1)
        .withColumn("fault", F.when(ending == "", "blank").when(F.col("seen"), "duplicate")
                    .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
        .drop("seen"),
        "turns",
    )
    letters = marked.select("conv_id", "position", F.substring("role", 1, 1).alias("initial"), "fault")
    edits = letters.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        _edits, "conv_id long, step long, position long, edit string, new_role string"
    )
    kept = marked.withColumnRenamed("conv_id", "_conv_id").withColumnRenamed("position", "_position")
    joined = edits.join(kept, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("position") == F.col("_position")), "left")
    base = F.when(F.col("edit") == "I", INSERT).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "R", REROLE)
    cut_off = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), CUT_OFF).otherwise(0)
    return joined.select(
        "conv_id", "step", "edit", "fault", "turn", F.col("role").alias("old_role"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        (base.otherwise(KEEP) + cut_off).cast("long").alias("cost"),
    )
