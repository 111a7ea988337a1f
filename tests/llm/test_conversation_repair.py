import hashlib
import itertools
import random
import re

from tambo.llm.conversation_repair import Repair, repair_conversations
from tambo.llm.conversation_report import conversation_report

SCHEMA = "conv_id long, turn long, role string, text string, position string, fault int"
SOUND = re.compile(r"(s?(ua)+)?")
FAULTS = (None, "blank", "duplicate", "truncated")


def cheapest(turns):
    """Cost and letters of the best repair among all with at most two inserts at each place."""
    best = None
    ways = []
    for initial, fault in turns:
        cut = 5 * (fault == "truncated")
        way = [("D", "", 2)]
        if fault not in ("blank", "duplicate"):
            way += [("K", initial, cut), ("R", "u", 1 + cut), ("R", "a", 1 + cut)]
        ways.append(way)
    inserts = [("", "", 0), ("I", "u", 5), ("I", "a", 5), ("II", "ua", 10), ("II", "au", 10)]
    steps = [inserts]
    for way in ways:
        steps += [way, inserts]
    for choice in itertools.product(*steps):
        if SOUND.fullmatch("".join(c[1] for c in choice)):
            found = (sum(c[2] for c in choice), "".join(c[0] for c in choice))
            best = min(best or found, found)
    return best


def searched(turns):
    repair = Repair()
    for turn in turns:
        repair.read(*turn)
    repair.end()
    return "".join(letter for edits in repair.settled for letter, _ in edits)


def test_repairs_equal_exhaustive_search():
    for size in range(3):
        for turns in itertools.product(itertools.product("suax", FAULTS), repeat=size):
            assert searched(turns) == cheapest(turns)[1], turns
    rng = random.Random(1)
    for _ in range(40):
        turns = [(rng.choice("suuaax"), rng.choice(FAULTS + (None, None))) for _ in range(4)]
        assert searched(turns) == cheapest(turns)[1], turns


def test_certain_edits_leave_memory():
    repair = Repair()
    for turn in range(20_000):
        repair.read("ua"[turn % 2], None)
    assert len(repair.settled) > 19_950
    repair.end()
    assert {edits[0][0] for edits in repair.settled[:-1]} == {"K"}


def test_reports_of_damaged_conversations(spark):
    """The conversations are made up for this test."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 5, "assistant", "so it goes"),
        (3, None, None, None), (3, None, "user", ""), (4, 7, "user", "Why? \n"), (None, 1, "user", "Lost."),
        (6, 0, "user", "long " * 50_000 + "."), (6, 1, "assistant", "Yes!"),
    ]
    turns = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_report(repair_conversations(turns), ids).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hello."))
    assert found[2] == (3, 0, 1, 1, 2, 5, "KRDD", digest("user:One.", "assistant:Two."))
    assert found[3] == (0, 2, 0, 0, 1, 4, "DD", digest())
    assert found[4] == (0, 0, 0, 0, 0, 2, "D", digest())
    assert found[None][:7] == (0, 0, 0, 0, 0, 2, "D")
    assert found[6][6] == "KK"
    assert found[9] == (0, 0, 0, 0, 0, 0, "", digest())
    assert len(found) == 7
    none = turns.limit(0)
    assert conversation_report(repair_conversations(none), none).collect() == []
