import itertools
import random
import re

import pytest

from reviewlens.llm import conversation_repair as C

ROLES = ["user", "assistant", "user", "assistant", "system", " ", ""]


def cheapest(turns):
    """Cost and letters of the best edits, by trying all of them."""
    ways = []
    for _, role, text, repeated in turns:
        fault = C.fault_of(text, repeated)
        cut = 3 if fault == "truncated" else 0
        keep = [] if fault in ("blank", "duplicate") else [(cut, "K", role), (cut + 3, "R", "user"), (cut + 3, "R", "assistant")]
        ways.append([(4, "D", None), *keep])
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    best = None
    for edits in itertools.product(*ways):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            cost, letters, roles = 3 * len(gaps[0]), "I" * len(gaps[0]), list(gaps[0])
            for (price, letter, role), gap in zip(edits, gaps[1:]):
                cost, letters = cost + price + 3 * len(gap), letters + letter + "I" * len(gap)
                roles += ([] if role is None else [role]) + gap
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r in roles)):
                best = min(best or (cost, letters), (cost, letters))
    return best


def some_turns(draw, count):
    # Turns made up for the test, many of them damaged.
    return [(i, draw.choice(ROLES), draw.choice(["Yes.", "Yes", "", " No? "]), draw.random() < 0.1) for i in range(count)]


@pytest.mark.parametrize("check_every", [1, 64])
def test_edits_are_the_cheapest(monkeypatch, check_every):
    monkeypatch.setattr(C, "CHECK_EVERY", check_every)
    draw = random.Random(1)
    for _ in range(100):
        turns = some_turns(draw, draw.randrange(4))
        edits = list(C.repair_turns(turns))
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == cheapest(turns)


def test_settled_edits_leave_early(monkeypatch):
    turns = some_turns(random.Random(2), 20_000)
    read = 0

    def counted():
        nonlocal read
        for turn in turns:
            read += 1
            yield turn
    edits = []
    for edit in C.repair_turns(counted()):
        edits.append(edit)
        assert read - sum(e["edit"] != "I" for e in edits[-1:]) - edit.get("turn", read) < 1000
    monkeypatch.setattr(C, "CHECK_EVERY", 10**9)
    assert edits == list(C.repair_turns(turns))


def test_report_of_known_conversations(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hello?", 9), (1, 2, "assistant", "Hello.", 9),
        (2, 0, "user", "Hello?", 9), (2, 3, "user", "Again?", 9), (2, 3, "user", "Again?", 9),
        (3, None, None, None, 9), (None, 5, "user", "Who", 9)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, step int").repartition(3)
    found = {r["conv_id"]: tuple(r)[1:8] for r in C.repair_report(df).collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 7, "KRD"), 3: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 4, "D")}
    edits = C.repair_conversations(df).where("conv_id = 2").orderBy("step").collect()
    assert [(e["role"], e["text"]) for e in edits] == [
        ("user", "Hello?"), ("assistant", "Again?"), (None, None)]
    assert C.repair_report(df.limit(0)).count() == C.repair_conversations(df.limit(0)).count() == 0


def test_one_shuffle(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    assert C.repair_report(df)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
