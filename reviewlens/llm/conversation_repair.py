"""Repair of conversations whose turns were lost, emptied, cut, repeated or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn. The cheapest edits that lead there are found as the shortest
path through four states (what the last kept turn was), turn by turn. Each state's
survivor is the end of a chain of edits in a tree of back pointers, whose nodes
count their references. Once all survivors share an ancestor, nothing later can
change the edits up to it: they are emitted and forgotten. A long conversation thus
needs memory only for what is still open.

Equally cheap edits are told apart by their letters in order. Survivors are kept
ranked by their whole open chains. Every survivor ends with the edit of the same
turn, so none is the beginning of another, and that rank decides every tie exactly.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST, DELETE_COST, INSERT_COST, CUT_COST = 3, 4, 3, 3
INFINITE = float("inf")

# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
INITIAL = {"u": "user", "a": "assistant"}

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
BATCH_ROWS = 1000
CHECK_EVERY = 64  # open turns before the survivors' common ancestor is looked for

EDIT_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("step", T.LongType()), T.StructField("edit", T.StringType()),
    T.StructField("cost", T.LongType()), T.StructField("fault", T.StringType()), T.StructField("turn", T.LongType()),
    T.StructField("old_role", T.StringType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
REPORT_SCHEMA = T.StructType(
    [T.StructField("conv_id", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])


def fault_of(text: str, repeated: bool) -> str | None:
    """The first fault of a turn: blank, duplicate, truncated, or none."""
    said = text.strip(SPACE)
    if not said:
        return "blank"
    if repeated:
        return "duplicate"
    return None if said[-1] in SENTENCE_ENDS else "truncated"


class _Node:
    """The edits made at one turn: inserts, then one of keep, relabel or delete."""

    __slots__ = ("parent", "inserts", "edit", "role", "references")

    def __init__(self, parent: _Node | None, inserts: int, edit: str, role: str | None):
        self.parent, self.inserts, self.edit, self.role, self.references = parent, inserts, edit, role, 0
        if parent is not None:
            parent.references += 1


def _release(node: _Node | None) -> None:
    """Drop one reference, and every ancestor that nothing else refers to."""
    while node is not None:
        node.references -= 1
        if node.references:
            return
        node = node.parent


def _moves(state: int, role: str, fault: str | None) -> Iterator[tuple[int, int, int, str, str | None]]:
    """State, cost, inserts before it, edit and new role of each way to treat a turn.

    Inserts wait until a kept turn needs them, which also gives the least letters.
    """
    yield state, DELETE_COST, 0, DELETE, None
    if fault in ("blank", "duplicate"):
        return
    cut = CUT_COST if fault == "truncated" else 0
    kind = role[:1]
    if kind == "s" and state == NOTHING:
        yield SYSTEM, cut, 0, KEEP, role
    for wanted in ("user", "assistant"):
        inserts = int(NEXT_ROLE[state] != wanted)
        if INITIAL.get(kind) == wanted:
            yield AFTER[wanted], cut + inserts * INSERT_COST, inserts, KEEP, role
        yield AFTER[wanted], cut + inserts * INSERT_COST + RELABEL_COST, inserts, RELABEL, wanted


# Empty turns that complete a conversation ending in a state.
CLOSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}


def repair_turns(turns: Iterable[tuple]) -> Iterator[dict]:
    """Edits of one conversation from its turns (turn, role, text, repeated) in order."""
    root = _Node(None, 0, "", None)
    root.references = 1
    survivors: list[tuple[int, int, _Node]] = [(NOTHING, 0, root)]  # state, cost, chain; in order of their letters
    waiting: deque[tuple] = deque()  # turns whose edit is still open
    last = NOTHING  # state after the edits already emitted
    look_at = CHECK_EVERY

    def emit(chain: list[_Node]) -> Iterator[dict]:
        nonlocal last
        for node in chain:
            turn, role, text, fault = waiting.popleft()
            for _ in range(node.inserts):
                new, last = NEXT_ROLE[last], AFTER[NEXT_ROLE[last]]
                yield {"edit": INSERT, "cost": INSERT_COST, "role": new, "text": ""}
            kept = node.edit != DELETE
            cost = {KEEP: 0, RELABEL: RELABEL_COST, DELETE: DELETE_COST}[node.edit] + (CUT_COST if kept and fault == "truncated" else 0)
            yield {"edit": node.edit, "cost": cost, "fault": fault, "turn": turn, "old_role": role, "role": node.role, "text": text if kept else None}
            if kept:
                last = AFTER.get(INITIAL.get(node.role[:1], ""), SYSTEM)

    def open_chain(node: _Node) -> list[_Node]:
        chain = []
        while node is not root:
            chain.append(node)
            node = node.parent
        return chain[::-1]

    for turn, role, text, repeated in turns:
        fault = fault_of(text, repeated)
        waiting.append((turn, role, text, fault))
        best: dict[int, tuple] = {}
        for rank, (state, cost, node) in enumerate(survivors):
            for target, extra, inserts, edit, new_role in _moves(state, role, fault):
                option = (cost + extra, rank, INSERT * inserts + edit, node, inserts, edit, new_role)
                if target not in best or option[:3] < best[target][:3]:
                    best[target] = option
        # A state that costs more than it can ever gain over another has lost. After a pair,
        # one insert stands in for a user's turn, and only a first system turn is out of reach.
        cost_of = {state: option[0] for state, option in best.items()}
        paired = min(cost_of.get(ASSISTANT, INFINITE), cost_of.get(USER, INFINITE) + INSERT_COST)
        limits = {NOTHING: paired + DELETE_COST, SYSTEM: paired, ASSISTANT: paired, USER: cost_of.get(ASSISTANT, INFINITE) + INSERT_COST}
        best = {state: option for state, option in best.items() if option[0] <= limits[state]}
        old = [node for _, _, node in survivors]
        ranked = sorted(best.items(), key=lambda item: item[1][1:3])
        survivors = [(state, o[0], _Node(o[3], o[4], o[5], o[6])) for state, o in ranked]
        for _, _, node in survivors:
            node.references += 1
        for node in old:
            _release(node)
        if len(waiting) >= look_at:
            chain = open_chain(survivors[0][2])
            above, shared = root, 0
            while shared < len(chain) and above.references == 1:
                above, shared = chain[shared], shared + 1
            if shared:
                yield from emit(chain[:shared])
                root = above
                root.parent = None
            look_at = max(CHECK_EVERY, 2 * len(waiting))

    _, state, node = min(((cost + CLOSING[state] * INSERT_COST, rank, INSERT * CLOSING[state]), state, node)
                         for rank, (state, cost, node) in enumerate(survivors))
    yield from emit(open_chain(node))
    for _ in range(CLOSING[state]):
        new, last = NEXT_ROLE[last], AFTER[NEXT_ROLE[last]]
        yield {"edit": INSERT, "cost": INSERT_COST, "role": new, "text": ""}


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Each conversation of sorted rows with an iterator over its turns."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, BATCH_ROWS).columns))

    for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in turns)


def summarise(edits: Iterable[dict]) -> dict:
    """Counts, letters and digest of one conversation's edits, holding none but the last."""
    out = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
    letters, digest, before, first_turn, last_turn, turns, said = [], hashlib.sha256(), None, None, None, 0, False
    for e in edits:
        letters.append(e["edit"])
        out["cost"] += e["cost"]
        if e["edit"] != DELETE:
            digest.update((("\n" if said else "") + f"{e['role']}:{e['text']}").encode("utf-8", "surrogatepass"))
            said = True
        if e["edit"] == INSERT:
            continue
        if e["fault"]:
            out[e["fault"]] += 1
        if before is not None and before[:1] + e["old_role"][:1] not in ("su", "ua", "au"):
            out["illegal"] += 1
        before = e["old_role"]
        if e["turn"] is not None:
            first_turn = e["turn"] if first_turn is None else first_turn
            turns += e["turn"] != last_turn
            last_turn = e["turn"]
    if first_turn is not None:
        out["gaps"] = last_turn - first_turn + 1 - turns
    return out | {"audit": "".join(letters), "repaired_sha256": digest.hexdigest()}


def _in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, repeated: whole conversations in order within each partition.

    One shuffle by conversation serves both the search for repeats and the order;
    both sort on disk where they must.
    """
    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(" ")).alias(c)

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _run(turns: DataFrame, schema: T.StructType, work) -> DataFrame:
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(_conversations(batches))
        while out := list(islice(found, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return _in_order(turns).mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that repair each conversation of ``turns`` (conv_id, turn, role, text).

    Returns one row per edit, numbered by ``step`` within its conversation: K keeps a
    turn, R gives it another role, D deletes it, I inserts an empty one; with its cost,
    the turn's fault (blank, duplicate, truncated or none), its old role, and the
    repaired role and text (null if deleted). Blank and repeated turns are always
    deleted. Turns are read in order, those without a number first; equal numbers by
    role and text. Null role or text counts as one space; rows without a conv_id are
    one conversation. Other columns are ignored; an empty table gives no rows.

    A conversation is read by one task, in order and without being held as a whole.
    """
    def work(conversations):
        for conv_id, rows in conversations:
            for step, edit in enumerate(repair_turns(rows), 1):
                yield {"conv_id": conv_id, "step": step} | edit

    return _run(turns, EDIT_SCHEMA, work)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, and what :func:`repair_conversations` does to it.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that don't
    follow each other, ``audit`` has the edits' letters, and ``repaired_sha256`` is the
    digest of the repaired ``role:text`` lines.
    """
    return _run(turns, REPORT_SCHEMA, lambda conversations: (
        {"conv_id": conv_id} | summarise(repair_turns(rows)) for conv_id, rows in conversations))
