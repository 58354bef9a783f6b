"""Repair the structure of conversations with the fewest edits.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. Turns can be kept, given another role or deleted, and empty
ones inserted. Turns that say nothing or repeat an earlier one have to go.

The role of the last turn kept is all that the rest of a repair depends on, so
a repair is a path through four states. Hirschberg's divide and conquer finds
the cheapest one: costs from the beginning up to the middle and from the end
back to it meet in the state where the path crosses, and both halves are solved
in the same way. Only a few numbers a state are held besides one byte a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: A turn's code is its role (other, system, user, assistant) plus 4 times its fault (none, blank, duplicate, truncated).
ROLES, BLANK, DUPLICATE, CUT_OFF = " sua", 1, 2, 3
BLANKS = " \t\n\x0b\x0c\r"
#: States are the role of the last turn so far; START has none yet. NEXT is the role that has to follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
#: What completes a conversation that ends in a state.
CLOSING = ["", "II", "I", ""]
NEVER = 1 << 60


def _moves(code: int) -> list[tuple[int, int, int, str]]:
    """All sensible (state before, state after, cost, edits) of a turn, insertions before it included."""
    role, fault = code % 4, code // 4
    moves = [(s, s, DELETE, "D") for s in range(4)]
    if fault in (BLANK, DUPLICATE):
        return moves
    extra = TRUNCATED if fault == CUT_OFF else 0
    for state in range(4):
        if state == START and role == SYSTEM:
            moves.append((state, role, KEEP + extra, "K"))
        for inserted, now in enumerate((state, NEXT[state])):
            edits, cost = "I" * inserted, INSERT * inserted + extra
            if role == NEXT[now]:
                moves.append((state, role, cost + KEEP, edits + "K"))
            moves.append((state, NEXT[now], cost + REROLE, edits + "R"))
    return moves


MOVES = [_moves(code) for code in range(16)]


def _forward(codes: bytes, low: int, high: int, state: int) -> list[tuple[int, int]]:
    """Cost of reaching each state after the turns ``low`` to ``high``, and how its least edits rank among theirs.

    Edits of the same turns are never beginnings of one another, so what follows
    does not change their order.
    """
    now = [(NEVER, 0)] * 4
    now[state] = (0, 0)
    for i in range(low, high):
        best: list = [(NEVER, 0, "")] * 4
        for a, b, cost, edits in MOVES[codes[i]]:
            total, rank = now[a]
            if total < NEVER and (total + cost, rank, edits) < best[b]:
                best[b] = (total + cost, rank, edits)
        order = sorted({x[1:] for x in best})
        now = [(x[0], order.index(x[1:])) for x in best]
    return now


def _backward(codes: bytes, low: int, high: int, state: int) -> list[int]:
    """Cost of getting from each state to ``state`` over the turns ``low`` to ``high``."""
    now = [NEVER] * 4
    now[state] = 0
    for i in range(high - 1, low - 1, -1):
        before = [NEVER] * 4
        for a, b, cost, _ in MOVES[codes[i]]:
            before[a] = min(before[a], cost + now[b])
        now = before
    return now


def _edits(codes: bytes, low: int, high: int, state: int, end: int) -> Iterator[str]:
    """The least of the cheapest edits that lead from one state to another."""
    if high - low == 1:
        yield min((cost, edits) for a, b, cost, edits in MOVES[codes[low]] if (a, b) == (state, end))[1]
    elif high > low:
        middle = (low + high) // 2
        ahead, back = _forward(codes, low, middle, state), _backward(codes, middle, high, end)
        crossing = min(range(4), key=lambda s: (ahead[s][0] + back[s], ahead[s][1]))
        yield from _edits(codes, low, middle, state, crossing)
        yield from _edits(codes, middle, high, crossing, end)


def cheapest_repair(codes: bytes) -> tuple[int, str]:
    """Cost and edits of the best repair: K keep, R rerole, D delete, I insert; ties go to the least edits."""
    ahead = _forward(codes, 0, len(codes), START)
    end = min(range(4), key=lambda s: (ahead[s][0] + INSERT * len(CLOSING[s]), ahead[s][1]))
    return ahead[end][0] + INSERT * len(CLOSING[end]), "".join(_edits(codes, 0, len(codes), START, end)) + CLOSING[end]


_remembered = lru_cache(1 << 16)(cheapest_repair)


def _turn_order(turns: DataFrame) -> DataFrame:
    """The four columns of every turn and what sorts them: turn (nulls first), role, the text's beginning and a digest."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    digest = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    return turns.withColumns({"numbered": F.col("turn").isNotNull(), "head": F.left("text", F.lit(32)), "digest": digest})


ORDER = ["conv_id", "numbered", "turn", "role", "head", "digest"]


def _code() -> Column:
    """Role and fault of a turn, duplicates not yet known."""
    said = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), CUT_OFF).otherwise(0)
    return (F.greatest(F.position(F.left("role", F.lit(1)), F.lit(ROLES)) - 1, F.lit(0)) + 4 * fault).cast("int")


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row a conversation and batch: their codes, and which turn numbers they span.

    A row without copies marks the next one as the first to say what it says.
    """
    part, marked, row = TaskContext.get().partitionId(), False, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        code, copies = batch.column("code").to_numpy(), batch.column("copies").to_numpy()
        first = np.r_[marked, copies[:-1] == 0]
        marked = copies[-1] == 0
        # All copies but the first of a text repeat it; a blank turn is blank before anything else.
        every = np.repeat(code, copies)
        repeat = np.ones(len(every), bool)
        begin = np.cumsum(copies) - copies
        repeat[begin[first & (copies > 0)]] = False
        every = np.where(repeat & (every // 4 != BLANK), every % 4 + 4 * DUPLICATE, every).astype(np.uint8)
        conv, turn = batch.column("conv_id"), batch.column("turn")
        number = turn.fill_null(0).to_numpy()
        known = ~np.asarray(turn.is_null()) & (copies > 0)
        key, null = conv.fill_null(0).to_numpy(), np.asarray(conv.is_null())
        edge = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (null[1:] != null[:-1])])
        out = []
        for a, b in zip(edge.tolist(), [*edge[1:].tolist(), len(key)], strict=True):
            turns = number[a:b][known[a:b]]
            size = 1 + int((turns[1:] != turns[:-1]).sum()) if len(turns) else 0
            out.append((conv[a].as_py(), part, row, every[begin[a]:begin[b - 1] + copies[b - 1]].tobytes(), int(turns[0]) if size else None, int(turns[-1]) if size else None, size))
            row += 1
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                         ["conv_id", "part", "row", "codes", "first", "last", "turns"])


STRETCH = "conv_id long, part int, row long, codes binary, first long, last long, turns long"
REPAIR = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_SOUND = np.zeros((4, 4), bool)
_SOUND[[SYSTEM, USER, ASSISTANT], [USER, ASSISTANT, USER]] = True


def _diagnosis(conv: int | None, stretches: list[tuple]) -> tuple:
    codes = b"".join(s[0] for s in stretches)
    numbered = [s[1:] for s in stretches if s[3]]
    distinct = sum(n for _, _, n in numbered) - sum(a[1] == b[0] for a, b in zip(numbered, numbered[1:]))
    gaps = numbered[-1][1] - numbered[0][0] + 1 - distinct if numbered else 0
    role, fault = np.frombuffer(codes, np.uint8) % 4, np.frombuffer(codes, np.uint8) // 4
    cost, audit = (_remembered if len(codes) <= 64 else cheapest_repair)(codes)
    return conv, gaps, *(int((fault == f).sum()) for f in (BLANK, DUPLICATE, CUT_OFF)), int((~_SOUND[role[:-1], role[1:]]).sum()), cost, audit


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row a conversation from its stretches, which come in order."""
    now, held = None, []
    names = [x.split()[0] for x in REPAIR.split(", ")]
    for batch in batches:
        out = []
        for conv, _, _, *stretch in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and conv != now:
                out.append(_diagnosis(now, held))
                held = []
            now = conv
            held.append(tuple(stretch))
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in out], _REPAIRED)
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(names, _diagnosis(now, held), strict=True))], _REPAIRED)


_REPAIRED = pa.schema([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in REPAIR.split(", ")])


def diagnose(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that make it sound.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are taken by number, nulls first, then by role and text. Null
    roles and texts count as empty, and turns of a null conv_id as one conversation.
    Returns a row for every conversation: ``gaps`` (missing turn numbers), turns
    that are ``blank``, ``duplicate`` or else ``truncated`` (no closing mark), pairs
    of neighbours in ``illegal`` order, and the repair's ``cost`` and ``audit``.

    Copies are counted before they are moved, and a long conversation is sorted by
    many tasks, each of which leaves one byte a turn for the repair.
    """
    coded = _turn_order(turns).withColumn("code", _code())
    coded = stored(coded.groupBy(*ORDER, "code").agg(F.count("*").alias("copies")), "turns")
    first = coded.groupBy("conv_id", "digest").agg(F.min(F.struct("numbered", "turn", "role", "head")).alias("first"))
    marks = first.select("conv_id", "first.*", "digest", F.lit(0).alias("code"), F.lit(0).cast("long").alias("copies"))
    rows = coded.unionByName(marks).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, "copies")
    rows = rows.select("conv_id", "turn", "code", "copies").mapInArrow(_stretches, STRETCH)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "row")
    return stored(rows.mapInArrow(_repairs, REPAIR), "repairs")


def _rewrite(content: bool) -> Callable:
    names = ["user", "assistant"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, audit, at, state, place, conv, out = None, "", 0, START, 0, None, []

        def put(role: str, text: str) -> None:
            nonlocal place
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if content:
                out.append((conv, place, role, text, None))
            place += 1

        def inserted() -> None:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                state = NEXT[state]
                put(names[state - USER], "")
                at += 1

        def finished() -> None:
            inserted()
            if place:
                out.append((*out.pop()[:4], digest.hexdigest()) if content else (conv, place - 1, None, None, digest.hexdigest()))

        for batch in batches:
            for key, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if edits is not None:
                    if digest:
                        finished()
                    digest, audit, at, state, place, conv = hashlib.sha256(), edits, 0, START, 0, key
                    continue
                inserted()
                edit, at = audit[at], at + 1
                if edit == "D":
                    continue
                state = ROLES.index(role[0]) if edit == "K" else NEXT[state]
                put(role if edit == "K" else names[state - USER], text)
            if len(out) > 1:  # the last turn waits for its conversation's digest
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out[:-1], strict=True), _KINDS, strict=True)], _NAMES)
                del out[:-1]
        if digest:
            finished()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _KINDS, strict=True)], _NAMES)
    return run


_NAMES = ["conv_id", "position", "role", "text", "sha256"]
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def repaired_turns(turns: DataFrame, repairs: DataFrame, content: bool = True) -> DataFrame:
    """Apply the edits that ``diagnose`` found for the same turns.

    Returns ``conv_id``, ``position`` (from 0), ``role`` and ``text`` of every turn of
    the repaired conversations. The last turn of each also has in ``sha256`` the
    digest of all its ``role:text`` lines; without ``content`` only these rows come,
    with role and text null. A conversation of which nothing stays has no row.

    A digest takes its bytes in order, so each conversation passes through one
    task, which never holds more of it than a batch of rows and its edits.
    """
    rows = _turn_order(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = repairs.select("conv_id", "audit", F.lit(False).alias("is_turn"))
    rows = heads.unionByName(rows.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER[1:])
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(_rewrite(content), "conv_id long, position long, role string, text string, sha256 string")
