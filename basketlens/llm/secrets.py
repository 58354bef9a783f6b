"""Find credentials in text with one combined automaton.

All rules are compiled together: their patterns become one nondeterministic
automaton, subset construction makes it deterministic, and minimisation merges
equivalent states. The result is a transition array, and one pass over the
bytes of a batch tells where any rule may match. Only there, each rule's own
small automaton finds the exact spans, leftmost first and longest.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketlens.llm.columns import text_slices

_NAMES = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
_ASSIGN = rf"""({_NAMES})["']?[ ]*[:=][ ]*["']?[A-Za-z0-9+/_.=-]"""

#: (kind, pattern that finds, pattern that delimits, least length of value or match), by rank.
#: The first only has to match wherever the second has a long enough match. It leaves
#: out the counted tails, which would multiply the states of the combined automaton.
RULES = (
    ("assign", _ASSIGN, _ASSIGN + "+", 6),
    ("access", "AKIA[A-Z0-9]", "AKIA[A-Z0-9]+", 20),
    ("hex", "[0-9a-f]{24,}", "[0-9a-f]+", 24),
    ("github", "gh[pousr]_[A-Za-z0-9]", "gh[pousr]_[A-Za-z0-9]+", 40),
    ("slack", "xox[abprs]-[A-Za-z0-9-]", "xox[abprs]-[A-Za-z0-9-]+", 15),
    ("jwt", "eyJ[A-Za-z0-9_-]", "eyJ[A-Za-z0-9_-]+[.][A-Za-z0-9_-]+[.][A-Za-z0-9_-]+", 30),
    ("pem", "-----BEGIN", "-----BEGIN[A-Z ]+PRIVATE[ ]KEY-----", 0),
)
KINDS = tuple(r[0] for r in RULES)
SPANS = "array<struct<kind:string,start:long,end:long>>"
#: Lanes that the pass over the bytes advances together are about this long.
LANE = 256


class _Nfa:
    """Patterns of literals, [classes], (groups|alternatives) and the repeats ? + * {n,}."""

    def __init__(self):
        self.free: list[list[int]] = []  # moves that read nothing
        self.read: list[tuple[bytes, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.read.append(None)
        return len(self.free) - 1

    def add(self, pattern: str, start: int) -> int:
        end, rest = self._either(pattern, start)
        if rest:
            raise ValueError(f"unexpected {rest!r}")
        return end

    def _either(self, p: str, start: int) -> tuple[int, str]:
        end = self.state()
        while True:
            a = self.state()
            self.free[start].append(a)
            while p and p[0] not in "|)":
                a, p = self._repeated(p, a)
            self.free[a].append(end)
            if not p.startswith("|"):
                return end, p
            p = p[1:]

    def _repeated(self, p: str, a: int) -> tuple[int, str]:
        if p[0] == "(":
            def part(s):
                return self._either(p[1:], s)[0]
            rest = self._either(p[1:], self.state())[1][1:]
        else:
            if p[0] == "[":
                text, _, rest = p[1:].partition("]")
                ranges = re.findall(r"(.)-(.)|(.)", text)
                chars = bytes(c for x, y, z in ranges for c in (range(ord(x), ord(y) + 1) if x else [ord(z)]))
            else:
                chars, rest = p[1 if p[0] == "\\" else 0].encode(), p[2 if p[0] == "\\" else 1:]

            def part(s):
                e = self.state()
                self.read[s] = (chars, e)
                return e
        least, more = 1, False
        if m := re.match(r"\{(\d+),\}", rest):
            least, more, rest = int(m[1]), True, rest[m.end():]
        elif rest[:1] in ("?", "+", "*"):
            least, more, rest = int(rest[0] == "+"), rest[0] != "?", rest[1:]
            if not more:
                s, end = self.state(), self.state()
                self.free[a] += [s, end]
                self.free[part(s)].append(end)
                return end, rest
        for _ in range(least):
            s = self.state()
            self.free[a].append(s)
            a = part(s)
        if more:
            s, end = self.state(), self.state()
            self.free[a] += [s, end]
            self.free[part(s)] += [s, end]
            a = end
        return a, rest


def compile_rules(patterns: tuple[str, ...], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Transitions (state x byte) and, as bits, the patterns that each state accepts; state 0 starts.

    ``anywhere`` lets a match begin at any byte; otherwise all begin at the first.
    """
    nfa = _Nfa()
    start = nfa.state()
    ends = {}
    for k, p in enumerate(patterns):
        s = nfa.state()
        nfa.free[start].append(s)
        ends[nfa.add(p, s)] = 1 << k

    def closed(states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(s for s in found if nfa.read[s] or s in ends)

    first = closed({start})
    names, todo, table = {first: 0}, [first], []
    while todo:
        now = todo.pop(0)
        to: dict[int, set[int]] = {}
        for s in now | first if anywhere else now:
            if nfa.read[s]:
                for c in nfa.read[s][0]:
                    to.setdefault(c, set()).add(nfa.read[s][1])
        row = [0] * 256
        made: dict[frozenset[int], frozenset[int]] = {}
        for c in range(256):
            key = frozenset(to.get(c, ()))
            if key not in made:
                made[key] = closed(set(key)) | (first if anywhere else frozenset())
            if made[key] not in names:
                names[made[key]] = len(names)
                todo.append(made[key])
            row[c] = names[made[key]]
        table.append(row)
    table, accepts = np.array(table), np.array([sum(ends.get(s, 0) for s in state) for state in names])
    # States are the same while they accept the same rules and move to the same states.
    block = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == block.max():
            break
        block = finer
    order = {b: i for i, b in enumerate(dict.fromkeys(block.tolist()))}
    block = np.array([order[b] for b in block.tolist()])
    one = np.array([int(np.flatnonzero(block == i)[0]) for i in range(len(order))])
    return block[table[one]], accepts[one]


@functools.cache
def _combined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The automaton of all rules, and the bytes that can be no part of any match."""
    table, accepts = compile_rules(tuple(r[1] for r in RULES), anywhere=True)
    borders = np.ones(256, bool)
    for rule in range(len(RULES)):
        moves, _, dead = _single(rule)
        borders &= (np.array(moves) == dead).all(axis=0)
    return table.astype(np.int32).ravel(), accepts, borders


@functools.cache
def _single(rule: int) -> tuple[list[list[int]], list[int], int]:
    """One rule's own automaton, and the state in which nothing can match any more."""
    table, accepts = compile_rules((RULES[rule][2],), anywhere=False)
    dead = [s for s in range(len(table)) if not accepts[s] and (table[s] == s).all()]
    return table.tolist(), accepts.tolist(), dead[0] if dead else -1


def _matches(data: bytes, rule: int) -> list[tuple[int, int]]:
    """Leftmost, longest, non-overlapping matches whose value is long enough."""
    table, accepts, dead = _single(rule)
    found, at = [], 0
    while at < len(data):
        state, end = 0, -1
        for i in range(at, len(data)):
            state = table[state][data[i]]
            if state == dead:
                break
            if accepts[state]:
                end = i + 1
        if end < 0:
            at += 1
            continue
        value = data[at:end]
        if RULES[rule][0] == "assign":
            value = value[min(i for i in (value.find(b"="), value.find(b":")) if i >= 0) + 1:].lstrip(b" ")
            value = value[value[:1] in (b'"', b"'"):]
        if len(value) >= RULES[rule][3]:
            found.append((at, end))
        at = end
    return found


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, end, rules) of stretches in which rules match; no match crosses a stretch's border."""
    table, accepts, borders = _combined()
    if not len(data):
        return
    cuts = np.flatnonzero(borders[data]) + 1
    edges = np.union1d(cuts, offsets)
    lanes = edges[np.unique(np.searchsorted(edges, np.union1d(np.arange(0, len(data), LANE), offsets)))]
    lanes = np.union1d(lanes, [0, len(data)])
    start, length = lanes[:-1], np.diff(lanes)
    order = np.argsort(-length, kind="stable")
    start, length = start[order], length[order]
    state, hits = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
    live = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
    for i, n in enumerate(live.tolist()):
        state[:n] = table[(state[:n] << 8) + data[start[:n] + i]]
        hits[:n] |= accepts[state[:n]]
    for k in np.flatnonzero(hits):
        yield int(start[k]), int(start[k] + length[k]), int(hits[k])


def secrets_of(column: pa.Array) -> list[list[dict]]:
    """Spans in code points of every row, sorted by start and then by the rules' rank."""
    out: list[list] = [[] for _ in range(len(column))]
    for first, _, data, offsets in text_slices(column):
        for start, end, rules in _pieces(data, offsets):
            row = int(np.searchsorted(offsets, start, "right")) - 1
            text = data[start:end].tobytes()
            before = None
            for rule in range(len(RULES)):
                for a, b in _matches(text, rule) if rules >> rule & 1 else ():
                    if before is None:  # continuation bytes are not characters of their own
                        before = int(((data[offsets[row]:start] & 0xC0) != 0x80).sum())
                    chars = [before + int(((data[start:start + x] & 0xC0) != 0x80).sum()) for x in (a, b)]
                    out[first + row].append((chars[0], rule, chars[1]))
    return [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(x)] for x in out]


def _finder(names: list[str]) -> Callable:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(secrets_of(batch.column("text")), kind)], [*names, "secrets"])
    return run


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``secrets``: kind, start and end (exclusive, in code points) of each credential in ``text``.

    A column of that name is replaced. Null and empty texts have none. Kinds
    may overlap one another; matches of one kind do not.
    """
    documents = documents.drop("secrets")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(_finder(documents.columns), f"{fields}, secrets {SPANS}")


def mask(text: str | None, spans: list[dict]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at:s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def _masker(names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = secrets_of(batch.column("text"))
            text = pa.array([mask(t.as_py(), s) if s else t.as_py() for t, s in zip(batch.column("text"), found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else batch.column(c) for c in names], names)
    return run


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every credential in ``text`` replaced by its kind; null stays null."""
    return documents.mapInArrow(_masker(documents.columns), documents.schema)
