"""Remove passages that occur more than once in a collection of texts.

A byte goes if any string of ``length`` bytes around it also starts somewhere
else. Comparing the suffixes of all texts would need one array of the whole
corpus, so equal strings are brought together first:

1. Each start position is filed under the smallest hash of the short runs inside
   its string. Equal strings have the same smallest hash, and neighbouring starts
   mostly share it, so a text falls into stretches of starts, each with its own
   anchor. An anchor that occurs once in the corpus ends the search for its stretch.
2. Stretches with equal content repeat as a whole.
3. Different stretches under one anchor are compared by a suffix array, built by
   two-stage sorting: only suffixes smaller than their successors are sorted, the
   rest follow from a scan over the buckets, and adjacent common prefixes show
   which strings repeat. Anchors with very many different stretches are compared
   by a hash of every string instead, which splits over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import StretchHash, free_name, text_slices
from basketlens.llm.storage import stored

#: Bytes of the short runs that anchors are chosen from.
RUN = 32
#: Starts in a stretch, at most; only periodic text has longer ones.
LONGEST = 1024
#: Different stretches under one anchor that a suffix array compares.
COMPARED = 1024
#: Bytes that one suffix array covers, but for the group that it ends in.
PORTION = 1 << 19

_HASH = StretchHash(31)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima in blocks of that size."""
    n = len(x) - width + 1
    full = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    full[:len(x)] = x
    full = full.reshape(-1, width)
    ahead = np.minimum.accumulate(full, axis=1).ravel()
    back = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.r_[False, mask, False].astype(np.int8))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _stretches(length: int) -> Callable:
    names = ["anchor", "content", "size", "again", "row", "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row").to_numpy()
            for first, _, data, offsets in text_slices(batch.column("text")):
                n = len(data) - length + 1
                if n < 1:
                    continue
                sums = _HASH.sums(data)
                at = np.arange(len(data) - RUN + 1)
                runs = _HASH.of(sums, at, at + RUN)
                # The first place with the smallest upper bits; what it holds is the anchor.
                place = _sliding_least((runs >> np.uint64(40) << np.uint64(40)) | at.view(np.uint64), length - RUN + 1) & np.uint64(2**40 - 1)
                least = runs[place]
                moved = np.r_[0, np.cumsum(place[1:] != place[:-1])]
                inside = np.ones(n, bool)
                for edge in offsets[1:-1].tolist():
                    inside[max(0, edge - length + 1):edge] = False
                fresh = inside.copy()
                fresh[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
                start = np.flatnonzero(fresh)
                if not len(start):
                    continue
                ends = _true_runs(inside)[1]
                stop = np.minimum(np.r_[start[1:], n], ends[np.searchsorted(ends, start, "right")])
                parts = -(-(stop - start) // LONGEST)
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                start, stop = np.repeat(start, parts) + part * LONGEST, np.repeat(stop, parts)
                stop = np.minimum(stop, start + LONGEST)
                row = np.searchsorted(offsets, start, "right") - 1
                content = _HASH.of(sums, start, stop + length - 1)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (least[start].view(np.int64), content.view(np.int64), (stop - start).astype(np.int32), moved[stop - 1] > moved[start], keys[first + row], start - offsets[row])], names)
    return run


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Wanted positions of ``text`` (which must end in a zero byte) in the order of their suffixes.

    Suffixes that agree on ``depth`` bytes stay together in any order.
    """
    n = len(text)
    differs = np.where(np.r_[text[:-1] != text[1:], True], np.arange(n), n)
    differs = np.minimum.accumulate(differs[::-1])[::-1]
    rises = text[differs] < text[np.minimum(differs + 1, n - 1)]  # smaller than its successor
    rises[-1] = True
    need, new = wanted.copy(), np.flatnonzero(wanted)
    while len(new):  # a falling suffix takes its place from its successor
        new = new[~rises[new]] + 1
        new = new[~need[new]]
        need[new] = True
    data = text.tobytes()
    sorted_first = np.array(sorted(np.flatnonzero(need & rises).tolist(), key=lambda p: data[p:p + depth]), np.int64)
    border = np.searchsorted(text[sorted_first], np.arange(257))
    falling = need & ~rises
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for c in range(256):
        bucket, wave = [], np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[falling[wave] & (text[wave] == c)]
        bucket.append(sorted_first[border[c]:border[c + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[falling[before] & (text[before] != c)]
        for d in np.unique(text[before]).tolist():
            waiting[d].append(before[text[before] == d])
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated_starts(text: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Which wanted positions begin a string of ``length`` bytes that another one begins too."""
    order = suffix_order(text, wanted, length)
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,))
    a, b = order[:-1], order[1:]
    for k in [*range(0, length - 7, 8), length - 8]:
        same = words[a + k] == words[b + k]
        a, b = a[same], b[same]
    out = np.zeros(len(text), bool)
    out[a] = out[b] = True
    return out


def _compare(length: int) -> Callable:
    def spans(rows: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r[4] for r in rows) + bytes(8), np.uint8)
        begin = np.cumsum([0] + [len(r[4]) for r in rows])
        wanted = np.zeros(len(text), bool)
        for (_, _, _, size, _), b in zip(rows, begin.tolist(), strict=False):
            wanted[b:b + size] = True
        start, stop = _true_runs(repeated_starts(text, wanted, length))
        owner = np.searchsorted(begin, start, "right") - 1
        at = np.array([r[2] for r in rows])[owner] - begin[owner]
        return pa.RecordBatch.from_arrays([pa.array([rows[i][1] for i in owner.tolist()], pa.int64()), pa.array(at + start), pa.array(at + stop - 1 + length)], ["row", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for r in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "at", "size", "part")), strict=True):
                if size >= PORTION and r[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(r)
                size += len(r[4])
        if held:
            yield spans(held)
    return run


def _strings(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, size, part in zip(*(batch.column(c).to_pylist() for c in ("row", "at", "size", "part")), strict=True):
                p = np.arange(size)
                found = _HASH.of(_HASH.sums(np.frombuffer(part, np.uint8)), p, p + length)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(size, row)), pa.array(at + p)], ["string", "row", "start"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each wanted stretch."""
    names = ["anchor", "hot", "row", "at", "size", "part"]
    for batch in batches:
        for text, row, wanted in zip(batch.column("text"), batch.column("row").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
            data = text.as_buffer()
            rows = [(w["anchor"], w["hot"], row, w["at"], w["size"], data[w["at"]:w["end"]].to_pybytes()) for w in wanted]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], names)


def _keep(names: list[str], found: str) -> Callable:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, gone, removed, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column(found).to_pylist(), strict=True):
                data = (text.as_py() or "").encode()
                merged: list[dict] = []
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                size.append(len(data))
                gone.append(sum(s["end"] - s["start"] for s in merged))
                removed.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())], [*names, "n_bytes", "n_removed", "removed", "kept"])
    return run


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Add what is left of each ``text`` (as UTF-8) without repeated strings of ``length`` bytes.

    ``documents`` needs ``doc_id`` and ``text``. Added columns, which replace any
    of the same names: ``n_bytes``, ``n_removed``, ``removed`` (start and end of
    each run of removed bytes) and ``kept``. All copies of a string go, also
    those inside one text, and rows that repeat one another lose everything
    that is long enough. Strings are judged on the input. Null counts as empty.
    """
    if length < 2 * RUN:
        raise ValueError(f"length must be at least {2 * RUN}")
    documents = documents.drop("n_bytes", "n_removed", "removed", "kept")
    names = documents.columns
    mark, found = free_name(names, "row"), free_name(names, "spans")
    known = documents.withColumn(mark, F.xxhash64("doc_id", "text"))
    texts = known.select(F.col(mark).alias("row"), F.col("text").cast("binary").alias("text")).where(F.length("text") >= length)

    places = stored(texts.mapInArrow(_stretches(length), "anchor long, content long, size int, again boolean, row long, at long"), "stretches")
    often = places.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("anchor")
    places = stored(places.join(often, "anchor", "left_semi"), "repeated-anchors")
    contents = stored(places.groupBy("anchor", "content", "size").agg(F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct("row", "at")).alias("one")), "contents")
    whole = places.join(contents.where("n > 1").select("anchor", "content", "size"), ["anchor", "content", "size"], "left_semi")
    whole = whole.select("row", F.col("at").alias("start"), (F.col("at") + F.col("size") + (length - 1)).alias("end"))

    mixed = contents.groupBy("anchor").agg(F.count("*").alias("different"), F.max("again").alias("again")).where("different > 1 or again").drop("again")
    wanted = contents.join(mixed, "anchor").select("one.row", F.struct("anchor", (F.col("different") > COMPARED).alias("hot"), "one.at", "size", (F.col("one.at") + F.col("size") + (length - 1)).alias("end")).alias("w"))
    wanted = wanted.groupBy("row").agg(F.collect_list("w").alias("wanted"))
    parts = texts.dropDuplicates(["row"]).join(wanted, "row").mapInArrow(_cut, "anchor long, hot boolean, row long, at long, size int, part binary")
    parts = stored(parts, "compared")
    pairs = parts.where("not hot").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(length), "row long, start long, end long")
    strings = parts.where("hot").mapInArrow(_strings(length), "string long, row long, start long")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    hot = strings.join(twice, "string", "left_semi").select("row", "start", (F.col("start") + length).alias("end"))

    spans = whole.union(pairs).union(hot).groupBy(F.col("row").alias(mark)).agg(F.collect_set(F.struct("start", "end")).alias(found))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    joined = known.join(spans, mark, "left").select(*names, found)
    return joined.mapInArrow(_keep(names, found), f"{fields}, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
