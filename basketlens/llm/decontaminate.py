"""Find passages of benchmark items in documents.

Items and documents are normalised to lower-case words. Every window of
``width`` words of an item is a pattern of one Aho-Corasick automaton, which
reads each document once and reports all windows, overlapping ones included.
Hits are mapped back to words and characters of the original text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Benchmark text held by one automaton, in characters; a larger benchmark is scanned for in several passes.
AUTOMATON_CHARS = 8 << 20

#: Words are runs of digits, letters and anything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_KEEP = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

HITS = "n_words long, hits array<struct<start:long,end:long,item_id:string>>"


def normalised(text: str | None) -> list[bytes]:
    """The words of a text with A-Z lower-cased, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


def automaton(items: list[tuple[str, str]], width: int) -> ahocorasick.Automaton:
    """All windows of the items; each holds its number of words and the ids of its items."""
    windows: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = normalised(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            part = words[i:i + width]
            windows.setdefault(b" ".join(part), (len(part), set()))[1].add(item)
    found = ahocorasick.Automaton()
    for window, (n, ids) in windows.items():
        found.add_word(f" {window.decode('latin-1')} ", (n, sorted(ids)))
    if windows:
        found.make_automaton()
    return found


def scan(words: list[bytes], patterns: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(first word, end word, item) of every window that occurs."""
    if not len(patterns) or not words:
        return []
    text = f" {b' '.join(words).decode('latin-1')} "
    hits, at, word = [], 0, 0
    for end, (n, ids) in patterns.iter(text):
        word += text.count(" ", at, end)  # words that end before this place
        at = end
        hits += [(word - n, word, item) for item in ids]
    return hits


_built: dict[str, ahocorasick.Automaton] = {}


def _scanner(items, key: str, width: int, columns: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _built:  # once in a worker's life
            _built.clear()
            _built[key] = automaton(items.value, width)
        for batch in batches:
            counts, hits = [], []
            old = batch.column("hits").to_pylist() if "hits" in columns else [None] * batch.num_rows
            for text, before in zip(batch.column("text"), old, strict=True):
                words = normalised(text.as_py())
                counts.append(len(words))
                hits.append((before or []) + [{"start": s, "end": e, "item_id": i} for s, e, i in scan(words, _built[key])])
            kept = [c for c in batch.schema.names if c not in ("n_words", "hits")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string())])))], [*kept, "n_words", "hits"])
    return run


def _portions(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in portions that fit one automaton."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null").distinct().toLocalIterator():
        held.append((item, text))
        size += len(text)
        if size >= AUTOMATON_CHARS:
            yield held
            held, size = [], 0
    yield held


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 13, least_percent: int = 5) -> DataFrame:
    """Add contamination columns to ``documents``: which words lie in a benchmark passage.

    A passage is ``width`` consecutive words of a benchmark item, or all of a
    shorter item. Added columns, which replace any of the same names:
    ``n_words``; ``hits`` (start and end word and item_id of each occurrence);
    ``n_hit`` (words inside any occurrence); ``items`` (sorted distinct item
    ids); and ``contaminated``: something is hit, and at least ``least_percent``
    percent of the words. A null text has no words. Items with a null id or
    text are ignored, as are repeated items. Empty tables give no hits.
    """
    spark = documents.sparkSession
    added = ["n_words", "hits", "n_hit", "items", "contaminated"]
    out = documents.drop(*added)
    for items in _portions(benchmark):
        shared = spark.sparkContext.broadcast(items)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema if f.name not in added)
        out = out.mapInArrow(_scanner(shared, uuid.uuid4().hex, width, out.columns), f"{fields}, {HITS}" if fields else HITS)
    # Union of word spans: each hit adds what lies beyond the furthest end so far.
    covered = F.aggregate(F.array_sort("hits"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                          lambda s, h: F.struct((s["n"] + F.greatest(F.lit(0).cast("long"), h["end"] - F.greatest(h["start"], s["end"]))).alias("n"), F.greatest(s["end"], h["end"]).alias("end")),
                          lambda s: s["n"])
    out = out.withColumns({"n_hit": covered, "items": F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))})
    return out.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {least_percent} * n_words"))


def character_spans(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Where spans of words begin and end in the original text, in characters."""
    words = [m.span() for m in WORD.finditer(text)]
    return [(words[a][0], words[b - 1][1]) for a, b in hits]
