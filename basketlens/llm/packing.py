"""Pack texts into training sequences of a fixed length by conflict-aware best fit.

A sequence must not hold two texts of one source or of one group of
duplicates. Bins are kept in the order of their free room, and each carries
bitmaps of the sources and duplicate groups inside. For every piece, the search
starts at the tightest bin with enough room and goes on to the next larger one
until a bin has no conflict.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import IN_WORD, StretchHash, mix, spans_of, text_slices
from basketlens.llm.storage import stored

#: Rows packed together; bins never span such shards.
SHARD_ROWS = 4096

_HASH = StretchHash(14)
_PLACE = np.uint64(0x9E3779B97F4A7C15)

PACKED = "doc_id long, piece int, start long, length long, shard long, bin long, offset long"


def best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) for each (length, conflicts), in the order given; conflicts is a bitmap."""
    rooms: list[int] = []  # free room of the open bins, each value once, ascending
    bins: dict[int, list[tuple[int, int]]] = {}  # by free room: (bitmap, bin)
    placed, count = [], 0
    for length, conflicts in pieces:
        found = None
        for at in range(bisect.bisect_left(rooms, length), len(rooms)):
            same = bins[rooms[at]]
            found = next((i for i, (held, _) in enumerate(same) if not held & conflicts), None)
            if found is not None:
                break
        if found is None:
            room, held, number = capacity, 0, count
            count += 1
        else:
            room = rooms[at]
            held, number = same.pop(found)
            if not same:
                del bins[room], rooms[at]
        placed.append((number, capacity - room))
        if left := room - length:
            if left not in bins:
                bins[left] = []
                bisect.insort(rooms, left)
            bins[left].append((held | conflicts, number))
    return placed


def _packer(capacity: int):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sources = {s: i for i, s in enumerate(sorted(rows["source"].dropna().unique()))}
        repeated = [(c, k) for c in ("group", "cluster") for k, n in sorted(Counter(rows[c].dropna().tolist()).items()) if n > 1]
        groups = {g: len(sources) + i for i, g in enumerate(repeated)}
        pieces = []
        for doc, length, source, group, cluster in rows[["doc_id", "n_tokens", "source", "group", "cluster"]].itertuples(index=False):
            bits = 1 << sources[source] if source in sources else 0
            for g in (("group", group), ("cluster", cluster)):
                bits |= 1 << groups[g] if g in groups else 0
            for piece, start in enumerate(range(0, max(1, length), capacity)):
                pieces.append((min(capacity, length - start), bits, doc, piece, start))
        pieces.sort(key=lambda p: (-p[0], pd.isna(p[2]), p[2], p[3]))
        placed = best_fit([p[:2] for p in pieces], capacity)
        out = [(doc, piece, start, length, key[0], number, offset) for (length, _, doc, piece, start), (number, offset) in zip(pieces, placed, strict=True)]
        return pd.DataFrame(out, columns=[x.split()[0] for x in PACKED.split(", ")]).astype({"doc_id": "Int64"})
    return run


def row_key() -> Column:
    """Names a document's row, as ids may repeat or be null."""
    return F.xxhash64("doc_id", "text")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its number of words and a hash of their sequence, which is null if there are none."""
    for batch in batches:
        counts, groups = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for first, end, data, offsets in text_slices(batch.column("text")):
            start, stop, row = spans_of(IN_WORD[data], offsets)
            at = np.searchsorted(row, np.arange(end - first + 1))
            place = (np.arange(len(row)) - at[row]).astype(np.uint64)
            sums = np.zeros(len(row) + 1, np.uint64)
            np.cumsum(mix(_HASH.of(_HASH.sums(data), start, stop) + place * _PLACE), out=sums[1:])
            counts.append(np.diff(at))
            groups.append(sums[at[1:]] - sums[at[:-1]])
        count = np.concatenate(counts)
        group = pa.array(np.concatenate(groups).view(np.int64), mask=count == 0)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "row")), pa.array(count), group], ["doc_id", "source", "row", "n_tokens", "group"])


def pack_documents(documents: DataFrame, capacity: int = 2048, clusters: DataFrame | None = None) -> DataFrame:
    """Assign every text of ``documents`` (doc_id, text, source) to training sequences of ``capacity`` tokens.

    Tokens are words between white space. A longer text is cut into pieces of
    ``capacity`` tokens and a rest. Texts that are equal but for case and white
    space form a group of duplicates. So do texts with the same ``cluster`` in
    ``clusters``, which names each row by its ``row_key()`` in ``row``. Returns one
    row per piece: where it starts in its text, its length, its sequence
    (``shard``, ``bin``) and its ``offset`` there. Null and empty texts have one piece of length 0. A null
    source conflicts with nothing; a null doc_id stays null. Repeated rows are
    packed each. Shards hold about ``SHARD_ROWS`` rows whatever their source.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), row_key().alias("row"), F.lower("text").alias("text"))
    rows = rows.mapInArrow(_measure, "doc_id long, source string, row long, n_tokens long, group long")
    rows = rows.withColumn("row", F.when(F.col("n_tokens") > 0, F.col("row")))
    rows = stored(rows, "lengths")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    rows = rows.join(clusters, "row", "left") if clusters is not None else rows.withColumn("cluster", F.lit(None).cast("long"))
    shard = F.pmod(F.xxhash64("doc_id", "group", "source"), F.lit(shards))
    return rows.groupBy(shard.alias("shard")).applyInPandas(_packer(capacity), PACKED)
