"""Near-duplicate texts by the Jaccard similarity of their word shingles.

A text is the set of its distinct shingles (runs of ``width`` words). Two texts
link when the shared part of their sets is at least ``share`` percent of the
union. The join is exact and never compares all texts:

1. Shingles get a global order that puts frequent ones last, by counts over the
   whole corpus. Two similar sets must share a shingle among the first few of each.
2. Texts that share such a shingle meet in its group. Each member is first paired
   with one leader, so a group of copies costs one pair a member and not all
   pairs. How many shingles each set has in each of ``BINS`` bins shows which pairs
   differ too much; only the sets of the others are sent on. These whole sets
   decide, and linked texts form components.
3. Members of a group that still lie in different components are paired with
   each other, filtered and verified in the same way. No link is lost: what is
   never compared is already connected.

Texts with equal sets act as one throughout and are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import IN_WORD, LOWER, StretchHash, mix, spans_of, text_slices
from basketlens.llm.components import connected_components
from basketlens.llm.storage import stored

#: Slots of the corpus-wide table of shingle counts; its size does not depend on the corpus.
SLOT_BITS = 20
#: Ids that may be broadcast (8 bytes each); beyond it the same join shuffles.
BROADCAST_IDS = 1 << 21
MEMBER_NAMES = ["doc_id", "text_id", "set_id", "n_shingles", "spread", "part", "counts"]
#: Bins that a set's shingles are counted in, one byte each.
BINS = 128
#: Members compared with a leader in one task.
LEADER_BLOCK = 2048

_HASH = StretchHash(11)
_PLACE = np.random.default_rng(12).integers(2**62, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct(tokens: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for sets of this size, sorting is faster than ``np.unique``."""
    tokens = np.sort(tokens)
    fresh = np.ones(len(tokens), bool)
    np.not_equal(tokens[1:], tokens[:-1], out=fresh[1:])
    return tokens[fresh]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct 64-bit shingles) for every row of a text column."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        start, stop, row = spans_of(IN_WORD[data], offsets)
        word = _HASH.of(_HASH.sums(data), start, stop)
        whole = np.zeros(max(0, len(word) - width + 1), np.uint64)
        for k in range(width):
            whole += word[k:k + len(whole)] * _PLACE[k]
        whole = mix(whole)
        at = np.searchsorted(row, np.arange(end - first + 1))
        for i in range(end - first):
            a, b = at[i], at[i + 1]
            if b - a >= width:
                yield first + i, _distinct(whole[a:b - width + 1])
            elif b > a:  # fewer words than a shingle has: the whole sequence counts as one
                yield first + i, mix((word[a:b] * _PLACE[:b - a]).sum(keepdims=True, dtype=np.uint64) + _PLACE[-(b - a)])
            else:
                yield first + i, np.zeros(0, np.uint64)


def set_id(tokens: np.ndarray) -> int:
    """One 64-bit id for a whole set of shingles, which are well mixed already."""
    return int((tokens.sum(keepdims=True, dtype=np.uint64) ^ np.uint64(len(tokens))).view(np.int64)[0])


def spread(tokens: np.ndarray) -> bytes:
    """How many shingles of a set fall in each bin, up to 255."""
    return np.minimum(np.bincount(tokens >> np.uint64(65 - BINS.bit_length()), minlength=BINS), 255).astype(np.uint8).tobytes()


def _members(width: int, parts: int = 64) -> Callable:
    """One row a text with the id, size and spread of its set, and the task's counts of all shingles by hash slot."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]

    def rows(*columns: list | pa.Array | None) -> pa.RecordBatch:
        n = max(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(n, t) if c is None else pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], MEMBER_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            ids, sizes, spreads, held, size = [], [], [], [], 0
            for _, s in shingle_sets(batch.column("text"), width):
                ids.append(set_id(s) if len(s) else None)
                sizes.append(len(s))
                spreads.append(spread(s) if len(s) else None)
                held.append(s)
                size += len(s)
                if size > 1 << 20:
                    total += np.bincount(np.concatenate(held) >> np.uint64(64 - SLOT_BITS), minlength=len(total))
                    held, size = [], 0
            if held:
                total += np.bincount(np.concatenate(held) >> np.uint64(64 - SLOT_BITS), minlength=len(total))
            if ids:
                yield rows(batch.column("doc_id"), batch.column("text_id"), ids, sizes, spreads, None, None)
        if total.any():
            yield rows(None, None, None, None, None, list(range(parts)), [x.astype(np.int32).tobytes() for x in np.split(total, parts)])
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
            new = np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
            total[part] = total[part] + new if part in total else new
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def frequency_levels(counts: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash slot are over the whole corpus, as 64 levels an octave."""
    counts = counts.repartition("part").mapInArrow(_add_counts, "part int, counts binary")
    total = np.ones(1 << SLOT_BITS, np.int64)
    step = len(total) // 64
    for part, data in counts.toLocalIterator():
        total[part * step:(part + 1) * step] += np.frombuffer(bytes(data), np.int64)
    return (np.log2(total) * 64).astype(np.uint16)


def _first(tokens: np.ndarray, levels: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` shingles by the global order: rarer slots first."""
    level = levels[tokens >> np.uint64(64 - SLOT_BITS)].astype(np.uint64)
    place = (level << np.uint64(48)) | (tokens >> np.uint64(16))
    chosen = np.argpartition(place, n - 1)[:n]
    return tokens[chosen[np.argsort(place[chosen])]]


def _prefix(size: int, share: int) -> int:
    """Similar sets share one of so many first shingles."""
    return size - (size * share + 99) // 100 + 1


def _prefixes(width: int, share: int, levels) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            tokens, ids, packed = [], [], []
            for _, s in shingle_sets(batch.column("text"), width):
                if not len(s) or (key := set_id(s)) in seen:
                    continue
                if len(seen) < 1 << 18:  # later stages drop the copies that are not remembered here
                    seen.add(key)
                n = _prefix(len(s), share)
                tokens.append(_first(s, levels.value, n).view(np.int64))
                ids.append(np.full(n, key, np.int64))
                packed.append((np.arange(n, dtype=np.int64) << 32) | len(s))
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (tokens, packed, ids)], ["token", "packed", "id"])
    return run


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by token: those whose token another text has too, each with the group's first row as leader."""
    names = ["token", "packed", "id", "leader_packed", "leader"]
    last = None  # leader of the group that the batch before ended in, and whether it is out already
    for batch in batches:
        if not batch.num_rows:
            continue
        token, packed, key = (batch.column(i).to_numpy() for i in range(3))
        if last is not None:
            token, packed, key = (np.concatenate([[x], y]) for x, y in zip(last[0], (token, packed, key), strict=True))
        fresh = np.r_[True, token[1:] != token[:-1]]
        lead = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        member = (key != key[lead]) & np.r_[True, (key[1:] != key[:-1]) | fresh[1:]]
        shown = np.zeros(len(token), bool)
        shown[lead[member]] = True
        end = int(lead[-1])
        out = bool(shown[end]) or (last is not None and end == 0 and last[1])
        if last is not None and last[1]:
            shown[0] = False
        rows = np.flatnonzero(member | shown)
        last = ((token[end], packed[end], key[end]), out)
        if len(rows):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (token[rows], packed[rows], key[rows], packed[lead[rows]], key[lead[rows]])], names)


def _may_link(a: str, b: str, share: int):
    """Whether what follows a shared shingle in both ordered sets is enough; packed holds position and size."""
    size = f"(({a} & 4294967295) + ({b} & 4294967295))"
    rest = f"least(({a} & 4294967295) - ({a} >> 32), ({b} & 4294967295) - ({b} >> 32))"
    return F.expr(f"{rest} * {100 + share} >= {size} * {share}")


def _alike(share: int) -> Callable:
    """Drop pairs that cannot link: sets differ at least by the sum of the differences in their bins."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for c in ("leader_spread", "spread"))
            size = batch.column("leader_size").to_numpy() + batch.column("size").to_numpy()
            apart = np.abs(a - b).sum(axis=1, dtype=np.int64)
            may = pa.array((size - apart) * 100 >= share * (size + apart))
            yield batch.select(["leader", "id"]).filter(may)
    return run


def _sets(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, sets = [], []
            for _, s in shingle_sets(batch.column("text"), width):
                if len(s) and (key := set_id(s)) not in seen:
                    if len(seen) < 1 << 18:
                        seen.add(key)
                    ids.append(key)
                    sets.append(s.tobytes())
                if len(ids) >= 512:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["id", "tokens"])
                    ids, sets = [], []
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], ["id", "tokens"])
    return run


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int((b[at] == a).sum())


def _verify(share: int) -> Callable:
    """Rows sorted by leader and block, the leader's own set first: the members that link with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, own = None, None
        for batch in batches:
            found_a, found_b = [], []
            leaders, ids = batch.column("leader").to_pylist(), batch.column("id").to_pylist()
            for i, (leader, key) in enumerate(zip(leaders, ids, strict=True)):
                if key == leader and leader == now:
                    continue
                tokens = np.frombuffer(batch.column("tokens")[i].as_buffer(), np.uint64)
                if key == leader:
                    now, own = leader, tokens.copy()
                    continue
                both = _shared(own, tokens)
                if both * 100 >= share * (len(own) + len(tokens) - both):
                    found_a.append(leader)
                    found_b.append(key)
            if found_a:
                yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])
    return run


def _links(documents: DataFrame, members: DataFrame, pairs: DataFrame, width: int, share: int) -> DataFrame:
    """The pairs (leader, id) whose whole sets are similar enough, as (a, b).

    One text of each set that takes part is read again, as long as their hashes can be broadcast.
    """
    spreads = members.where("set_id is not null").dropDuplicates(["set_id"])
    for key, prefix in (("id", ""), ("leader", "leader_")):
        pairs = pairs.join(spreads.select(F.col("set_id").alias(key), F.col("n_shingles").alias(f"{prefix}size"), F.col("spread").alias(f"{prefix}spread")), key)
    pairs = stored(pairs.mapInArrow(_alike(share), "leader long, id long"), "alike")
    count = pairs.groupBy("leader").agg(F.ceil(F.count("*") / LEADER_BLOCK).alias("blocks"))
    followers = pairs.join(count, "leader").select("leader", F.pmod(F.xxhash64("id"), "blocks").alias("block"), "id")
    leaders = count.select("leader", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("leader").alias("id"))
    wanted = stored(followers.union(leaders), "pairs")
    ids = wanted.select("id").distinct()
    texts = documents.select("text")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
        chosen = members.join(ids, members.set_id == ids.id, "left_semi").groupBy("set_id").agg(F.min("text_id").alias("text_id"))
        texts = texts.join(F.broadcast(chosen.select("text_id")), F.xxhash64("text") == F.col("text_id"), "left_semi")
    sets = texts.mapInArrow(_sets(width), "id long, tokens binary")
    sets = sets.join(ids, "id", "left_semi").dropDuplicates(["id"])
    rows = wanted.join(sets, "id").repartition("leader", "block")
    rows = rows.sortWithinPartitions("leader", "block", F.col("id") != F.col("leader"))
    return rows.mapInArrow(_verify(share), "a long, b long")


def near_duplicates(documents: DataFrame, width: int = 5, share: int = 80) -> DataFrame:
    """Group texts whose shingle sets are at least ``share`` percent alike.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest doc_id reachable over links, itself
    included. Null and wordless texts have an empty set and link with nothing.
    A text of fewer than ``width`` words is one shingle. Rows with equal texts
    link; a null doc_id is never the component's id unless all its ids are null.
    An empty table gives an empty result.
    """
    documents = documents.select("doc_id", "text")
    spark = documents.sparkSession
    hashed = documents.withColumn("text_id", F.xxhash64("text"))
    members = stored(hashed.mapInArrow(_members(width), "doc_id long, text_id long, set_id long, n_shingles long, spread binary, part int, counts binary"), "members")
    levels = spark.sparkContext.broadcast(frequency_levels(members.where("part is not null").select("part", "counts")))
    members = members.where("part is null").drop("part", "counts")
    rows = documents.select("text").mapInArrow(_prefixes(width, share, levels), "token long, packed long, id long")
    rows = rows.repartition("token").sortWithinPartitions("token", "packed", "id")
    groups = stored(rows.mapInArrow(_groups, "token long, packed long, id long, leader_packed long, leader long"), "groups")

    stars = groups.where("id <> leader").where(_may_link("packed", "leader_packed", share)).select("leader", "id").distinct()
    links = stored(_links(documents, members, stars, width, share), "links")
    roots = stored(connected_components(links), "roots")

    labelled = groups.select("token", "packed", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = labelled.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("token")
    labelled = stored(labelled.join(mixed, "token", "left_semi"), "mixed")
    x, y = labelled.alias("x"), labelled.alias("y")
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root")) & _may_link("x.packed", "y.packed", share))
    rest = rest.select(F.col("x.id").alias("leader"), F.col("y.id").alias("id")).distinct()
    tried = stars.select(F.least("leader", "id").alias("leader"), F.greatest("leader", "id").alias("id"))
    more = stored(_links(documents, members, rest.join(tried, ["leader", "id"], "left_anti"), width, share), "more_links")
    roots = connected_components(roots.select(F.col("id").alias("a"), F.col("root").alias("b")).union(more))

    classes = members.groupBy("set_id").agg(F.min("doc_id").alias("least")).where("set_id is not null")
    classes = classes.join(roots.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "root").select("set_id", "component_id")
    return members.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
