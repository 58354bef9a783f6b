"""Find phrases whose words occur together more often than apart.

Every run of one to five words is counted, and none is written out before it is
known to be frequent:

1. A running polynomial over a text's bytes gives the fingerprint of any run
   at once. Words are counted first, then pairs of frequent words, then longer
   runs of frequent pairs, as no run is more frequent than its parts. A bitmap
   of fixed size tells tasks which parts are frequent. It may let more through,
   which costs time and changes nothing.
2. The shuffle adds up fingerprints only. The frequent ones are looked up in the
   texts once more. Each occurrence is compared with the text that the first one
   of its fingerprint points to, and the texts themselves are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.columns import LOWER, StretchHash, mix, spans_of, text_slices
from basketlens.llm.storage import stored

#: Bits of the largest bitmap of frequent fingerprints (128 MB).
MOST_BITS = 30
#: Fingerprints that a task counts before it passes them on.
PORTION = 1 << 20
#: Bytes of text whose runs are worked out at once, each of which takes a hundred times that in memory.
TEXT_BYTES = 1 << 19
#: Parts of a language whose phrases are ranked apart at first.
SHARES = 64

_HASH = StretchHash(31)
_WORD, _BREAK = np.ones(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD[[0x20, 0x09]] = False
_WORD &= ~_BREAK


class _Text:
    """Words of some texts, put one space apart, and the fingerprints of their runs."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salt: np.ndarray):
        data = LOWER[data]
        start, end, self.row = spans_of(_WORD[data], offsets)
        breaks = np.r_[0, np.cumsum(_BREAK[data])]
        self.piece = np.r_[0, np.cumsum((breaks[start[1:]] != breaks[start[:-1]]) | (self.row[1:] != self.row[:-1]))] if len(start) else start
        size = end - start
        self.end = np.cumsum(size + 1) - 1
        self.start = self.end - size
        self.data = np.full(int(size.sum()) + len(size), 32, np.uint8)
        inside = np.ones(len(self.data), bool)
        inside[self.end] = False
        self.data[inside] = data[_WORD[data]]
        self.sums, self.salt = _HASH.sums(self.data), salt

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of every run of ``width`` words within a piece; languages have their own."""
        first = np.arange(max(0, len(self.piece) - width + 1))
        first = first[self.piece[first] == self.piece[first + width - 1]] if len(first) else first
        return first, mix(_HASH.of(self.sums, self.start[first], self.end[first + width - 1]) ^ self.salt[self.row[first]])


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, _Text]]:
    salt = batch.column("salt").to_numpy().view(np.uint64)
    for first, end, data, offsets in text_slices(batch.column("text"), TEXT_BYTES):
        yield first, _Text(data, offsets, salt[first:end])


def _known(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each fingerprint."""
    at = prints >> np.uint64(64 - (len(bits) * 8).bit_length() + 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _counts(widths: range, parts) -> Callable:
    """Count runs of some lengths, only those whose parts (one word, or two if longer) are all frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, text in _texts(batch):
                good = None
                if parts is not None:
                    first, prints = text.runs(min(widths) - 1)
                    good = np.zeros(len(text.piece) + 1, np.int64)
                    good[first + 1] = _known(parts.value, prints)
                    good = np.cumsum(good)
                for width in widths:
                    first, prints = text.runs(width)
                    if good is not None:
                        inner = width - min(widths) + 2
                        prints = prints[good[first + inner] - good[first] == inner]
                    held.append(prints)
                    size += len(prints)
                if size >= PORTION:
                    yield _counted(held)
                    held, size = [], 0
        if size:
            yield _counted(held)
    return run


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    """Each fingerprint and how often it occurs; empties ``held``, so that nothing is kept twice."""
    prints = np.concatenate(held)
    held.clear()
    prints.sort()
    at = np.flatnonzero(np.r_[True, prints[1:] != prints[:-1]])
    return pa.RecordBatch.from_arrays([pa.array(prints[at].view(np.int64)), pa.array(np.diff(at, append=len(prints)))], ["print", "n"])


def _bitmap(bits: int, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[int, np.ndarray] = {}
        step = (1 << bits) // parts
        for batch in batches:
            at = batch.column("print").to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            part = at // np.uint64(step)
            for p in np.unique(part).tolist():
                inner = at[part == p] - np.uint64(p * step)
                np.bitwise_or.at(maps.setdefault(p, np.zeros(step // 8, np.uint8)), inner >> np.uint64(3), np.uint8(1) << (inner & np.uint64(7)).astype(np.uint8))
        for p, flags in maps.items():
            yield pa.RecordBatch.from_arrays([pa.array([p], pa.int32()), pa.array([flags.tobytes()], pa.binary())], ["part", "bits"])
    return run


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """Fingerprints as a bitmap with 16 bits for each, as far as its largest size allows."""
    bits, parts = min(MOST_BITS, max(20, (16 * frequent.count()).bit_length())), 64
    rows = frequent.withColumn("part", F.shiftrightunsigned("print", 58)).repartition("part").select("print").mapInArrow(_bitmap(bits, parts), "part int, bits binary")
    out = np.zeros((1 << bits) // 8, np.uint8)
    step = len(out) // parts
    for part, flags in rows.toLocalIterator():
        out[part * step:(part + 1) * step] |= np.frombuffer(bytes(flags), np.uint8)
    return out


def _phrases(longest: int, frequent) -> Callable:
    """Count the texts of runs with a frequent fingerprint, and all words of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            langs = batch.column("lang")
            for row, text in _texts(batch):
                words = np.bincount(text.row, minlength=len(text.salt))
                held.append(pa.table([langs.slice(row, len(words)), pa.array([""]).take(np.zeros(len(words), int)), words], ["lang", "phrase", "n"]))
                for first, width, counts in _distinct(text, longest, frequent.value):
                    phrases = _strings(text.data, text.start[first], text.end[first + width - 1])
                    held.append(pa.table([langs.take(pa.array(row + text.row[first])), phrases, counts], ["lang", "phrase", "n"]))
                    size += len(first)
                if size >= PORTION // 4:  # texts take more room than fingerprints
                    yield from _summed(held)
                    held, size = [], 0
        if held:
            yield from _summed(held)
    return run


def _distinct(text: _Text, longest: int, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each length, where runs with a frequent fingerprint first occur, and how often each does.

    Words get numbers that are equal only where their bytes are, so longer runs are
    compared word by word. A run that shares a fingerprint with other words stands by itself.
    """
    number = None
    for width in range(1, longest + 1):
        first, prints = text.runs(width)
        if number is not None:
            keep = _known(frequent, prints)
            first, prints = first[keep], prints[keep]
        if not len(first):
            continue
        _, pointer, which = np.unique(prints, return_index=True, return_inverse=True)
        other = first[pointer][which]
        if number is None:
            same = _equal(text.data, text.start, text.end, text.start[other], text.end[other])
            number = np.where(same, which, len(pointer) + first)
        else:
            same = np.ones(len(first), bool)
            for i in range(width):
                same &= number[first + i] == number[other + i]
        found = np.r_[pointer, np.flatnonzero(~same)]
        counts = np.r_[np.bincount(which[same], minlength=len(pointer)), np.ones(len(found) - len(pointer), np.int64)]
        if width == 1:
            keep = _known(frequent, prints[found])
            found, counts = found[keep], counts[keep]
        yield first[found], width, counts


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts from each ``start`` to its ``end``."""
    offsets = np.r_[0, np.cumsum(end - start)]
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def _summed(held: list[pa.Table]) -> list[pa.RecordBatch]:
    found = pa.concat_tables(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return found.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches()


def _equal(data: np.ndarray, a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray) -> np.ndarray:
    """Whether the bytes from ``a`` to ``a_end`` are those from ``b`` to ``b_end``, for each pair."""
    same = a_end - a == b_end - b
    size = np.where(same, a_end - a, 0)
    step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    wrong = data[np.repeat(a, size) + step] != data[np.repeat(b, size) + step]
    return same & (np.bincount(np.repeat(np.arange(len(size)), size)[wrong], minlength=len(size)) == 0)


def count_phrases(documents: DataFrame, least: int = 100, longest: int = 5) -> DataFrame:
    """All runs of up to ``longest`` words that occur ``least`` times or more in their language: ``lang``, ``phrase``, ``n``.

    The row with an empty phrase has the number of all words of the language.
    """
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    salted = documents.select(F.xxhash64("lang").alias("salt"), "lang", "text")
    context, levels, bits = documents.sparkSession.sparkContext, [], None
    for widths in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if widths and min(widths) <= longest:
            counted = salted.select("salt", "text").mapInArrow(_counts(widths, bits), "print long, n long")
            levels.append(stored(counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print"), "frequent"))
            bits = context.broadcast(_frequent_bits(levels[-1]))
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    found = salted.mapInArrow(_phrases(longest, context.broadcast(_frequent_bits(every))), "lang string, phrase string, n long")
    return stored(found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, inside: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two words or more in each language whose parts attract each other most.

    ``documents`` needs ``text`` and ``lang``; null texts are empty and null
    languages are ``und``. A-Z count as a-z. Punctuation and line breaks end a
    phrase, blanks and tabs only its words. A phrase needs ``least`` occurrences.
    Cut in two, its score is 1000 times how much more often the parts meet than
    they would by chance, rounded down, at the cut where that is least. Phrases
    with ``inside`` percent of their occurrences in one longer phrase are left
    out. Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts), ``n`` (all words) and ``score``; ties go to the more
    frequent phrase, then by its bytes. Empty tables give an empty result.
    """
    counts = count_phrases(documents, least, longest)
    total = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase <> ''")
    words = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")

    def joined(start: str, size: str) -> str:
        return f"array_join(slice(words, {start}, {size}), ' ')"
    cuts = words.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(joined("1", "k")).alias("left"), F.expr(joined("k + 1", "size(words) - k")).alias("right"))
    # Phrases come before languages in all keys: sorting then seldom compares more than a few bytes.
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), [side, "lang"])
    cuts = cuts.join(F.broadcast(total), "lang")
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * cast(total as decimal(38, 0))) div (cast(l as decimal(38, 0)) * cast(r as decimal(38, 0)))")
    scored = cuts.groupBy("phrase", "lang").agg(F.first("a").alias("a"), F.first("total").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    longer = words.where("size(words) > 2").select("lang", "a", F.explode(spans).alias("phrase"))
    longer = longer.groupBy("phrase", "lang").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["phrase", "lang"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < inside * F.col("a")))
    # The best of each share of a language are found first, so no task ranks a whole language.
    kept = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
