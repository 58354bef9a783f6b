"""Score texts for toxicity by tagging their toxic words.

A linear-chain conditional random field gives every word one of two tags. Its
features are the word and its beginnings, so it knows inflected forms that it
has not met. Word labels for training come from document labels: a word of a
toxic document is toxic if the word or one of its beginnings is significantly
more frequent in toxic documents than in clean ones. Forward-backward marginals
say how likely each word is toxic; they add up to the document's score and
point out the offending places.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.columns import LOWER, StretchHash, spans_of, text_slices

#: Labelled documents that the model is fitted on, at most, and bytes of their texts.
TRAINING_DOCUMENTS, TRAINING_BYTES = 4000, 5_000_000
SLOTS = 1 << 18
#: Bytes of a word's beginnings that are features, besides the whole word.
BEGINNINGS = (5, 6, 7, 8)
#: Words that a chain's lanes advance through together.
LANE = 512
SPANS = "array<struct<start:long,end:long>>"

_HASH = StretchHash(21)
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word, and its features as slots (word x feature)."""
    data = LOWER[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    data[accented] += 32  # capital letters of Latin-1 in UTF-8
    start, end, row = spans_of(_LETTER[data], offsets)
    sums = _HASH.sums(data)
    slots = [_HASH.of(sums, start, end)] + [_HASH.of(sums, start, np.minimum(end, start + n)) + np.uint64(n) for n in BEGINNINGS]
    return start, end, row, np.stack([(s >> np.uint64(46)).astype(np.int32) for s in slots], axis=1)


def _chain(odds: np.ndarray, first: np.ndarray, moves: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Share of tag 1 in the messages that run along the words.

    odds: of tag 1 at each word; first: whether a text begins there. The words
    are cut into lanes of equal length that advance together: once as matrices,
    which tells how each lane changes any message that enters it, and once more
    with the message that does.
    """
    n = len(odds)
    lanes = -(-n // LANE)
    x = np.ones(lanes * LANE)
    x[:n] = odds
    new = np.zeros(lanes * LANE, bool)
    new[:n] = first
    x, new = (np.ascontiguousarray(z.reshape(lanes, LANE).T) for z in (x, new))

    def step(a, b, i):  # weights of both tags after word i of every lane
        c, d = a * moves[0, 0] + b * moves[1, 0], (a * moves[0, 1] + b * moves[1, 1]) * x[i]
        c, d = np.where(new[i], begin[0], c), np.where(new[i], begin[1] * x[i], d)
        return c, d

    one, two = (np.ones(lanes), np.zeros(lanes)), (np.zeros(lanes), np.ones(lanes))
    for i in range(LANE):
        one, two = step(*one, i), step(*two, i)
        total = one[0] + one[1] + two[0] + two[1]
        one, two = (one[0] / total, one[1] / total), (two[0] / total, two[1] / total)
    enter, now = np.zeros((2, lanes)), (0.5, 0.5)
    for k, (a, b, c, d) in enumerate(zip(*(z.tolist() for z in (*one, *two)), strict=True)):
        enter[:, k] = now
        p, q = now[0] * a + now[1] * c, now[0] * b + now[1] * d
        now = (p / (p + q), q / (p + q)) if p + q > 0 else (0.5, 0.5)
    out, (a, b) = np.empty((LANE, lanes)), enter
    for i in range(LANE):
        a, b = step(a, b, i)
        total = a + b
        a, b = a / total, b / total
        out[i] = b
    return out.T.ravel()[:n]


@dataclass
class ToxicityModel:
    """Weights of the tagger and of the step from words to a document's score."""

    weights: np.ndarray
    moves: np.ndarray
    begin: np.ndarray
    document: tuple[float, float]

    def messages(self, slots: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward and backward shares of tag 1, and each word's own odds."""
        odds = np.exp(np.clip(sum(self.weights[slots[:, k]] for k in range(slots.shape[1])), -30, 30))
        fresh = np.r_[True, row[1:] != row[:-1]]
        last = np.r_[fresh[1:], True]
        forward = _chain(odds, fresh, self.moves, self.begin)
        backward = _chain(odds[::-1], last[::-1], self.moves.T, np.ones(2))[::-1]
        return forward, backward, odds

    def marginals(self, slots: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How likely each word is toxic, given its whole text."""
        if not len(row):
            return np.zeros(0)
        forward, backward, odds = self.messages(slots, row)
        yes, no = forward * backward / odds, (1 - forward) * (1 - backward)
        return yes / np.maximum(yes + no, 1e-300)

    def score(self, marginals: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
        a, b = self.document
        return 1 / (1 + np.exp(-(a + b * _evidence(marginals, row, rows))))


def _evidence(marginals: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """High powers keep the many unlikely words of a long text from adding up."""
    return np.log(0.1 + np.bincount(row, marginals ** 4, minlength=rows))


def _word_labels(slots: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents are what makes them toxic.

    Features that are significantly more frequent in toxic documents are taken
    by strength. Rarer ones also have to explain toxic documents that no
    stronger one does, which leaves alone the other words of copied texts.
    """
    yes, no = toxic.sum(), (~toxic).sum()
    found = []
    for k in range(slots.shape[1]):
        pairs = np.unique(slots[:, k].astype(np.int64) * len(toxic) + row)  # once a document
        slot, document = pairs // len(toxic), pairs % len(toxic)
        a, b = (np.bincount(slot[m], minlength=SLOTS) for m in (toxic[document], ~toxic[document]))
        share = (a + b) / (yes + no)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = 2 * (np.where(a, a * np.log(a / (yes * share)), 0) + np.where(b, b * np.log(b / (no * share)), 0))
        strong = np.flatnonzero((gain > 12) & (a * no > 20 * b * yes))
        begin, end = np.searchsorted(slot, strong), np.searchsorted(slot, strong, "right")
        found += [(-gain[s], k, s, document[i:j]) for s, i, j in zip(strong.tolist(), begin.tolist(), end.tolist(), strict=True)]
    labels, explained = np.zeros(len(row), bool), ~toxic
    for _, k, slot, documents in sorted(found, key=lambda x: x[:3]):
        if (~explained[documents]).sum() >= 2 or toxic[documents].sum() >= 0.05 * yes and len(documents) >= 10:
            explained[documents] = True
            labels |= slots[:, k] == slot
    return labels & toxic[row]


def fit_toxicity(texts: list[str | None], toxic: list[bool], rounds: int = 25) -> ToxicityModel:
    """Fit the tagger on labelled documents by gradient steps on the labels' likelihood."""
    toxic = np.array(toxic, bool)
    parts, size = [], 0
    for first, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        _, _, row, slots = _words(data, offsets)
        parts.append((row + first, slots))
        size += len(row)
    model = ToxicityModel(np.zeros(SLOTS), np.array([[0.9, 0.1], [0.5, 0.5]]), np.array([0.9, 0.1]), (-9.0, 0.0))
    if not size or toxic.all() or not toxic.any():
        return model
    row, slots = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    label = _word_labels(slots, row, toxic)
    same = row[1:] == row[:-1]
    tags = label.astype(int)
    pairs = np.bincount(2 * tags[:-1][same] + tags[1:][same], minlength=4).reshape(2, 2) + 1.0
    model.moves = pairs / pairs.sum(axis=1, keepdims=True)
    starts = np.r_[True, ~same]
    model.begin = np.bincount(tags[starts], minlength=2) + 1.0
    model.begin /= model.begin.sum()
    weight, mean, square = np.zeros(SLOTS), 0.0, 0.0
    log_moves, move_mean, move_square = np.log(model.moves), 0.0, 0.0
    for t in range(1, rounds + 1):
        model.weights = weight
        forward, backward, odds = model.messages(slots, row)
        yes, no = forward * backward / odds, (1 - forward) * (1 - backward)
        error = label - yes / np.maximum(yes + no, 1e-300)
        slope = sum(np.bincount(slots[:, k], error, minlength=SLOTS) for k in range(slots.shape[1])) - 0.01 * weight
        f, b = forward[:-1][same], backward[1:][same]
        expected = {(i, j): (f if i else 1 - f) * model.moves[i, j] * (b if j else 1 - b) for i in (0, 1) for j in (0, 1)}
        total = sum(expected.values())
        move_slope = pairs - 1 - np.array([[(expected[i, j] / total).sum() for j in (0, 1)] for i in (0, 1)])
        mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope ** 2
        weight = weight + 0.4 * (mean / (1 - 0.8 ** t)) / (np.sqrt(square / (1 - 0.95 ** t)) + 1e-3)
        move_mean, move_square = 0.8 * move_mean + 0.2 * move_slope, 0.95 * move_square + 0.05 * move_slope ** 2
        log_moves = log_moves + 0.05 * (move_mean / (1 - 0.8 ** t)) / (np.sqrt(move_square / (1 - 0.95 ** t)) + 1e-3)
        model.moves = np.exp(log_moves)
    model.weights = weight
    # From words to documents: logistic regression on one number, held back a little where classes part cleanly.
    x = np.column_stack([np.ones(len(toxic)), _evidence(model.marginals(slots, row), row, len(toxic))])
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (toxic - p) - 0.05 * w)
    model.document = (float(w[0]), float(w[1]))
    return model


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted(((r["doc_id"], r["text"], r["is_toxic"]) for batch in batches for r in batch.to_pylist()), key=lambda r: r[0])
    texts = {text: toxic for _, text, toxic in rows}  # copies count once
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_toxicity(list(texts), list(texts.values())))], pa.binary())], ["model"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS, most_bytes: int = TRAINING_BYTES) -> ToxicityModel:
    """Fit on at most ``most`` documents (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    They are drawn by a hash of their id. Texts that would take them beyond
    ``most_bytes`` are passed over whole, so texts of any length are safe; one task
    holds the rest. Null ids and labels are ignored; an id with several labels is
    toxic if any says so. Without labels of both kinds every text scores close to 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("is_toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sizes = documents.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(known), "doc_id")
    sizes = sizes.groupBy("doc_id").agg(F.max("size").alias("size"), F.first("is_toxic").alias("is_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    chosen, total = [], 0
    for r in sizes:
        if total + (r["size"] or 0) <= most_bytes:
            chosen.append((r["doc_id"], r["is_toxic"]))
            total += r["size"] or 0
    if not chosen:
        return fit_toxicity([], [])
    picked = documents.sparkSession.createDataFrame(chosen, "doc_id long, is_toxic boolean")
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("is_toxic").alias("is_toxic"))
    return pickle.loads(rows.repartition(1).mapInArrow(_fit, "model binary").first()["model"])


def _scorer(model, names: list[str]) -> Callable:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [], [[] for _ in range(batch.num_rows)]
            for first, end, data, offsets in text_slices(batch.column("text")):
                start, stop, row, slots = _words(data, offsets)
                likely = model.value.marginals(slots, row)
                scores.append(model.value.score(likely, row, end - first))
                hits = np.flatnonzero(likely >= 0.5)
                if len(hits):
                    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                    for r, a, b in zip(row[hits].tolist(), start[hits], stop[hits], strict=True):
                        before = chars[offsets[r]]
                        spans[first + r].append({"start": int(chars[a] - before), "end": int(chars[b] - before)})
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(score, pa.float64()), pa.array(spans, kind)], [*names, "score", "toxic_spans"])
    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans`` (start and end of offending words, in code points).

    Columns of those names are replaced. Only ``text`` is looked at; null and
    empty texts have no spans and the score of a text without evidence.
    """
    documents = documents.drop("score", "toxic_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_scorer(shared, documents.columns), f"{fields}, score double, toxic_spans {SPANS}")
