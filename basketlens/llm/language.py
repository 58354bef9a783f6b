"""Identify a text's language with hyperdimensional letter profiles.

Every letter owns a random vector of +1 and -1. A run of three letters is
bound into one vector: the letters' vectors, rotated by their place in the run,
are multiplied. Adding up the vectors of all runs of a text gives its profile,
and the profiles of labelled texts add up to a prototype of each language. A
text gets the language whose prototype has the largest cosine with its own.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the vectors.
DIMENSIONS = 1024
#: Letters of text whose profiles are made at once.
PORTION = 1 << 20
_SPACE = 32


@functools.lru_cache(maxsize=1 << 12)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng([7, code]).integers(0, 2, DIMENSIONS, dtype=np.int8) * np.int8(2) - np.int8(1)


@functools.lru_cache(maxsize=1 << 16)
def _run(a: int, b: int, c: int) -> np.ndarray:
    return np.roll(_letter(a), 2) * np.roll(_letter(b), 1) * _letter(c)


def _codes(text: str) -> np.ndarray:
    """Lower-case letters of a text as code points; whatever stands between words is one space."""
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    known = np.unique(code)
    letters = known[[chr(c).isalpha() for c in known.tolist()]]
    code = np.where(np.isin(code, letters), code, _SPACE)
    return code[np.r_[True, (code[1:] != _SPACE) | (code[:-1] != _SPACE)]]


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text; zeros where there is no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    held: list[tuple[int, np.ndarray]] = []
    size = 0
    for i, text in enumerate(texts):
        code = _codes(text or "")
        if len(code) > 1:
            held.append((i, code))
            size += len(code)
        if held and (size >= PORTION or i == len(texts) - 1):
            _bundle(held, out)
            held, size = [], 0
    if held:
        _bundle(held, out)
    return out


def _bundle(held: list[tuple[int, np.ndarray]], out: np.ndarray) -> None:
    code = np.concatenate([c for _, c in held])
    row = np.repeat(np.arange(len(held)), [len(c) for _, c in held])
    letters, at = np.unique(code, return_inverse=True)
    n = len(letters)
    run = (at[:-2] * n + at[1:-1]) * n + at[2:]
    whole = row[:-2] == row[2:]
    run, row = run[whole], row[:-2][whole]
    if n ** 3 <= 1 << 24:
        seen = np.flatnonzero(np.bincount(run, minlength=1))
        place = np.zeros(n ** 3, np.int64)
        place[seen] = np.arange(len(seen))
        run = place[run]
    else:
        seen, run = np.unique(run, return_inverse=True)
    rows = [i for i, _ in held]
    for a in range(0, len(seen), 8192):  # in portions, so that many different runs need no more memory
        part = seen[a:a + 8192]
        vectors = np.stack([_run(*letters[[x // n // n, x // n % n, x % n]].tolist()) for x in part.tolist()]).astype(np.float32)
        inside = (run >= a) & (run < a + len(part))
        counts = np.bincount(row[inside] * len(part) + run[inside] - a, minlength=len(held) * len(part)).reshape(len(held), -1)
        out[rows] += counts.astype(np.float32) @ vectors


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        made = profiles(batch.column("text").to_pylist())
        for lang in set(languages):
            total[lang] = total.get(lang, 0) + made[[x == lang for x in languages]].sum(axis=0, dtype=np.float64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([x.tolist() for x in total.values()], pa.list_(pa.float64()))], ["lang", "profile"])


def learn_languages(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of length 1 for every language in ``labelled`` (text, lang); rows that lack either are ignored."""
    sums = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(_sums, "lang string, profile array<double>")
    each = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    total: dict[str, np.ndarray] = {}
    for lang, pos, x in each.toLocalIterator():
        total.setdefault(lang, np.zeros(DIMENSIONS))[pos] = x
    return {k: v / np.linalg.norm(v) for k, v in sorted(total.items()) if v.any()}


def _judge(prototypes: dict[str, np.ndarray], names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = list(prototypes)
        by = np.array([prototypes[k] for k in languages], np.float32).reshape(-1, DIMENSIONS).T
        for batch in batches:
            made = profiles(batch.column("text").to_pylist())
            length = np.linalg.norm(made, axis=1)
            known = (length > 0) & bool(languages)
            cosine = made @ by / np.maximum(length, 1e-9)[:, None]
            best = cosine.argmax(axis=1) if languages else np.zeros(len(made), int)
            lang = [languages[b] if k else "und" for b, k in zip(best.tolist(), known.tolist(), strict=True)]
            score = [float(min(1.0, max(0.0, cosine[i, b]))) if k else 0.0 for i, (b, k) in enumerate(zip(best.tolist(), known.tolist(), strict=True))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(lang, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "score"])
    return run


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the cosine, 0 to 1) to ``documents`` by its ``text``.

    Columns of those names are replaced. Texts that are null or have no letter
    get ``und`` and 0, as does every text if no language was learned. Equal
    cosines go to the language that sorts first.
    """
    documents = documents.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(_judge(prototypes, documents.columns), f"{fields}, lang_pred string, score double")
