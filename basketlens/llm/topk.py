"""Exact search for the largest inner products.

Candidates are dealt into blocks by descending length and meet the queries
block by block. A query keeps its k best scores so far, and candidates that
cannot reach them are never scored:

* the product of both lengths bounds the score, so a query is done with a block
  where that product falls below its worst kept score;
* all vectors are rotated by the singular vectors of the candidates, which
  gathers most of the score in the first components. Their partial sum plus
  the product of the remaining lengths (Cauchy-Schwarz) is a closer bound.

What is left is scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import stored

#: Vectors of either side that one task compares.
BLOCK = 8192
#: Candidates scored between two updates of the kept scores.
STEP = 1024


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _gram(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column("vector"), width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["gram"])
    return run


def _search(width: int, k: int, rotation: np.ndarray, head: int) -> Callable:
    def run(queries: pa.Table, items: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and items.num_rows:
            q, x = (_matrix(t.column("vector"), width) for t in (queries, items))
            q_id, x_id = (t.column("vec_id").to_numpy() for t in (queries, items))
            length = np.linalg.norm(x, axis=1)
            order = np.argsort(-length, kind="stable")
            x, x_id, length = x[order], x_id[order], length[order]
            q_length = np.linalg.norm(q, axis=1)
            q_turned, x_turned = q @ rotation, x @ rotation
            q_rest, x_rest = (np.linalg.norm(t[:, head:], axis=1) for t in (q_turned, x_turned))
            best = np.full((len(q), k), -np.inf)
            slack = 1e-9 * (1 + q_length.max() * length[0])
            for a in range(0, len(x), STEP):
                worst = best[:, -1]
                live = np.flatnonzero(q_length * length[a] + slack >= worst)
                if not len(live):
                    break
                b = min(a + STEP, len(x))
                bound = q_turned[live, :head] @ x_turned[a:b, :head].T + q_rest[live, None] * x_rest[a:b] + slack
                i, j = np.nonzero((bound >= worst[live, None]) & (q_id[live, None] != x_id[a:b]))
                i, j = live[i], j + a
                for c in range(0, len(i), 1 << 16):
                    s, t = i[c:c + (1 << 16)], j[c:c + (1 << 16)]
                    found.append((s, t, np.einsum("ij,ij->i", q[s], x[t])))
                # Keep k scores a query, and all that tie with the last.
                s, t, score = (np.concatenate(z) for z in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3
                by = np.lexsort((x_id[t], -score, s))
                s, t, score = s[by], t[by], score[by]
                rank = np.arange(len(s)) - np.searchsorted(s, s)
                keep = rank < k
                s, t, score, rank = s[keep], t[keep], score[keep], rank[keep]
                best[s, rank] = score
                found = [(s, t, score)]
        s, t, score = found[0] if found else (np.zeros(0, int),) * 3
        ids = (q_id[s], x_id[t]) if found else (s, t)
        return pa.table({"query_id": pa.array(ids[0], pa.int64()), "vec_id": pa.array(ids[1], pa.int64()), "score": pa.array(score.astype(np.int64), pa.int64())})
    return run


def largest_products(queries: DataFrame, items: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` items with the largest inner product for every query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller vec_id. An item with the query's own vec_id is left out, and
    rows that repeat a vec_id count once. Rows with a null id, a null vector or
    a null component take no part. A shorter vector is filled up with zeros.
    With fewer than ``k`` items all are returned; empty tables give no rows.
    """
    sound = "vec_id is not null and vector is not null and forall(vector, x -> x is not null)"
    items = items.select("vec_id", F.col("vector").cast("array<double>")).where(sound).dropDuplicates(["vec_id"])
    queries = queries.select("vec_id", F.col("vector").cast("array<double>")).where(sound).dropDuplicates(["vec_id"])
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    n, width = items.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, wider = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    width, blocks, groups = max(width or 1, wider or 1), max(1, -(-n // BLOCK)), max(1, -(-m // BLOCK))
    # Blocks of similar length; the id splits vectors of equal length.
    items = items.repartitionByRange(blocks, length.desc(), "vec_id").withColumn("block", F.spark_partition_id())
    items = stored(items, "items-by-length")

    gram = sum((np.frombuffer(bytes(g)).reshape(width, width) for (g,) in items.select("vector").mapInArrow(_gram(width), "gram binary").toLocalIterator()), np.zeros((width, width)))
    energy, rotation = np.linalg.eigh(gram)
    energy, rotation = energy[::-1], rotation[:, ::-1].copy()
    head = int(np.searchsorted(np.cumsum(energy), 0.8 * energy.sum())) + 1

    used = [r[0] for r in items.select("block").distinct().toLocalIterator()]
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    queries = queries.withColumn("block", F.explode(F.array(*map(F.lit, used)) if used else F.array().cast("array<int>")))
    items = items.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    found = queries.groupBy("block", "part").cogroup(items.groupBy("block", "part")).applyInArrow(_search(width, k, rotation, head), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
