"""Exact top-k search by columnar branch and bound.

Vectors lie in vertical layout, one row per dimension. Scores are added up
block of dimensions by block. After each block, the lengths of what remains of
the query and of each candidate bound how much can still come; candidates that
can't reach the k-th best score any more are dropped and the rest compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.basics import top_n_per_group

DIMENSIONS_AT_ONCE = 16
# Vectors that meet in one task. Each side is copied once per block of the other, so equal blocks move the least data;
# at 1,000 dimensions these take 130 MB a side.
CANDIDATES = QUERIES = 16_384


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """floor(1024 * x) of every component; vectors with a missing or non-finite one, or none at all, are left out."""
    for b in batches:
        keep, data = [], []
        for i, v in enumerate(b.column("embedding").to_pylist()):
            x = np.array(v if v is not None else [], dtype=np.float64)  # None becomes nan
            if len(x) and np.isfinite(x := np.floor(1024 * x)).all():
                keep.append(i)
                data.append(x.tobytes())
        yield pa.RecordBatch.from_arrays([b.column("vec_id").take(pa.array(keep, pa.int64())), pa.array([len(x) // 8 for x in data], pa.int32()), pa.array(data, pa.binary())],
                                         ["vec_id", "dims", "v"])


def _matrix(t: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, each once, and their vectors as columns."""
    t = t.select(["vec_id", "v"]).sort_by([("vec_id", "ascending"), ("v", "ascending")])
    ids = t.column("vec_id").to_numpy()
    once = np.unique(ids, return_index=True)[1]
    v = np.frombuffer(b"".join(t.column("v").to_pylist()), np.float64).reshape(len(ids), -1)
    return ids[once], np.ascontiguousarray(v[once].T)


def best(query: np.ndarray, own: int, ids: np.ndarray, c: np.ndarray, rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the query's ``k`` best columns of ``c``; ``rest[i]`` has the columns' lengths from dimension block i on."""
    step = DIMENSIONS_AT_ONCE
    alive = np.flatnonzero(ids != own)
    score = np.zeros(len(alive))
    least = -np.inf
    for i, low in enumerate(range(0, len(query), step)):
        part = c[low:low + step] if len(alive) == c.shape[1] else c[low:low + step, alive]
        score = score + query[low:low + step] @ part
        left = query[low + step:]
        if len(alive) <= k or not len(left):
            continue
        if i == 0:  # the exact scores of the most promising candidates set the first bound
            some = alive[np.argpartition(-score, k - 1)[:k]]
            least = (query @ c[:, some]).min()
        spread = np.sqrt(left @ left) * rest[i + 1][alive]
        keep = score + spread + 1 >= least  # 1: well above rounding
        alive, score, spread = alive[keep], score[keep], spread[keep]
        if len(alive) > k:
            least = max(least, -np.partition(-(score - spread), k - 1)[k - 1] - 1)
    order = np.lexsort((ids[alive], -score))[:k]
    return alive[order], score[order]


def best_of_large(query: np.ndarray, own: int, ids: np.ndarray, c: np.ndarray, _: list, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The same for huge components, in whole numbers of any size; scores beyond a long's range count as its ends."""
    q = [int(x) for x in query]
    score = np.array([min(max(sum(a * int(b) for a, b in zip(q, v)), -2 ** 63), 2 ** 63 - 1) for v in c.T], dtype=object)
    order = [i for i in sorted(range(len(ids)), key=lambda i: (-score[i], ids[i])) if ids[i] != own][:k]
    return np.array(order, int), score[order].astype(np.int64)


def _search(k: int):
    def search(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            q_ids, q = _matrix(queries)
            ids, c = _matrix(candidates)
            rest = [np.sqrt((c[low:] ** 2).sum(0)) for low in range(0, len(c) + DIMENSIONS_AT_ONCE, DIMENSIONS_AT_ONCE)]
            large = rest[0].max() * np.sqrt((q ** 2).sum(0)).max() >= 2 ** 52  # sums of doubles are no longer exact
            for n, own in enumerate(q_ids.tolist()):
                at, score = (best_of_large if large else best)(q[:, n], own, ids, c, rest, k)
                out["query_id"] += [own] * len(at)
                out["vec_id"] += ids[at].tolist()
                out["score"] += score.astype(np.int64).tolist()
        return pa.table({n: pa.array(x, pa.int64()) for n, x in out.items()})

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding. Components count as floor(1024 * x).
    A query is never its own answer. Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without an id; of
    rows that share an id one counts. Queries meet candidates of their own
    dimension. Returns query_id, rank (from 1), vec_id and score.

    Every block of queries meets every block of candidates in a task of its own.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding").mapInArrow(_integers, "vec_id long, dims int, v binary")

    def blocks(df: DataFrame, size: int) -> int:
        return max(1, -(-df.count() // size))

    n_c, n_q = blocks(vectors, CANDIDATES), blocks(queries, QUERIES)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    c = prepared(vectors).select("*", block(n_c).alias("c"), every(n_q).alias("q")).groupBy("dims", "c", "q")
    q = prepared(queries).select("*", block(n_q).alias("q"), every(n_c).alias("c")).groupBy("dims", "c", "q")
    found = q.cogroup(c).applyInArrow(_search(k), "query_id long, vec_id long, score long")
    return top_n_per_group(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")
