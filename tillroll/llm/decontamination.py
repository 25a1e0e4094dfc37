"""Find benchmark items in training documents, edited and paraphrased copies included.

Every three-word run of an item is a seed, as edits may leave any of them. A
document that holds a seed is aligned with the item around it (Smith-Waterman
over words), unless too few of the item's words are there at all. The alignment's
score, as a share of the item's own, tells how much of the item the document repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices

RUN = 3
ENOUGH = 0.6
GAP = 1  # cost of a word added, left out or replaced; an equal word earns 2
BLOCK_BYTES = 16 << 20


class Items(NamedTuple):
    """A block of benchmark items: ids, words (hashes) and the runs that lead to them, sorted by hash."""

    ids: list
    words: list[np.ndarray]
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _items(rows: list) -> Items:
    w = Words(pa.array([r["text"] for r in rows], pa.string()), plain=True)
    at, runs = w.ngrams(RUN)
    order = np.argsort(runs, kind="stable")
    own = w.text_of[at] if len(at) else np.zeros(0, int)
    return Items([r["item_id"] for r in rows], [w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])], runs[order], own[order], (at - w.first[own])[order])


def _filter(runs: np.ndarray) -> np.ndarray:
    """Bit table of the low 20 bits: most runs of a text fail it, and only the rest are searched for."""
    table = np.zeros(1 << 20, bool)
    table[(runs & np.uint64(0xFFFFF)).astype(np.int64)] = True
    return table


def _hits(w: Words, runs: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and run hash of the text runs that are among the sorted ``runs``."""
    at, own = w.ngrams(RUN)
    keep = table[(own & np.uint64(0xFFFFF)).astype(np.int64)]
    at, own = at[keep], own[keep]
    if not len(runs):
        return at[:0], own[:0]
    keep = runs[np.minimum(np.searchsorted(runs, own), len(runs) - 1)] == own
    return at[keep], own[keep]


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: share of the item's full score, begin and end in ``text``."""
    n = len(text)
    score, begin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    best, where = 0, (0, 0)
    steps = np.arange(n + 1)
    for word in item:
        new, start = np.zeros(n + 1, np.int64), np.arange(n + 1)
        step = score[:-1] + np.where(text == word, 2, -GAP)
        up = score - GAP
        take = step > 0
        new[1:][take], start[1:][take] = step[take], begin[:-1][take]
        take = up > new
        new[take], start[take] = up[take], begin[take]
        # Words added in the text: the best earlier cell less the gap so far.
        lead = new + GAP * steps
        top = np.maximum.accumulate(lead)
        from_cell = np.maximum.accumulate(np.where(lead == top, steps, 0))
        new, start = top - GAP * steps, start[from_cell]
        score, begin = new, start
        j = int(score.argmax())
        if score[j] > best:
            best, where = int(score[j]), (int(begin[j]), j)
    return best / (2 * max(1, len(item))), *where


def _blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[list]:
    """The benchmark's items in blocks of bounded size, read one block at a time."""
    rows = benchmark.where(F.length("text") > 0).select("item_id", "text").distinct()
    total = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = -(-total // max_bytes)
    for i in range(parts):
        if block := rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).orderBy("item_id", "text").collect():
            yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, enough: float = ENOUGH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document and item it repeats: doc_id, item_id, score (share of the item), begin and end (words).

    Case and punctuation don't count. Items of fewer than three words can't be
    told from ordinary text and never match; null texts neither. A benchmark
    above ``block_bytes`` is searched for block by block, each in memory.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for rows in _blocks(benchmark, block_bytes):
        part = _search(docs, _items(rows), enough)
        found = part if found is None else found.unionByName(part)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return docs.sparkSession.createDataFrame([], f"doc_id long, item_id {kind}, score double, begin int, end int") if found is None else (
        found.select("doc_id", F.col("item_id").cast(kind), "score", "begin", "end"))


def _search(docs: DataFrame, items: Items, enough: float) -> DataFrame:
    runs = np.unique(items.runs)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _filter(runs)
        for part in slices(batches):
            w = Words(part.column("text"), plain=True)
            at, own = _hits(w, runs, table)
            low, high = np.searchsorted(items.runs, own, "left"), np.searchsorted(items.runs, own, "right")
            each = np.repeat(np.arange(len(at)), high - low)
            which = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[each]
            text, item = w.text_of[at[each]], items.item[which]
            guess = at[each] - items.place[which]  # where the item would begin
            order = np.lexsort((guess, item, text))
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            done = (-1, -1, -1)
            for t, i, g in zip(text[order].tolist(), item[order].tolist(), guess[order].tolist()):
                n = len(items.words[i])
                if (t, i) == done[:2] and g <= done[2] or best.get((t, i), (0,))[0] == 1:
                    continue
                spare = int(2 * n * (1 - enough) / GAP) + 1  # a copy with more words added scores too low
                a, b = max(int(w.first[t]), g - spare), min(int(w.first[t + 1]), g + n // 4 + n + spare)
                done = (t, i, g + n // 4)  # the window holds copies that begin up to here
                if np.isin(items.words[i], w.hashes[a:b]).sum() < enough * n:
                    continue  # even if all of them matched, the score would be too low
                score, x, y = alignment(items.words[i], w.hashes[a:b])
                if score >= enough and score > best.get((t, i), (0,))[0]:
                    best[t, i] = score, a + x - int(w.first[t]), a + y - int(w.first[t])
            if best:
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array([t for t, _ in best])), pa.array([str(items.ids[i]) for _, i in best], pa.string()),
                     *(pa.array([v[k] for v in best.values()], kind) for k, kind in enumerate((pa.float64(), pa.int32(), pa.int32())))],
                    ["doc_id", "item_id", "score", "begin", "end"])

    return docs.mapInArrow(search, "doc_id long, item_id string, score double, begin int, end int")
