"""The best documents for each of many items by shared words, found in trees of documents.

A first pass turns every document into the counts of those terms that any item
has. A second one gathers them into trees: within one document the terms are
ordered by how many documents hold them, so documents with the same frequent terms
share the first part of their path. Every node keeps the largest count of each term
among the documents below it, and their smallest length factor ``m``. No document
below can score more than these allow. For each item the tree is searched depth
first, best child first, and a node is left out when its bound is below the score
of the best documents so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.words import slices

# Items searched in one pass over the documents: so many bytes of text at most.
BLOCK_BYTES = 32 << 20
# Term counts that a tree holds, and the documents of a node that is not split further.
TREE_ENTRIES = 4 << 20
LEAF = 24

# Terms are runs of ASCII letters and digits and of all other characters above 0x7F; A-Z count as a-z.
_TERM = np.full(256, ord(" "), np.uint8)
for _b in [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]:
    _TERM[_b] = _b
_TERM[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of all texts in order, and the number of the text that each belongs to."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    size = int(pc.sum(pc.binary_length(texts)).as_py() or 0)
    at = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), out=at[1:])
    first = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset] if len(texts) else 0
    data = _TERM[np.frombuffer(texts.buffers()[2], np.uint8)[first:first + size]] if size else np.zeros(0, np.uint8)
    split = pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(at), pa.py_buffer(data)))
    words, text_of = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    some = pc.greater(pc.binary_length(words), 0)
    return words.filter(some), text_of[some.to_numpy(zero_copy_only=False)]


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences of a term count in a document of length factor ``m``; grows with tf, falls with m."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class DocumentTree:
    """A trie of documents over their restricted terms, with bounds in every node.

    ``doc``, ``term`` and ``tf`` list the counts; a smaller term number means that more documents hold the term.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> None:
        order = np.lexsort((term, doc))
        doc, term, tf = doc[order], term[order], tf[order]
        begin = np.searchsorted(doc, np.arange(len(ids) + 1))
        paths = [term[a:b].astype(">u4").tobytes() for a, b in zip(begin, begin[1:])]
        rank = np.array(sorted(range(len(ids)), key=paths.__getitem__), np.int64)
        self.ids, self.m = ids[rank], m[rank]
        paths = [paths[i] for i in rank]
        place = np.empty(len(ids), np.int64)
        place[rank] = np.arange(len(ids))
        doc = place[doc]

        # Nodes as ranges of documents, each before its children; a range with one common next term is no node of its own.
        self.low, self.high, self.children = [0], [len(ids)], [[]]
        todo = [(0, 0)]
        while todo:
            node, depth = todo.pop()
            a, b = self.low[node], self.high[node]
            if b - a <= LEAF or paths[a] == paths[b - 1]:
                continue
            while paths[a][depth:depth + 4] == paths[b - 1][depth:depth + 4]:
                depth += 4
            while a < b:
                end = self._same(paths, depth + 4, a, b)
                self.children[node].append(len(self.low))
                todo.append((len(self.low), depth + 4))
                self.low.append(a)
                self.high.append(end)
                self.children.append([])
                a = end
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.smallest_m = np.array([self.m[a:b].min() for a, b in zip(self.low, self.high)])

        order = np.lexsort((doc, term))
        self.doc, self.tf = doc[order], tf[order]
        self.key = term[order].astype(np.int64) * len(ids) + self.doc
        self._maxima(term[order])

    @staticmethod
    def _same(paths: list[bytes], depth: int, a: int, b: int) -> int:
        """End of the paths from ``a`` on whose first ``depth`` bytes are those of ``a``."""
        head = paths[a][:depth]
        while a < b:
            middle = (a + b) // 2
            a, b = (middle + 1, b) if paths[middle][:depth] == head else (a, middle)
        return a

    def _maxima(self, term: np.ndarray) -> None:
        """Largest count of every term below every node: leaves first, then each node from its children."""
        leaves = np.flatnonzero([not c for c in self.children])
        leaves = leaves[np.argsort(self.low[leaves])]
        node = leaves[np.searchsorted(self.low[leaves], self.doc, "right") - 1]
        parent = np.zeros(len(self.low), np.int64)
        depth = np.zeros(len(self.low), np.int64)
        for i, below in enumerate(self.children):  # a node comes before its children
            parent[below], depth[below] = i, depth[i] + 1
        tf, done, level = self.tf, [], int(depth.max())
        while True:
            # Of each node on this level, one entry a term; entries of nodes higher up wait.
            now = depth[node] == level
            key = term[now].astype(np.int64) * len(self.low) + node[now]
            order = np.lexsort((tf[now], key))
            last = np.flatnonzero(np.append(np.diff(key[order]) != 0, True)) if len(order) else order
            best = np.flatnonzero(now)[order[last]]
            done.append((term[best], node[best], tf[best]))
            if not level:
                break
            keep = np.concatenate([np.flatnonzero(~now), best])
            term, node, tf = term[keep], node[keep].copy(), tf[keep]
            up = depth[node] == level
            node[up] = parent[node[up]]
            level -= 1
        term, node, tf = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(term, kind="stable")
        self.node_term, self.node, self.node_tf = term[order], node[order], tf[order]

    def bounds(self, query: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For every node, a score that no document below exceeds."""
        out = np.zeros(len(self.low), np.int64)
        for a, b, w in zip(np.searchsorted(self.node_term, query), np.searchsorted(self.node_term, query, "right"), weight):
            nodes = self.node[a:b]
            out[nodes] += w * gain(self.node_tf[a:b], self.smallest_m[nodes])
        return out

    def scores(self, node: int, query: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Exact scores of the documents of a node."""
        low, high = self.low[node], self.high[node]
        a, b = (np.searchsorted(self.key, query * len(self.ids) + x) for x in (low, high))
        at = np.repeat(a - np.cumsum(b - a) + (b - a), b - a) + np.arange(int((b - a).sum()))
        out = np.zeros(high - low, np.int64)
        np.add.at(out, self.doc[at] - low, np.repeat(weight, b - a) * gain(self.tf[at], self.m[self.doc[at]]))
        return out

    def search(self, query: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Bring ``best``, a heap of the ``k`` best (score, -doc_id) so far, up to date."""
        bounds = self.bounds(query, weight)
        stack = [0]
        while stack:
            node = stack.pop()
            if not bounds[node] or len(best) == k and bounds[node] < best[0][0]:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            scores = self.scores(node, query, weight)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = (int(scores[i]), -int(self.ids[self.low[node] + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def restricted(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Length and counts of the known terms of every document: doc_id, n, terms (numbers in ``vocabulary``) and tfs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words, text_of = terms(part.column("text"))
            number = pc.index_in(words, vocabulary)
            known = number.is_valid().to_numpy(zero_copy_only=False)
            key, tf = np.unique(text_of[known] * len(vocabulary) + number.drop_null().to_numpy(), return_counts=True)
            ends = pa.array(np.searchsorted(key, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.bincount(text_of, minlength=part.num_rows)),
                 *(pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (key % max(1, len(vocabulary)), tf))], ["doc_id", "n", "terms", "tfs"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, tfs array<int>")


def _trees(batches: Iterator[pa.RecordBatch], order: np.ndarray, documents: int, words: int) -> Iterator[DocumentTree]:
    """Trees over all rows, each of about ``TREE_ENTRIES`` counts."""
    held, n = [], 0

    def tree() -> DocumentTree:
        ids, lengths, numbers, tfs = (pa.concat_arrays([b.column(i) for b in held]) for i in range(4))
        m = np.array([25 + 75 * x * documents // words for x in lengths.to_pylist()], np.int64)
        doc = np.repeat(np.arange(len(ids)), pc.list_value_length(numbers).to_numpy())
        return DocumentTree(ids.to_numpy(), m, doc, order[numbers.flatten().to_numpy()], tfs.flatten().to_numpy().astype(np.int64))

    for batch in batches:
        if n and n + len(batch.column("terms").flatten()) > TREE_ENTRIES:
            yield tree()
            held, n = [], 0
        if batch.num_rows:
            held.append(batch)
            n += len(batch.column("terms").flatten())
    if held:
        yield tree()


def _search_block(docs: DataFrame, items: Sequence[tuple[int, str]], k: int) -> DataFrame:
    """The best documents per item number, among those of each task."""
    words, item_of = terms(pa.array([text for _, text in items], pa.large_string()))
    vocabulary = words.unique()
    vectors = restricted(docs, vocabulary).where("n > 0").checkpoint()
    total = vectors.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("words")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term at most
        df[term] = n
    documents, length = total["documents"], total["words"]
    order = np.empty(len(df), np.int64)
    order[np.argsort(-df, kind="stable")] = np.arange(len(df))
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(x) + 1))) for x in df]
    asked: dict[int, Counter] = {}
    for item, term in zip(item_of.tolist(), pc.index_in(words, vocabulary).to_pylist()):
        asked.setdefault(items[item][0], Counter())[term] += 1
    queries = {item: (np.array([order[t] for t in c]), np.array([n * weight[t] for t, n in c.items()], np.int64)) for item, c in asked.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item in queries}
        for tree in _trees(batches, order, documents, length):
            for item, query in queries.items():
                tree.search(*query, best[item], k)
        rows = [(item, -doc, score) for item, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] or [pa.array([], pa.int64())] * 3, ["item", "doc_id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents that share the most telling words with each item: item_id, rank, doc_id, score.

    A term in df of N documents weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.
    A document with n terms, against a mean of L / N, has ``m = 25 + 75 n N div L``,
    and scores ``w * (10**9 tf div (1000 tf + 8 m))`` for every term of the item,
    repeats included. Only scores above 0 count, and equal ones are ordered by
    doc_id. Null and empty texts hold no terms; documents without an id take no
    part. Equal rows of ``items`` count once, and different texts with one item_id
    are ranked each on its own. More items than ``block_bytes`` of text take
    another pass over ``docs``. Needs a checkpoint folder.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    # Few bytes an item reach the driver at a time: those of one block.
    known = items.select("item_id", "text").distinct().where("text is not null").withColumn("item", F.monotonically_increasing_id()).checkpoint()
    found, block, size = [], [], 0
    for row in known.select("item", "text").toLocalIterator():
        if block and size + len(row["text"]) > block_bytes:
            found.append(_search_block(docs, block, k))
            block, size = [], 0
        block.append((row["item"], row["text"]))
        size += len(row["text"])
    if block:
        found.append(_search_block(docs, block, k))
    if not found:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = [f.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) for f in found]
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out.join(known.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
