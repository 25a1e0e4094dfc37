"""Classes of near-duplicate documents by BagMinHash signatures.

A document is the bag of its five-word runs. Every run and unit of weight owns
a stream of random points in time; the earliest point that reaches each place
of the signature stays. Two signatures agree at a place with exactly the
weighted Jaccard similarity of the bags. Weights are cut into doubling steps
whose points are split down to single units, so a run that occurs a thousand
times costs ten streams, not a thousand.

Documents that share a band of the signature are put in touch, and the exact
overlap of their bags decides. One document of each band's bucket speaks for
those that are like it; the others are compared with all that could be near
copies of them, so a bucket may hold many groups. Exact copies fold into one first, and a large
group of different near copies is compared in blocks, which output only the
links that join documents not yet joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, mix, sequence_hashes, slices

RUN = 5
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
SIMILAR = 0.8
# Of PLACES, how many agree at least when a bucket's centre speaks for a document, and between near copies
# (four standard errors below the threshold).
IN_TOUCH, LIKELY = 60, 78
BLOCK, BLOCK_WORDS = 1000, 20_000_000  # documents, and their words, in one block of a group; two blocks meet in a task
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_STEPS = mix(np.arange(1, 65, dtype=np.uint64))


def bags(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, run hash and count of every distinct run; a shorter text is one run."""
    at, runs = w.ngrams(RUN)
    text = w.text_of[at] if len(at) else np.zeros(0, np.int64)
    for n in range(1, RUN):
        short = np.flatnonzero(w.counts == n)
        if len(short):
            text = np.append(text, short)
            runs = np.append(runs, sequence_hashes(w.hashes, n)[w.first[short]])
    _, one, count = np.unique(runs ^ mix(text.astype(np.uint64) + _GOLD), return_index=True, return_counts=True)
    order = np.argsort(text[one], kind="stable")
    return text[one][order], runs[one][order], count[order]


def _unit(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(text: np.ndarray, runs: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash signature (texts x PLACES) of bags; texts without runs keep zeros."""
    weight = np.bincount(text, count, texts)
    first = np.full(texts * PLACES, np.inf)
    ids = np.zeros(texts * PLACES, np.uint64)
    horizon = PLACES * (np.log(PLACES) + 3) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        part = open_[text]
        t_, r_, c_ = text[part], runs[part], count[part]
        step = 0  # weights in (0, 1], (1, 2], (2, 4], ...
        while len(t_):
            low = 0 if step == 0 else 1 << (step - 1)
            width = max(1, low)
            seed = mix(r_ ^ _STEPS[step])
            at, c, s, time = t_, c_, seed, np.zeros(len(t_))
            while len(at):
                s = mix(s + _GOLD)
                time = time - np.log(_unit(s)) / width
                early = time <= horizon[at]
                at, c, s, time = at[early], c[early], s[early], time[early]
                detail = mix(s ^ np.uint64(0xD6E8FEB86659FD93))
                # The point's unit of weight, found by halving the step; only units the bag holds count.
                held = low + (detail >> np.uint64(32)).astype(np.int64) % width < c
                place = at[held] * PLACES + (detail[held] & np.uint64(0xFFFFFFFF)).astype(np.int64) % PLACES
                np.minimum.at(first, place, time[held])
                won = first[place] == time[held]
                ids[place[won]] = detail[held][won]
            step += 1
            more = c_ > (1 << (step - 1))
            t_, r_, c_ = t_[more], r_[more], c_[more]
        missing = np.isinf(first.reshape(texts, PLACES)).any(1) & (weight > 0)
        horizon[missing] *= 2  # the same streams, followed for longer
        open_ = missing
    return ids.reshape(texts, PLACES)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        n = part.num_rows
        w = Words(part.column("text"))
        text, runs, count = bags(w)
        ids = signatures(text, runs, count, n)
        bands = ids.reshape(n, BANDS, ROWS)
        key = np.zeros((n, BANDS), np.uint64)
        for i in range(ROWS):
            key = mix(key * _GOLD + bands[:, :, i] + np.uint64(i + 1))
        key = mix(key + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        # The whole word sequence, from two sums over its words and their places.
        place = (np.arange(len(w)) - np.repeat(w.first[:-1], w.counts)).astype(np.uint64)
        exact = np.zeros((n, 2), np.uint64)
        for i in range(2):
            np.add.at(exact[:, i], w.text_of, mix(w.hashes + place * _GOLD + np.uint64(i)))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(w.counts, pa.int64()), pa.array(exact[:, 0].view(np.int64)), pa.array(exact[:, 1].view(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(key.ravel())),
             pa.array([x.tobytes() for x in ids.astype(np.uint8)], pa.binary())],
            ["doc_id", "words", "a", "b", "bands", "signature"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bag as sorted 32-bit codes of (run, occurrence), so that bags overlap as sets do."""
    for part in slices(batches):
        text, runs, count = bags(Words(part.column("text")))
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        code = (mix(np.repeat(runs, count) + nth.astype(np.uint64) * _GOLD) >> np.uint64(32)).astype(np.uint32)
        owner = np.repeat(text, count)
        code = code[np.lexsort((code, owner))]
        ends = np.cumsum(np.bincount(owner, minlength=part.num_rows))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("doc_id", "cluster", "blocks", "signature")), pa.array([code[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())],
            ["doc_id", "cluster", "blocks", "signature", "elements"])


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At how many places the signatures ``s`` and ``t`` of each row agree."""
    for p in batches:
        s, t = (np.frombuffer(b"".join(p.column(c).to_pylist()), np.uint8).reshape(-1, PLACES) for c in ("s", "t"))
        yield pa.RecordBatch.from_arrays([p.column("x"), p.column("y"), pa.array((s == t).sum(1), pa.int32())], ["x", "y", "agree"])


def _likely(group: pa.Table) -> pa.Table:
    """Links that join the likely near copies between two blocks of a bucket (or in one), fewer than documents."""
    ids, block = group.column("doc_id").to_numpy(), group.column("block").to_numpy()
    sig = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
    left, right = (np.flatnonzero(block == group.column(c)[0].as_py()) for c in ("i", "j"))
    root, out = np.arange(len(ids)), []
    for low in range(0, len(left), 32):
        rows = left[low:low + 32]
        a, b = np.nonzero((sig[rows, None, :] == sig[None, right, :]).sum(2) >= LIKELY)
        a, b = rows[a], right[b]
        while len(a):
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
            if len(a):
                out.append((ids[a[0]], ids[b[0]]))
                root[root == root[b[0]]] = root[a[0]]
    return pa.table({"x": pa.array([o[0] for o in out], pa.int64()), "y": pa.array([o[1] for o in out], pa.int64())})


def _unspoken(touch: DataFrame, met: DataFrame, sig: DataFrame) -> DataFrame:
    """Links (x, y) between likely near copies in a bucket of which the centre speaks for one at most.

    ``touch`` has each bucket's members x and centre y, ``met`` their agreement.
    A near copy of a member differs from it at ``PLACES - LIKELY`` places at most,
    so members nearer to the centre than that and ``IN_TOUCH`` have none outside.
    """
    rest = touch.join(met.where(F.col("agree") < IN_TOUCH + PLACES - LIKELY), ["x", "y"]).select(
        "band", F.col("x").alias("doc_id"), (F.col("agree") < IN_TOUCH).alias("out"))
    blocks = lambda those: F.ceil(F.count_if(those) / BLOCK).cast("int")
    sizes = rest.groupBy("band").agg(blocks(F.col("out")).alias("outer"), blocks(~F.col("out")).alias("inner"), F.count(F.lit(1)).alias("n")).where("outer > 0 and n > 1")
    # Blocks of members outside come first and meet all blocks; the others are linked by the centre and meet only these.
    block = F.when(F.col("out"), F.pmod(F.xxhash64("doc_id"), "outer")).otherwise(F.col("outer") + F.pmod(F.xxhash64("doc_id"), F.greatest("inner", F.lit(1))))
    meets = F.sequence(F.lit(0), F.col("outer") - 1 + F.when(F.col("out"), F.col("inner")).otherwise(0))
    return (rest.join(sizes, "band").join(sig.withColumnRenamed("id", "doc_id"), "doc_id").withColumn("block", block.cast("int"))
            .select("band", "doc_id", "signature", "block", F.explode(meets).alias("other"))
            .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "signature")
            .groupBy("band", "i", "j").applyInArrow(_likely, "x long, y long"))


def _links(group: pa.Table) -> pa.Table:
    """Verified links that join the documents of two blocks (or of one), at most one fewer than documents."""
    group = group.sort_by([("block", "ascending"), ("doc_id", "ascending")])
    ids = group.column("doc_id").to_pylist()
    block = group.column("block").to_numpy()
    sig = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, PLACES)
    bag = [np.frombuffer(x, np.uint32) for x in group.column("elements").to_pylist()]
    size = np.array([len(x) for x in bag])
    two = block[0] != block[-1]
    root = np.arange(len(ids))
    out: list[tuple[int, int, float]] = []
    for low in range(0, len(ids), 32):
        rows = np.arange(low, min(low + 32, len(ids)))
        agree = (sig[rows, None, :] == sig[None, low:, :]).sum(2)
        ratio = np.minimum(size[rows, None], size[None, low:]) >= SIMILAR * np.maximum(size[rows, None], size[None, low:])
        # Four standard errors below the threshold: pairs under it can't reach it.
        a, b = np.nonzero((agree >= (SIMILAR - 0.15) * PLACES) & ratio)
        order = np.argsort(-agree[a, b], kind="stable")
        a, b = rows[a[order]], b[order] + low
        keep = (a < b) & ((block[a] != block[b]) if two else True)
        a, b = a[keep], b[keep]
        while len(a):
            keep = root[a] != root[b]
            a, b = a[keep], b[keep]
            if not len(a):
                break
            for i, (x, y) in enumerate(zip(a[:4096].tolist(), b[:4096].tolist())):
                if root[x] == root[y]:
                    continue
                both = len(np.intersect1d(bag[x], bag[y], assume_unique=True))
                alike = both / (size[x] + size[y] - both)
                if alike >= SIMILAR:
                    out.append((ids[x], ids[y], alike))
                    root[root == root[y]] = root[x]
            a, b = a[4096:], b[4096:]
    return pa.table({"x": pa.array([o[0] for o in out], pa.int64()), "y": pa.array([o[1] for o in out], pa.int64()),
                     "similarity": pa.array([o[2] for o in out], pa.float64())})


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (x, y): one row (node, root) per node, root the smallest id it reaches.

    Alternates between linking every larger neighbour, and every smaller one,
    to the smallest neighbour; each round is cut off by a reliable checkpoint.
    """
    edges = edges.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).where("x < y").distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select("y", "x"))
        low = both.groupBy("x").agg(F.min("y").alias("m")).select(F.col("x").alias("u"), F.least("x", "m").alias("m"))
        large = both.join(low, F.col("x") == F.col("u")).where("y > x").select(F.col("m").alias("x"), "y").where("x < y").distinct()
        small = large.groupBy("y").agg(F.min("x").alias("m"))
        edges = (large.join(small, "y").select(F.explode(F.array(F.struct(F.col("m").alias("x"), "y"), F.struct(F.col("m").alias("x"), F.col("x").alias("y")))).alias("e"))
                 .select("e.x", "e.y").where("x < y").distinct().checkpoint())
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
    return edges.select(F.col("y").alias("node"), F.col("x").alias("root")).union(edges.select("x", "x").distinct())


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every row: the smallest doc_id among the documents it is a near copy of.

    Documents are linked when their bags of five-word runs have a weighted
    Jaccard similarity of at least 0.8; a class is all that links connect.
    Texts of one to four words are one run. Texts that are null or have no
    word are in a class of their own. Rows with a null doc_id get a null
    class; rows that repeat a doc_id should be removed before.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    sketch = rows.where("doc_id is not null").mapInArrow(
        _sketch, "doc_id long, words long, a long, b long, bands array<long>, signature binary").checkpoint()
    worded = sketch.where("words > 0")
    exact = worded.groupBy("a", "b", "words").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = worded.join(exact.where("n > 1").drop("n"), ["a", "b", "words"]).select("doc_id", "first").where("doc_id > first").checkpoint()
    ones = worded.join(copies.select("doc_id"), "doc_id", "left_anti")
    in_band = ones.select("doc_id", F.explode("bands").alias("band"))
    centre = in_band.groupBy("band").agg(F.min(F.struct(F.xxhash64("doc_id", "band"), "doc_id")).alias("c"), F.count(F.lit(1)).alias("n")).where("n > 1")
    touch = in_band.join(centre.select("band", F.col("c.doc_id").alias("y")), "band").select("band", F.col("doc_id").alias("x"), "y").where("x <> y").checkpoint()
    sig = sketch.select(F.col("doc_id").alias("id"), "signature")
    pairs = touch.select("x", "y").distinct().join(sig.select(F.col("id").alias("x"), F.col("signature").alias("s")), "x").join(
        sig.select(F.col("id").alias("y"), F.col("signature").alias("t")), "y").select("x", "y", "s", "t")
    met = pairs.mapInArrow(_agreement, "x long, y long, agree int").checkpoint()
    clusters = components(met.where(F.col("agree") >= IN_TOUCH).select("x", "y").union(_unspoken(touch, met, sig)))
    known = clusters.select(F.col("node").alias("doc_id"), F.col("root").alias("cluster")).join(sketch.select("doc_id", "words", "signature"), "doc_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("words") / BLOCK_WORDS)).cast("int")
    members = known.join(known.groupBy("cluster").agg(blocks.alias("blocks")), "cluster").select("doc_id", "cluster", "blocks", "signature")
    bagged = rows.join(members, "doc_id").select("doc_id", "cluster", "blocks", "signature", "text").mapInArrow(
        _elements, "doc_id long, cluster long, blocks int, signature binary, elements binary")
    own = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    meets = bagged.withColumn("block", own).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "doc_id", "signature", "elements")
    links = meets.groupBy("cluster", "i", "j").applyInArrow(_links, "x long, y long, similarity double")
    joined = components(links.select("x", "y").union(copies.select("first", "doc_id")))
    return rows.select("doc_id").join(joined, F.col("doc_id") == F.col("node"), "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
