"""Remove passages that repeat an earlier document, by super-k-mer partitioning.

A window is 50 consecutive words. Its minimiser is the smallest hash among its
eight-word runs, so equal windows have equal minimisers, and neighbouring
windows mostly share theirs. Such neighbours travel as one packed string to the
minimiser's bucket, where sorting finds for every window the first document
that holds it.

Only minimisers that occur in two documents or more lead to a bucket. Equal
strings fold into one before they travel. A minimiser of very many documents is
split: each of its windows has a bucket of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import SLICE_BYTES, Words, sequence_hashes, slices

WINDOW = 50
RUN = 8
CROWDED = 20_000  # documents from which a minimiser's windows get buckets of their own; so many strings take about 10 MB


def minimisers(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and minimiser of every window."""
    if len(w) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = sequence_hashes(w.hashes, RUN)
    span, have = WINDOW - RUN + 1, 1
    while have < span:  # minimum over twice as many runs each time
        step = min(have, span - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    at = np.flatnonzero(np.arange(len(w)) + WINDOW <= np.repeat(w.first[1:], w.counts))
    return at, low[at].view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        w = Words(part.column("text"))
        at, low = minimisers(w)
        text = w.text_of[at] if len(at) else at
        new = np.ones(len(at), bool)
        new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(low[new]), part.column("doc_id").take(pa.array(text[new]))], ["key", "doc_id"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = [(t or b"").split() for t in part.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(x) for x in words], pa.int64()), pa.array([_digest(x) for x in words], pa.string())],
                                         ["doc_id", "n_words", "whole_sha256"])


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts travel compressed, at less than half their size."""
    press = zstandard.ZstdCompressor(level=3)
    for b in batches:
        texts = b.column("text").cast(pa.binary()).to_pylist()
        yield b.set_column(1, "text", pa.array([press.compress(t or b"") for t in texts], pa.binary()))


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same texts in full, in parts of bounded size."""
    press = zstandard.ZstdDecompressor()
    for part in slices(batches, max_bytes=SLICE_BYTES // 4):
        texts = pa.array([press.decompress(t).decode() for t in part.column("text").to_pylist()], pa.string())
        yield pa.RecordBatch.from_arrays([texts if n == "text" else c for n, c in zip(part.schema.names, part.columns)], part.schema.names)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Super-k-mers of the minimisers listed with each text, as strings of words joined by one space."""
    for part in _unfold(batches):
        w = Words(part.column("text"))
        at, low = minimisers(w)
        if not len(at):
            continue
        text = w.text_of[at]
        shared, crowded = part.column("shared"), part.column("crowded")
        listed, alone = np.zeros(len(at), bool), np.zeros(len(at), bool)
        ends = np.searchsorted(text, np.arange(part.num_rows + 1))
        for i in range(part.num_rows):
            a, b = ends[i], ends[i + 1]
            alone[a:b] = np.isin(low[a:b], np.array(crowded[i].as_py(), np.int64))
            listed[a:b] = alone[a:b] | np.isin(low[a:b], np.array(shared[i].as_py(), np.int64))
        new = np.ones(len(at), bool)
        new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | alone[1:]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        first, last = first[listed[first]], last[listed[first]]
        key = np.where(alone[first], sequence_hashes(w.hashes, WINDOW)[at[first]].view(np.int64), low[first])
        begin, end = w.begin[at[first]], w.end[at[last] + WINDOW - 1]
        data = w.data.tobytes()
        strings = [b" ".join(data[a:b].split()) for a, b in zip(begin.tolist(), end.tolist())]
        place = at[first] - w.first[text[first]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(strings, pa.binary()), part.column("doc_id").take(pa.array(text[first])), pa.array(place, pa.int32())],
            ["key", "packed", "doc_id", "begin"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each string of sorted buckets: the first document of every window in it; one value if all agree."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))  # the last bucket may go on in the next batch
        if cut:
            yield from _first_documents([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield from _first_documents(held)


def _first_documents(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    t = pa.Table.from_batches(rows).combine_chunks()
    w = Words(pa.chunked_array(t.column("packed")).combine_chunks().cast(pa.large_binary()).cast(pa.large_string()))
    at = np.flatnonzero(np.arange(len(w)) + WINDOW <= np.repeat(w.first[1:], w.counts))
    row = w.text_of[at]
    one, two = sequence_hashes(w.hashes, WINDOW)[at], sequence_hashes(w.hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5), WINDOW)[at]
    doc = t.column("first").to_numpy()[row]
    order = np.lexsort((doc, two, one))
    new = np.ones(len(at), bool)
    new[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    first = np.empty(len(at), np.int64)
    first[order] = doc[order][new][np.cumsum(new) - 1]
    ends = np.searchsorted(row, np.arange(len(t) + 1))
    lists = [first[a:b] if (first[a:b] != first[a]).any() else first[a:a + 1] for a, b in zip(ends[:-1], ends[1:])]
    yield pa.RecordBatch.from_arrays([*(t.column(c).combine_chunks() for c in ("key", "print", "length")), pa.array([x.tolist() for x in lists], pa.list_(pa.int64()))],
                                     ["key", "print", "length", "firsts"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of repeated windows out of each text."""
    for part in _unfold(batches):
        out: dict[str, list] = {"doc_id": [], "n_removed": [], "kept_sha256": []}
        for doc, text, found in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), part.column("found").to_pylist()):
            words = text.encode().split()
            edge = np.zeros(len(words) + 1, np.int64)
            for f in found:
                firsts = np.array(f["firsts"])
                repeats = np.flatnonzero(np.broadcast_to(firsts, f["windows"]) < doc if len(firsts) == 1 else firsts < doc) + f["begin"]
                np.add.at(edge, repeats, 1)
                np.add.at(edge, repeats + WINDOW, -1)
            gone = np.cumsum(edge)[:-1] > 0
            out["doc_id"].append(doc)
            out["n_removed"].append(int(gone.sum()))
            out["kept_sha256"].append(_digest([x for x, g in zip(words, gone.tolist()) if not g]))
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("doc_id", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())]))


def remove_repeated_passages(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """What is left of every text without the 50-word windows that start in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept_sha256 (of the kept words,
    joined by one space, in UTF-8). Words are what white space separates,
    unchanged. Texts that are null or shorter than a window lose nothing, nor
    do rows without a doc_id. Exact repeats of a row get the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    whole = docs.mapInArrow(_digests, "doc_id long, n_words long, whole_sha256 string")
    keys = docs.where("doc_id is not null").mapInArrow(_keys, "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("a < b").select(
        "key", (F.col("n") > crowded).alias("crowded"))
    listed = keys.join(shared, "key").groupBy("doc_id").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("key"))).alias("shared"), F.collect_set(F.when(F.col("crowded"), F.col("key"))).alias("crowded"))
    suspects = docs.where("doc_id is not null").mapInArrow(_shrink, "doc_id long, text binary").join(listed, "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    packed = suspects.mapInArrow(_packed, "key long, packed binary, doc_id long, begin int").withColumn("print", F.xxhash64("packed")).withColumn("length", F.octet_length("packed"))
    distinct = packed.groupBy("key", "print", "length", "packed").agg(F.min("doc_id").alias("first"))
    firsts = distinct.repartition("key").sortWithinPartitions("key").mapInArrow(_buckets, "key long, print long, length int, firsts array<long>")
    windows = F.size(F.split(F.col("packed").cast("string"), " ")) - (WINDOW - 1)
    found = (packed.select("key", "print", "length", "doc_id", "begin", windows.alias("windows")).join(firsts, ["key", "print", "length"])
             .where(F.array_min("firsts") < F.col("doc_id"))
             .groupBy("doc_id").agg(F.collect_list(F.struct("begin", "windows", "firsts")).alias("found")))
    cut = suspects.select("doc_id", "text").join(found, "doc_id").mapInArrow(_cut, "doc_id long, n_removed long, kept_sha256 string")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
