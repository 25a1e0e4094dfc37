"""Merkle proofs, token files and lexical search against plain versions. All texts are made up."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import lexical_search
from tillroll.llm.elias_fano import STEP, EliasFano
from tillroll.llm.lexical_search import best_documents
from tillroll.llm.merkle import document_proofs
from tillroll.llm.token_files import Shard, ShardWriter, WordEncoder, read_tokens, write_tokens
from tillroll.session import work_dir

DOCS = "doc_id long, source string, lang string, n_chars int, text string, path string, tree long, size string"
ODD = [None, "", " \n\t ", "one", "ONE two Two é É", "naïve-test_x 12", "x" * 300_000]


@pytest.fixture(scope="module")
def sc(spark):
    work_dir(spark)
    return spark


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(r, more=0):
    values = (r.doc_id, r.source, r.lang, None if r.n_chars is None else r.n_chars + more, r.text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root, and every node's siblings as (is on the left, digest)."""
    paths, level, width = [[] for _ in nodes], nodes, 1
    while len(level) > 1:
        for i, path in enumerate(paths):
            at = i // width
            path.append((at % 2 == 1, level[at ^ 1] if at ^ 1 < len(level) else ""))
        level, width = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)], 2 * width
    return level[0], paths


def proofs(rows, changed):
    groups = {}
    for r in rows:
        groups.setdefault((r.lang is not None, (r.lang or "").encode()), []).append(r)
    groups = [sorted(groups[g], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r))) for g in sorted(groups)]
    if not groups:
        return
    built = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([top for top, _ in built])
    for g, (top, paths), upper in zip(groups, built, above):
        for r, path in zip(g, paths):
            path = path + upper
            now = leaf(r, changed(r))
            for left, digest in path:
                now = sha(digest + now if left else now + digest)
            yield r.doc_id, leaf(r), top, root, sha("".join(d for _, d in path)), now, now == root


@pytest.mark.parametrize("rows", [
    [], [(1, None, None, 3, "abc")],
    [(i, "s", "en" if i % 3 else None, i, t) for i, t in enumerate(ODD)] + [(5, "s", "de", None, "é"), (5, "s", "de", None, "é"), (5, "s", "de", 1, "other"), (None, None, "de", None, None)],
    [(i * 7 % 70_001, "s", "en" if i < 66_000 else f"l{i % 3}", i, "t") for i in range(66_900)]])
def test_proofs_equal_a_plain_tree(sc, rows):
    docs = sc.createDataFrame([(*r, "a", 1, "b") for r in rows], DOCS)
    now = docs.withColumn("later", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    got = [tuple(r) for r in document_proofs(now, {"n_chars": "later"}).collect()]
    assert Counter(got) == Counter(proofs(docs.collect(), lambda r: int(r.doc_id is not None and r.doc_id % 5 == 0)))
    assert len(rows) < 2 or {r[-1] for r in got} == {True, False}


def test_elias_fano_returns_every_number():
    r = random.Random(2)
    for numbers in ([], [0], [0, 0, 0], [2**62, 2**62 + 5], list(range(3 * STEP)), sorted(r.randrange(10**12) for _ in range(5000)), [0] * 2000 + [10**15]):
        data = b"xyz" + EliasFano.of(numbers).to_bytes()
        back, end = EliasFano.from_bytes(memoryview(data), 3)
        assert end == len(data) and back.values().tolist() == numbers
        assert [back.select(i) for i in range(0, len(numbers), 7)] == numbers[::7]
    assert len(EliasFano.of(range(0, 10**7, 1000)).to_bytes()) < 10**4 * 12.2 / 8 + 200
    with pytest.raises(IndexError):
        EliasFano.of([1]).select(1)


def test_a_shard_reads_single_documents():
    out = pa.BufferOutputStream()
    writer = ShardWriter(out, 4)
    writer.add(pa.array([None, -3]), np.array([2, 3]), np.array([5, 1, 1], np.uint32))
    writer.add(pa.array([2**62]), np.array([3]), np.array([70_000, 9, 1], np.uint32))
    assert writer.close() == 3
    shard = Shard(pa.BufferReader(out.getvalue()))
    assert shard.doc_ids().to_pylist() == [None, -3, 2**62] and [shard.tokens(i).tolist() for i in range(3)] == [[5, 1], [1], [70_000, 9, 1]]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts():
    plain, r = Tokenizer.from_file(tokenizer_file()), random.Random(1)
    with open(tokenizer_file(), encoding="utf-8") as f:
        encode = WordEncoder(f.read())
    parts = ["a", "B", "é", "'s", "\x0b", "\x0c", " ", "\x1c", "\x85", "1", "<|endoftext|>", "Σ", " ", "\n", "́", "İ", ".", "中", "😀"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(1000)]
    ids, ends = encode(pa.array(texts), 7)
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [[*plain.encode(t, add_special_tokens=False).ids, 7] for t in texts]


def test_token_files_return_all_ids_in_order(sc):
    plain = Tokenizer.from_file(tokenizer_file())
    rows = [(i * 37 % 101 - 20, None, None, None, t) for i, t in enumerate(ODD * 9)] + [(3, None, None, None, "again"), (None, None, None, None, "no id")]
    docs = sc.createDataFrame([(*r, "a", 1, "b") for r in rows], DOCS)
    path = f"{work_dir(sc)}/tokens-{random.getrandbits(60)}"
    write_tokens(docs.repartition(5), path)
    got = sorted(read_tokens(sc, path).collect(), key=lambda r: r.start)
    expected = Counter((r[0], tuple(plain.encode(r[4] or "", add_special_tokens=False).ids) + (1,)) for r in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == expected
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got)])[:-1].tolist()
    assert got[0].doc_id is None and [r.doc_id for r in got[1:]] == sorted(r.doc_id for r in got[1:])
    with pytest.raises(Exception, match="already holds"):
        write_tokens(docs, path)
    write_tokens(docs.limit(0), path, replace=True)
    assert read_tokens(sc, path).count() == 0


def ranked(docs, items, k):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(low)))
    docs = [(i, c) for i, t in docs if i is not None and (c := terms(t))]
    n, words, df = len(docs), sum(c.total() for _, c in docs), Counter(w for _, c in docs for w in c)
    for item, text in {x for x in items if x[1] is not None}:
        scores = Counter()
        for place, (_, c) in enumerate(docs):
            m = 25 + 75 * c.total() * n // words
            scores[place] = sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                                for w, q in terms(text).items() if c[w])
        best = sorted((-s, docs[p][0]) for p, s in scores.items() if s > 0)[:k]
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_lexical_search_equals_scoring_every_document(sc, monkeypatch):
    r = random.Random(6)
    words = [f"w{int(r.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(900)]
    rows = [*enumerate(texts + ODD + texts[:40]), (None, texts[0]), (7, texts[7])]
    docs = sc.createDataFrame([(i, None, None, None, t, "a", 1, "b") for i, t in rows], DOCS)
    items = [(i, " ".join(r.choices(words, k=25))) for i in range(30)] + [(50, texts[3]), (50, texts[3]), (51, None), (52, ""), (53, "unheard of"), (50, "two one É"), (None, "w1 w2")]
    bench = sc.createDataFrame(items, "item_id long, text string")
    expected = Counter(ranked(rows, items, 10))
    for block in (1 << 20, 600):  # all items in one pass, then in several
        assert Counter(map(tuple, best_documents(docs, bench, block_bytes=block).collect())) == expected
    assert best_documents(docs.limit(0), bench).count() == 0 and best_documents(docs, bench.limit(0)).count() == 0


def test_a_tree_leaves_out_most_documents():
    r, rng = random.Random(1), np.random.default_rng(1)
    doc = np.repeat(np.arange(4000), 20)
    key = np.unique(doc * 1000 + np.minimum(rng.zipf(1.3, len(doc)), 1000) - 1)
    t = lexical_search.DocumentTree(np.arange(4000), rng.integers(30, 300, 4000), key // 1000, key % 1000, rng.integers(1, 5, len(key)))
    seen, scores = [], t.scores
    t.scores = lambda node, *a: seen.append(node) or scores(node, *a)
    for _ in range(20):
        query, best = np.array(sorted(r.sample(range(1000), 6))), []
        t.search(query, 10 * query + 10, best, 5)
        every = sorted(((int(s), -int(i)) for i, s in zip(t.ids, scores(0, query, 10 * query + 10)) if s), reverse=True)[:5]
        assert sorted(best, reverse=True) == every
    assert len(seen) < 20 * sum(not c for c in t.children) / 2
