"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words; only the document has a
label. Every passage is encoded from its letters, marks and repeats; a gated
attention layer, learned from the labels, weighs the passages; and the weighted
sum of their codes gives the document's score. One bad passage can thus decide
about a long document, without anyone marking the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, slices

PASSAGE = 100
# Groups of characters whose share in a passage is measured; letters, digits and the rest follow.
GROUPS = ["|", "$", "#", "%", "&", "*", "!", "?", ".", ",", ";:", "'\"`", "-_", "/\\", "@", "()[]{}<>", "=+~^", " ", "\n", "\t\r\v\f"]
_CLASS = np.full(256, len(GROUPS) + 3, np.int64)
for _i, _g in enumerate(GROUPS):
    _CLASS[[ord(c) for c in _g]] = _i
_CLASS[[b for b in range(128) if chr(b).islower()]] = len(GROUPS)
_CLASS[[b for b in range(128) if chr(b).isupper()]] = len(GROUPS) + 1
_CLASS[[b for b in range(128) if chr(b).isdigit()]] = len(GROUPS) + 2
_CLASSES = len(GROUPS) + 4
FEATURES = _CLASSES + 6


class Model(NamedTuple):
    """Weights of the encoder, the gated attention and the scorer."""

    mean: np.ndarray
    scale: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text; a text without words has one, all zero."""
    w = Words(texts)
    n = np.maximum(1, -(-w.counts // PASSAGE))
    first = np.concatenate([[0], np.cumsum(n)])
    out = np.zeros((first[-1], FEATURES), np.float32)
    if not len(w):
        return out, first[:-1]
    place = np.arange(len(w)) - np.repeat(w.first[:-1], w.counts)
    at = first[w.text_of] + place // PASSAGE
    # Bytes belong to the passage of the last word that began before them.
    byte_word = np.zeros(len(w.data), np.int64)
    byte_word[w.begin] = 1
    byte_at = at[np.maximum(np.cumsum(byte_word) - 1, 0)]
    chars = np.bincount(byte_at * _CLASSES + _CLASS[w.data], minlength=len(out) * _CLASSES).reshape(-1, _CLASSES)
    out[:, :_CLASSES] = np.sqrt(chars / np.maximum(chars.sum(1, keepdims=True), 1))
    words = np.maximum(np.bincount(at, minlength=len(out)), 1)
    h = w.hashes
    same = np.zeros(len(w), bool)
    same[1:] = (h[1:] == h[:-1]) & (at[1:] == at[:-1])
    distinct = np.unique(h + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    start, grams = w.ngrams(5)
    _, gram_of, times = np.unique(grams + w.text_of[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                  return_inverse=True, return_counts=True)
    length = w.end - w.begin
    out[:, _CLASSES] = np.bincount(at, same, len(out)) / words
    out[:, _CLASSES + 1] = np.bincount(at[distinct], minlength=len(out)) / words
    out[:, _CLASSES + 2] = np.bincount(at[start], times[gram_of] > 1, len(out)) / words
    out[:, _CLASSES + 3] = np.log1p(np.bincount(at, length, len(out)) / words)
    out[:, _CLASSES + 4] = np.bincount(at, length > 25, len(out)) / words
    out[:, _CLASSES + 5] = np.log1p(words)
    return out, first[:-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(m: Model, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    x = (x - m.mean) / m.scale
    code = np.tanh(x @ m.encode + m.encode_bias)
    content, gate = np.tanh(code @ m.content), _sigmoid(code @ m.gate)
    a = (content * gate) @ m.attend
    n = np.diff(np.append(first, len(x)))
    a = np.exp(a - np.repeat(np.maximum.reduceat(a, first), n))
    a /= np.repeat(np.add.reduceat(a, first), n)
    bag = np.add.reduceat(code * a[:, None], first)
    return {"x": x, "code": code, "content": content, "gate": gate, "a": a, "bag": bag, "n": n,
            "p": _sigmoid(bag @ m.score + m.score_bias)}


def train(x: np.ndarray, first: np.ndarray, y: np.ndarray, width: int = 16, steps: int = 400, rate: float = 0.02,
          seed: int = 7) -> Model:
    """Fit all weights to document labels by gradient descent (Adam) on the log loss."""
    rng = np.random.default_rng(seed)
    f = x.shape[1]
    m = Model(x.mean(0), x.std(0) + 0.05, rng.normal(0, f ** -0.5, (f, width)), np.zeros(width),
              rng.normal(0, width ** -0.5, (width, width)), rng.normal(0, width ** -0.5, (width, width)),
              rng.normal(0, width ** -0.5, width), rng.normal(0, width ** -0.5, width), np.zeros(1))
    weights = [np.array(w, np.float64) for w in m[2:]]
    first_moment, second_moment = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        m = Model(m.mean, m.scale, *weights)
        s = _forward(m, x, first)
        miss = (s["p"] - y) / len(y)
        bag = np.repeat(np.outer(miss, m.score), s["n"], 0)  # gradient at each passage's document code
        pull = (bag * s["code"]).sum(1)
        pull = s["a"] * (pull - np.repeat(np.add.reduceat(s["a"] * pull, first), s["n"]))
        d_content = np.outer(pull, m.attend) * s["gate"] * (1 - s["content"] ** 2)
        d_gate = np.outer(pull, m.attend) * s["content"] * s["gate"] * (1 - s["gate"])
        d_code = (bag * s["a"][:, None] + d_content @ m.content.T + d_gate @ m.gate.T) * (1 - s["code"] ** 2)
        grads = [s["x"].T @ d_code, d_code.sum(0), s["code"].T @ d_content, s["code"].T @ d_gate,
                 (s["content"] * s["gate"]).T @ pull, s["bag"].T @ miss, np.array([miss.sum()])]
        for i, g in enumerate(grads):
            g = g + 1e-4 * weights[i]
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * g
            second_moment[i] = 0.999 * second_moment[i] + 0.001 * g * g
            weights[i] -= rate * (first_moment[i] / (1 - 0.9 ** t)) / (np.sqrt(second_moment[i] / (1 - 0.999 ** t)) + 1e-8)
    return Model(m.mean, m.scale, *weights)


def learn_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 6000) -> Model | None:
    """Train on at most ``max_documents`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and quality (0 or 1; null is ignored). Texts are
    encoded on the executors; the driver gets the sample's passage features.
    Returns None when there is no labelled document.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x, first = passages(part.column("text"))
            ends = np.append(first[1:], len(x))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("quality"), pa.array([x[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
                ["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("quality").cast("int"))
            .mapInArrow(encode, "doc_id long, quality int, features binary").toArrow().sort_by([("doc_id", "ascending"), ("features", "ascending")]))
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("features").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(b) for b in bags])[:-1]]).astype(int)
    return train(np.concatenate(bags).astype(np.float64), first, rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Model | None, column: str = "score") -> DataFrame:
    """``docs`` with a score in ``column``: 0 to 1, higher when the text is likelier of good quality.

    Null and empty texts are scored as a passage without words. Without a
    model every score is 0.5. All other columns pass through unchanged.
    """
    if model is None:
        return docs.withColumn(column, F.lit(0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            p = _forward(model, *passages(part.column("text")))["p"]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p.astype(float))], [*part.schema.names, column])

    kept = docs.drop(column)
    return kept.mapInArrow(score, kept.withColumn(column, F.lit(0.0)).schema)
