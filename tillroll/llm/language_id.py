"""Language identification with hyperdimensional letter profiles.

Each letter owns a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place in the run; a text is
the sum of its runs. A language's prototype is the sum of its texts, and a text
gets the language whose prototype has the largest cosine with it.

Because prototypes are sums, learning needs only the counts of letter runs per
language, which every task adds up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import mix, slices

DIMENSIONS = 1024
_BITS = np.uint64(21)
_MASK = np.uint64((1 << 21) - 1)


def _letter_table() -> np.ndarray:
    """Code point to lower-case letter; white space and other non-letters become 32, one word break."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(len(table)):
        if (x := chr(c)).isalpha():
            low = x.lower()
            table[c] = ord(low[0])
    return table


_LETTERS: list[np.ndarray] = []


def letter_runs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, run of three letters packed in 63 bits, and its count; word breaks count as a letter.

    Runs without any letter are left out, so texts that have none give no rows.
    """
    if not _LETTERS:
        _LETTERS.append(_letter_table())
    joined = "".join(f"  {t or ''}  " for t in texts)
    codes = _LETTERS[0][np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.repeat(np.arange(len(texts)), [len(t or "") + 4 for t in texts])
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (at[1:] != at[:-1])  # one break between words
    codes, at = codes[keep].astype(np.uint64), at[keep]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = (codes[:-2] << (_BITS + _BITS)) | (codes[1:-1] << _BITS) | codes[2:]
    inside = (at[:-2] == at[2:]) & ((codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32))
    found, ids = np.unique(runs[inside], return_inverse=True)
    pair, n = np.unique(at[:-2][inside].astype(np.int64) * max(1, len(found)) + ids, return_counts=True)
    return pair // max(1, len(found)), found[pair % max(1, len(found))], n


def run_vectors(runs: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The +1/-1 vector of each packed run: its letters' vectors, rotated by place and multiplied."""
    letters = np.stack([(runs >> (_BITS + _BITS)) & _MASK, (runs >> _BITS) & _MASK, runs & _MASK])
    known, ids = np.unique(letters, return_inverse=True)
    ids = ids.reshape(letters.shape)
    bits = mix(known[:, None] * np.uint64(0x9E3779B97F4A7C15) + mix(np.arange(dimensions // 64, dtype=np.uint64) + np.uint64(1)))
    base = (np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1)
    return np.roll(base, 2, 1)[ids[0]] * np.roll(base, 1, 1)[ids[1]] * base[ids[2]]


def learn_languages(labelled: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Unit-length prototype per language from rows (text, lang); rows without a language are ignored.

    All rows count. What reaches the driver is one vector per language, so it
    is bounded by the number of languages.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for part in slices(batches):
            langs, where = np.unique(np.array(part.column("lang").to_pylist(), dtype=object), return_inverse=True)
            text, runs, n = letter_runs(part.column("text").to_pylist())
            known, ids = np.unique(runs, return_inverse=True)
            counts = np.zeros((len(langs), len(known)), np.float32)
            np.add.at(counts, (where[text], ids), n)
            for lang, v in zip(langs, _bundle(counts, known, dimensions)):
                total[lang] = total.get(lang, 0) + v.astype(np.float64)
        if total:
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array(list(total), pa.string()),
                "vector": pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))})

    parts = labelled.where(F.col("lang").isNotNull()).select("text", "lang").mapInArrow(count, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = sums.groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda s: s["x"]).alias("v")).collect()
    vectors = {r["lang"]: np.array(r["v"]) for r in sorted(rows, key=lambda r: r["lang"])}
    return {k: v / np.linalg.norm(v) for k, v in vectors.items() if np.any(v)}


def _bundle(counts: np.ndarray, runs: np.ndarray, dimensions: int) -> np.ndarray:
    """Sum of run vectors weighted by ``counts`` (texts x runs), in blocks of runs."""
    out = np.zeros((len(counts), dimensions), np.float32)
    for i in range(0, len(runs), 4096):
        out += counts[:, i:i + 4096] @ run_vectors(runs[i:i + 4096], dimensions).astype(np.float32)
    return out


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], dimensions: int = DIMENSIONS) -> DataFrame:
    """doc_id, lang_pred and score of every row.

    The score is the cosine with the winning prototype, at least 0. Ties go to
    the language first in code-point order. Null texts and texts without a
    letter get ``und`` and 0, as does everything when no language was learned.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[k] for k in names]).astype(np.float32) if names else np.zeros((0, dimensions), np.float32)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, max_bytes=1 << 20):
            text, runs, n = letter_runs(part.column("text").to_pylist())
            known, ids = np.unique(runs, return_inverse=True)
            pred, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
            for low in range(0, part.num_rows if names else 0, 256):  # so many texts at a time
                a, b = np.searchsorted(text, [low, low + 256])
                if a == b:
                    continue
                used, at = np.unique(ids[a:b], return_inverse=True)
                counts = np.zeros((min(256, part.num_rows - low), len(used)), np.float32)
                counts[text[a:b] - low, at] = n[a:b]
                vectors = _bundle(counts, known[used], dimensions)
                length = np.linalg.norm(vectors, axis=1)
                cosine = vectors @ matrix.T / np.maximum(length, 1e-9)[:, None]
                has = counts.any(axis=1)
                pred[low:low + 256] = np.where(has, cosine.argmax(axis=1), -1)
                score[low:low + 256] = np.where(has, np.clip(cosine.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([names[i] if i >= 0 else "und" for i in pred], pa.string()), pa.array(score)],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
