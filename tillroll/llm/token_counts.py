"""Token counts that follow edits without encoding whole documents again.

A document's text is cut where a word ends and a space begins, which no
pre-token crosses, into leaves of about 500 characters. A segment tree over the
leaves holds characters and tokens of every subtree. An edit descends to the
leaves it touches; these, with the text around the edit that they hold, are
encoded again, and the sums above them updated. All other leaves keep their
counts, and the total is the tree's root.

``build_trees`` gives every document its leaves once, to be stored beside the
text. ``edit_trees`` takes stored leaves and new edits, and gives the leaves to
store next.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import slices

# How byte-level BPE vocabularies of this kind split text before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 500
_CUT = re.compile(r"(?s).{%d}.*?\S(?=[ \n])|.+" % (LEAF - 1))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


class TokenTree:
    """Characters and tokens of a text's leaves and of all subtrees above them."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]) -> None:
        self.size = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(chars)] = np.stack([chars, tokens], 1) if len(chars) else 0
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def leaves(self) -> np.ndarray:
        """Characters and tokens of every leaf that holds text."""
        rows = self.sums[self.size:]
        return rows[rows[:, 0] > 0]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """Number and first character of the leaf that holds ``char``; past the end, the last leaf with text."""
        i, start = 1, 0
        char = min(max(char, 0), max(0, int(self.sums[1, 0]) - 1))
        while i < self.size:
            i *= 2
            if char - start >= self.sums[i, 0] and self.sums[i + 1, 0]:
                start += int(self.sums[i, 0])
                i += 1
        return i - self.size, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        i = leaf + self.size
        change = np.array([chars, tokens]) - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def replace(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put new leaves where ``first`` to ``last`` were; the tree grows only if they don't fit."""
        if len(chars) <= last - first + 1:
            for k in range(first, last + 1):
                self.put(k, *((chars[k - first], tokens[k - first]) if k - first < len(chars) else (0, 0)))
            return
        old = self.sums[self.size:]
        new = np.concatenate([old[:first], np.stack([chars, tokens], 1), old[last + 1:]])
        new = new[new[:, 0] > 0]
        self.__init__(new[:, 0], new[:, 1])


def encode_leaves(text: str, encoding: tiktoken.Encoding) -> tuple[list[int], list[int]]:
    """Characters and tokens of each leaf of ``text``."""
    parts = _CUT.findall(text)
    return [len(p) for p in parts], [len(encoding.encode_ordinary(p)) for p in parts]


def edit(text: str, tree: TokenTree, begin: int, length: int, new: str, encoding: tiktoken.Encoding) -> tuple[str, int]:
    """Replace ``length`` characters from ``begin`` by ``new``; returns the text and how many characters were encoded."""
    begin = min(max(begin, 0), len(text))
    length = min(max(length, 0), len(text) - begin)
    first, low = tree.leaf_at(begin - 1)
    last, high = tree.leaf_at(begin + length)
    high += int(tree.sums[tree.size + last, 0])
    region = text[low:begin] + new + text[begin + length:high]
    tree.replace(first, last, *encode_leaves(region, encoding))
    return text[:low] + region + text[high:], len(region)


def _ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def build_trees(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with the leaves of every text: leaf_chars and leaf_tokens, two arrays of equal length.

    Null and empty texts have no leaves. All other columns pass through; older
    leaves are replaced. ``ranks_path`` names a byte-level BPE rank file on the
    machine that plans the job; its content goes along.
    """
    ranks = _ranks(ranks_path)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in slices(batches):
            leaves = [encode_leaves(text or "", encoding) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x, pa.list_(pa.int32())) for x in zip(*leaves))],
                                             [*part.schema.names, "leaf_chars", "leaf_tokens"])

    kept = docs.drop("leaf_chars", "leaf_tokens")
    none = F.lit(None).cast("array<int>")
    return kept.mapInArrow(build, kept.withColumn("leaf_chars", none).withColumn("leaf_tokens", none).schema)


def edit_trees(trees: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Apply edits to texts whose leaves are known, and encode only what the edits touch.

    ``trees`` has doc_id, text, leaf_chars, leaf_tokens and edits: an array of
    (begin, length, text) in characters, each applied to the result of those
    before; places beyond the text count as its end. Returns doc_id, the new text
    and leaves, tokens and edited_tokens (before and after the edits), and
    encoded_chars, the characters encoded. Null edits count as none; a null text
    counts as empty, and stays null unless something is edited.
    """
    ranks = _ranks(ranks_path)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in slices(batches):
            rows = []
            for text, chars, tokens, edits in zip(*(part.column(c).to_pylist() for c in ("text", "leaf_chars", "leaf_tokens", "edits"))):
                tree = TokenTree(chars, tokens)
                before, encoded = tree.tokens, 0
                for e in edits or []:
                    text, n = edit(text or "", tree, e["begin"] or 0, e["length"] or 0, e["text"] or "", encoding)
                    encoded += n
                rows.append((text, *tree.leaves.T, before, tree.tokens, encoded))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))], names)

    names = ["doc_id", "text", "leaf_chars", "leaf_tokens", "tokens", "edited_tokens", "encoded_chars"]
    kinds = [pa.string(), *[pa.list_(pa.int32())] * 2, *[pa.int64()] * 3]
    return trees.select(F.col("doc_id").cast("long"), "text", "leaf_chars", "leaf_tokens", "edits").mapInArrow(
        apply, "doc_id long, text string, leaf_chars array<int>, leaf_tokens array<int>, tokens long, edited_tokens long, encoded_chars long")


def count_tokens(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every text before and after its edits, for documents without stored leaves.

    ``docs`` has doc_id, text and edits as for ``edit_trees``. Returns doc_id,
    tokens, edited_tokens and encoded_chars, the characters that the edits made
    necessary to encode.
    """
    trees = build_trees(docs.select("doc_id", "text", "edits"), ranks_path)
    return edit_trees(trees, ranks_path).select("doc_id", "tokens", "edited_tokens", "encoded_chars")
