"""Token ids of a corpus as binary files that a training job can map into memory.

``encode_documents`` turns texts into ids, ``write_tokens`` stores them in order of
doc_id and ``read_tokens`` reads them back, also on many machines. A folder holds
shards and ``index.json``, the list of shards with their numbers of documents and ids.
The index is written last: shards of failed or repeated tasks are not in it, and
readers never see them.

A shard is little-endian and begins with the token ids of all its documents, 2 or 4
bytes each, so it can be mapped as one array. After them come

* the doc_ids, less the smallest, as an Elias-Fano list;
* the end of every document among the shard's ids, as an Elias-Fano list;
* five 64-bit numbers: documents without a doc_id (they come first), smallest
  doc_id, bytes per token id, number of token ids, bytes of the two lists;
* ``TOKENS01``.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from tillroll.llm.elias_fano import EliasFano
from tillroll.llm.words import slices

MAGIC = b"TOKENS01"
INDEX = "index.json"
# Ids per shard; a longer document makes a larger shard.
SHARD_IDS = 64 << 20
# Words whose ids a worker remembers, in bytes; others are encoded whenever a slice holds them.
KNOWN_BYTES = 24 << 20
_WORDS_AT_ONCE = 20_000
_TAIL = struct.Struct("<QqQQQ8s")


class WordEncoder:
    """Encodes texts word by word, each different word of a slice once.

    This suits tokenizers that split at white space and drop it: a text's ids are
    then those of its words.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known = pa.array([], pa.string())
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids."""
        sizes, ids = [self.sizes[:0]], [self.ids[:0]]
        for i in range(0, len(words), _WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[i:i + _WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        return np.concatenate(sizes), np.concatenate(ids)

    def ids_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of each word in a table of words, and the table's sizes and ids."""
        at = pc.index_in(words, self.known)
        new = words.filter(at.is_null())
        place = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(self.known) + np.arange(len(new))
        new_sizes, new_ids = self._encode(new)
        sizes, ids = np.concatenate([self.sizes, new_sizes]), np.concatenate([self.ids, new_ids])
        if self.known.nbytes + new.nbytes < KNOWN_BYTES:
            self.known, self.sizes, self.ids = pa.concat_arrays([self.known, new]), sizes, ids
        return place, sizes, ids

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end``, and where every text ends among them."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        place, sizes, ids = self.ids_of(words.dictionary)
        sizes, ids = np.append(sizes, 1), np.append(ids, np.uint32(end))
        # Words by place in the table, with the end mark after each text's last one.
        stops = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        order = np.insert(place[words.indices.to_numpy(zero_copy_only=False)], stops, len(sizes) - 1)
        each = sizes[order]
        ends = np.cumsum(each)
        places = np.repeat((np.cumsum(sizes) - sizes)[order] - (ends - each), each)
        places += np.arange(len(places))
        return ids[places], ends[stops + np.arange(len(stops))]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data``; ``ends`` counts bytes."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None, end: int = 1) -> DataFrame:
    """Token ids of every whole text, with the id ``end`` after its last: doc_id, ids (little-endian 32-bit numbers).

    ``tokenizer_path`` names a file of the tokenizers library on the machine that
    plans the job, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``; its content
    goes along. The tokenizer must split at white space and drop it. A null text
    counts as empty. Rows keep their order.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for part in slices(batches):
            ids, ends = encoder(part.column("text"), end)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _binary(ids.astype("<u4", copy=False), 4 * ends)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


class Shard:
    """One shard; ``tokens(i)`` reads one document without decoding others.

    ``file`` is any open PyArrow file, such as ``pyarrow.memory_map(path)``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        tail = file.size() - _TAIL.size
        self.without_id, self.smallest, self.width, self.size, lists, magic = _TAIL.unpack(file.read_at(_TAIL.size, max(0, tail)))
        if magic != MAGIC:
            raise ValueError("not a token shard")
        data = memoryview(file.read_at(lists, tail - lists))
        self._ids, at = EliasFano.from_bytes(data)
        self.ends, _ = EliasFano.from_bytes(data, at)

    def __len__(self) -> int:
        return self.ends.count

    def read(self, begin: int, end: int) -> np.ndarray:
        """Token ids ``begin`` to ``end`` of the shard."""
        return np.frombuffer(self.file.read_at((end - begin) * self.width, begin * self.width), f"<u{self.width}")

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of document ``i`` of the shard."""
        return self.read(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def doc_ids(self) -> pa.Array:
        """Ids of all documents, null where there is none."""
        known = (self._ids.values() + np.uint64(self.smallest % (1 << 64))).astype(np.int64)
        return pa.concat_arrays([pa.nulls(self.without_id, pa.int64()), pa.array(known)])


class ShardWriter:
    """Writes token ids as they come, and the documents' places after the last."""

    def __init__(self, out: pa.NativeFile, width: int) -> None:
        self.out, self.width, self.size = out, width, 0
        self._doc_ids: list[pa.Array] = []
        self._ends: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ends: np.ndarray, ids: np.ndarray) -> None:
        """Documents in ascending order of id, nulls first; ``ends`` counts these ``ids``."""
        self.out.write(ids.astype(f"<u{self.width}").tobytes())
        self._doc_ids.append(doc_ids)
        self._ends.append(ends + self.size)
        self.size += len(ids)

    def close(self) -> int:
        """Finish the file; returns the number of documents."""
        doc_ids = pa.concat_arrays(self._doc_ids)
        known = doc_ids.drop_null().to_numpy()
        smallest = int(known[0]) if len(known) else 0
        lists = (EliasFano.of(known.astype(np.uint64) - np.uint64(smallest % (1 << 64))).to_bytes()
                 + EliasFano.of(np.concatenate(self._ends)).to_bytes())
        self.out.write(lists + _TAIL.pack(doc_ids.null_count, smallest, self.width, self.size, len(lists), MAGIC))
        self.out.close()
        return len(doc_ids)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


@dataclass
class Written(WriterCommitMessage):
    task: int
    shards: list[tuple[str, int, int]]


class TokenWriter(DataSourceArrowWriter):
    """Each task writes its rows into shards of its own; the commit lists those of the tasks that count."""

    def __init__(self, path: str, replace: bool) -> None:
        self.path = path
        store, folder = _store(path)
        if not replace and store.get_file_info(f"{folder}/{INDEX}").type != fs.FileType.NotFound:
            raise ValueError(f"{path} already holds token files")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        task, shards, shard, name = TaskContext.get().partitionId(), [], None, ""

        def close() -> None:
            if shard:
                shards.append((name, shard.close(), shard.size))

        for batch in slices(iterator, "ids"):
            column = batch.column("ids")
            ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 4
            ids = np.frombuffer(column.buffers()[2] or b"", "<u4", int(ends[-1] - ends[0]), 4 * int(ends[0]))
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            if not shard or shard.width != width or shard.size + len(ids) > SHARD_IDS:
                close()
                name = f"{task:06d}-{len(shards):06d}-{uuid.uuid4().hex[:12]}.tokens"
                shard = ShardWriter(store.open_output_stream(f"{folder}/{name}"), width)
            shard.add(batch.column("doc_id"), ends[1:] - ends[0], ids)
        close()
        return Written(task, shards)

    def commit(self, messages: list[Written | None]) -> None:
        shards = [s for m in sorted((m for m in messages if m), key=lambda m: m.task) for s in m.shards]
        store, folder = _store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{INDEX}") as out:
            out.write(json.dumps([dict(zip(("file", "documents", "ids"), s)) for s in shards]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Shards without an index entry are never read."""


@dataclass
class ShardPart(InputPartition):
    file: str
    start: int


class TokenReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path

    def partitions(self) -> list[ShardPart]:
        store, folder = _store(self.path)
        with store.open_input_stream(f"{folder}/{INDEX}") as f:
            shards = json.loads(f.read())
        starts = np.cumsum([0, *(s["ids"] for s in shards)]).tolist()
        return [ShardPart(s["file"], at) for s, at in zip(shards, starts)] or [ShardPart("", 0)]

    def read(self, partition: ShardPart) -> Iterator[pa.RecordBatch]:
        if not partition.file:
            return
        store, folder = _store(self.path)
        with store.open_input_file(f"{folder}/{partition.file}") as f:
            shard = Shard(f)
            ends, doc_ids = shard.ends.values().astype(np.int64), shard.doc_ids()
            begin = 0
            while begin < len(shard):
                low = int(ends[begin - 1]) if begin else 0
                stop = max(begin + 1, int(np.searchsorted(ends, low + (1 << 20), "right")))
                part = ends[begin:stop] - low
                starts = pa.array(partition.start + low + np.concatenate([[0], part[:-1]]))
                ids = shard.read(low, int(ends[stop - 1])).astype("<u4")
                yield pa.RecordBatch.from_arrays([doc_ids[begin:stop], starts, _binary(ids, 4 * part)], ["doc_id", "start", "ids"])
                begin = stop


class TokenFiles(DataSource):
    """Spark data source ``token_files``."""

    @classmethod
    def name(cls) -> str:
        return "token_files"

    def schema(self) -> str:
        return "doc_id long, start long, ids binary"

    def reader(self, schema) -> TokenReader:
        return TokenReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options["path"], overwrite)


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str | None = None, end: int = 1, replace: bool = False) -> None:
    """Encode all texts and store them in ``path`` in ascending order of doc_id.

    ``path`` is a folder that all executors reach: a mounted one, or an ``hdfs://``,
    ``s3://`` or ``gs://`` address. With ``replace`` an older index gives way; its
    shards stay until the owner removes them. Documents without an id come first;
    those that share one are ordered by a hash of their text.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    # Texts are sorted, not ids: choosing the sort's ranges reads its input once more.
    ordered = docs.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text"))
    encode_documents(ordered, tokenizer_path, end).write.format("token_files").mode("overwrite" if replace else "append").save(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path``: doc_id, start (ids of all documents before it) and ids (little-endian 32-bit numbers)."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format("token_files").load(path)
