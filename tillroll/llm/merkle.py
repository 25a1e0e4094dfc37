"""A Merkle tree over documents: one digest for the whole table, and a proof for every row.

Each document is a leaf. The leaves of a language, in order of doc_id, form a
tree in which two neighbours make a parent; the languages' roots form one more
tree above them. The tree is built ``LEVELS`` levels at a time: every stored row
holds the siblings on a node's way up to the top of its block, which is a node of
the level above. A recursive query climbs these rows from every leaf, so it needs
one step for ``LEVELS`` levels.

The top of a language is on the way of all its documents. Rows of upper levels are
therefore stored once per block of leaves below them, and no row is met by more than
``BLOCK`` leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import bounded_broadcast

LEVELS = 8
BLOCK = 1 << LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LINK_BYTES = 32 << 20
_PATH = pa.list_(pa.binary())

# A path holds one sibling a level, empty where there is none. It stands before the node if the node's place is odd.
# Digests are stored as bytes and taken of their lower-case hex text.
_FOLD = """aggregate({path}, struct({start} as digest, {at} as at), (n, s) -> struct(unhex(sha2(lower(
  if(n.at % 2 = 1, concat(hex(s), hex(n.digest)), concat(hex(n.digest), hex(s)))), 256)) as digest, n.at div 2 as at), n -> n.digest)"""
_JOIN = "aggregate({path}, {start}, (p, s) -> concat(p, s))"
CLIMB = f"""
with recursive climb as (
  select doc_id, leaf, tree, block, 1 as step, false as top,
         {_FOLD.format(path="path", start="now", at="at")} as folded, {_JOIN.format(path="path", start="cast('' as binary)")} as proof
  from {{leaves}}
  union all
  select c.doc_id, c.leaf, c.tree, c.block, c.step + 1, n.top,
         {_FOLD.format(path="n.path", start="c.folded", at="n.at")}, {_JOIN.format(path="n.path", start="c.proof")}
  from climb c join {{nodes}} n on n.tree = c.tree and n.block = c.block and n.step = c.step)
select doc_id, leaf, tree, folded, proof from climb where top"""


def digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns one after the other: ``-`` for null, else byte count, colon and value."""
    text = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256))


def ascend(nodes: Sequence[bytes], levels: int | None = None) -> tuple[bytes, list[list[bytes]]]:
    """Join neighbours level by level: the digest on top, and every node's siblings on the way.

    Without ``levels`` the climb ends where one node remains; a lone node is then its own top.
    """
    paths: list[list[bytes]] = [[] for _ in nodes]
    width, level = 1, list(nodes)
    while len(level) > 1 if levels is None else width < 1 << levels:
        for i, path in enumerate(paths):
            path.append(level[i // width ^ 1] if i // width ^ 1 < len(level) else b"")
        level = [sha256(b"".join(level[i:i + 2]).hex().encode()).digest() for i in range(0, len(level), 2)]
        width *= 2
    return level[0], paths


def _ascend_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = [ascend([n["digest"] for n in nodes], LEVELS if size > BLOCK else None)
                for nodes, size in zip(batch.column("nodes").to_pylist(), batch.column("size").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([top for top, _ in done], pa.binary()), pa.array([p for _, p in done], pa.list_(_PATH))],
            [*batch.schema.names, "digest", "paths"])


def blocks(level: DataFrame, *payload: str) -> DataFrame:
    """Blocks of up to ``BLOCK`` neighbours of one tree, each with its top digest and its nodes' paths.

    ``level`` has tree, at (place of the node, from 0), size (nodes of the tree on this level) and digest.
    """
    grouped = level.groupBy("tree", "size", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", *payload))).alias("nodes"))
    out = grouped.withColumn("digest", F.lit(None).cast("binary")).withColumn("paths", F.lit(None).cast("array<array<binary>>"))
    return grouped.mapInArrow(_ascend_blocks, out.schema).checkpoint()


def numbered(df: DataFrame, name: str, *order: str) -> DataFrame:
    """Sort ``df`` and number its rows from 0 in ``name``, without gathering them in one task."""
    rows = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    # One row per task of the sort, so this window is small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (rows.join(F.broadcast(parts), part == F.col("_part"))
            .withColumn(name, F.col("_before") + F.expr("_id & ((1L << 33) - 1)")).drop("_id", "_part", "_before"))


def build(level: DataFrame, *payload: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``level``: the blocks of every round, and each tree's top digest and number of rounds."""
    rounds = [blocks(level, *payload)]
    while not (more := rounds[-1].where(F.col("size") > BLOCK)).isEmpty():
        rounds.append(blocks(more.select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest")))
    tops = [r.where(F.col("size") <= BLOCK).select("tree", "digest", F.lit(i).alias("rounds")) for i, r in enumerate(rounds, 1)]
    return rounds, reduce(DataFrame.unionByName, tops)


def _nodes(built: DataFrame) -> DataFrame:
    return built.select("tree", F.explode(F.arrays_zip("nodes", "paths")).alias("n")).select("tree", F.col("n.nodes.at").alias("at"), F.col("n.paths").alias("path"))


def links(trees: DataFrame, rounds: Sequence[DataFrame], root_rounds: Sequence[DataFrame]) -> DataFrame:
    """Rows of all nodes above the leaves' blocks, one for every such block below them: tree, block, step, at, path, top.

    ``trees`` has tree, blocks (on the lowest level) and rounds.
    """
    out = []
    small = bounded_broadcast(trees)
    for step, built in enumerate(rounds[1:], 1):
        width = BLOCK ** (step - 1)
        below = F.sequence(F.col("at") * width, F.least((F.col("at") + 1) * width, "blocks") - 1)
        out.append(_nodes(built).join(small, "tree").select("tree", F.explode(below).alias("block"), F.lit(step).alias("step"), "at", "path", F.lit(False).alias("top")))
    for k, built in enumerate(root_rounds):
        above = _nodes(built).drop("tree")
        out.append(trees.join(above, F.expr(f"tree div {BLOCK ** k}") == above["at"]).select(
            "tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), (F.col("rounds") + k).alias("step"),
            "at", "path", F.lit(k == len(root_rounds) - 1).alias("top")))
    return reduce(DataFrame.unionByName, out)


def climb(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fold every leaf with its siblings up to the root: doc_id, leaf, tree, folded and proof, the siblings' bytes."""
    spark = leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # by default Spark ends a recursion at a million rows
    try:
        return spark.sql(CLIMB, leaves=leaves, nodes=bounded_broadcast(nodes.checkpoint(), LINK_BYTES)).checkpoint()
    finally:
        spark.conf.set(limit, before)


def document_proofs(docs: DataFrame, now: Mapping[str, str] | None = None) -> DataFrame:
    """Digests and proofs of all documents, and whether each one is still what the tree was built on.

    A leaf is the digest of ``FIELDS``. ``now`` names, for fields that may have
    changed since, the column of ``docs`` with today's value. Returns one row per
    row of ``docs``: doc_id, leaf, subroot (top of its language), root,
    proof_sha256 (digest of the siblings from the leaf to the root, left before
    right), folded_root (today's leaf folded with these siblings) and verified
    (it equals root).

    A null language is a group of its own and comes first. Rows that share a
    doc_id, or have none, are ordered by leaf. Other columns are ignored. Needs a
    checkpoint folder.
    """
    changed = reduce(Column.__or__, (~F.col(f).eqNullSafe(F.col(new)) for f, new in (now or {}).items()), F.lit(False))
    today = digest([F.col((now or {}).get(f, f)) for f in FIELDS])
    leaves = numbered(docs.select("doc_id", "lang", digest([F.col(f) for f in FIELDS]).alias("leaf"), F.when(changed, today).alias("now")),
                      "leaf_no", "lang", "doc_id", "leaf")
    # Trees are numbered in order of their language, which is also their place in the tree above them.
    trees = numbered(leaves.groupBy("lang").agg(F.min("leaf_no").alias("first"), F.count(F.lit(1)).alias("size")), "tree", "lang").checkpoint()
    placed = (leaves.join(bounded_broadcast(trees.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang")))
              .select("tree", (F.col("leaf_no") - F.col("first")).alias("at"), "size", F.col("leaf").alias("digest"), "doc_id", "now"))

    rounds, tops = build(placed, "doc_id", "now")
    root_rounds, root = build(tops.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(trees.count()).alias("size"), "digest"))
    root = root.first()
    trees = trees.join(tops, "tree").select("tree", "digest", "rounds", F.ceil(F.col("size") / BLOCK).alias("blocks"))

    lowest = rounds[0].select("tree", "block", F.explode(F.arrays_zip("nodes", "paths")).alias("n")).select(
        "tree", "block", "n.nodes.at", "n.nodes.doc_id", F.col("n.nodes.digest").alias("leaf"),
        F.coalesce("n.nodes.now", "n.nodes.digest").alias("now"), F.col("n.paths").alias("path"))
    climbed = climb(lowest, links(trees, rounds, root_rounds))
    text = lambda c: F.lower(F.hex(c))
    top = F.lit(root["digest"].hex() if root else None).cast("string")
    return climbed.join(bounded_broadcast(trees.select("tree", F.col("digest").alias("subroot"))), "tree").select(
        "doc_id", text("leaf").alias("leaf"), text("subroot").alias("subroot"), top.alias("root"), F.sha2(text("proof"), 256).alias("proof_sha256"),
        text("folded").alias("folded_root"), (text("folded") == top).alias("verified"))
