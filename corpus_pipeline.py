"""Prepare a training corpus: drop junk, near copies and benchmark leaks, hide secrets, mix the sources.

``run(spark, tables)`` applies the stages to the ``documents`` table of a
folder. Each stage takes the documents its predecessor kept, and its result is
written before the next one reads it, so a failed run repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicate_classes
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.queries import table
from tillroll.llm.secrets import learn_secrets, redact_secrets
from tillroll.operators import bounded_broadcast
from tillroll.session import job_output


def unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


HASHED = 1 << 62


def keyed(docs: DataFrame, key: str) -> tuple[DataFrame, bool]:
    """``docs`` with a number in ``key`` that no other document has, and whether any doc_id was unfit for that.

    It is the doc_id itself or, where that is null or stands on several rows, a hash of
    id, text and source from ``HASHED`` up. Rows that are equal in these share it.
    """
    unfit = unused(docs, "unfit")
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select(F.struct("doc_id").alias(unfit)).checkpoint()
    if ids.isEmpty():
        return docs.withColumn(key, F.col("doc_id").cast("long")), False
    own = F.xxhash64(*(c for c in ("doc_id", "text", "source") if c in docs.columns)).bitwiseAND(HASHED - 1).bitwiseOR(F.lit(HASHED))
    marked = docs.join(bounded_broadcast(ids), F.col("doc_id").eqNullSafe(F.col(unfit)["doc_id"]), "left")
    return marked.select(*docs.columns, F.when(F.col(unfit).isNotNull(), own).otherwise(F.col("doc_id")).cast("long").alias(key)), True


def merged(rows: DataFrame, key: str, repeats: bool) -> DataFrame:
    """One row for every key; only rows with a hash can share theirs."""
    return rows.where(F.col(key) < HASHED).unionByName(rows.where(F.col(key) >= HASHED).dropDuplicates([key])) if repeats else rows


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose quality score is at least one half; the labels in ``tables`` teach the score."""
    score = unused(docs, "score")
    model = learn_quality(docs, table(spark, tables, "labels"))
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of every class of near copies; a row that occurs twice stays once.

    Documents without an id, or with one that others have too, give way to copies with an id of their own.
    """
    table(spark, tables, "documents")
    key = unused(docs, "key")
    rows, repeats = keyed(docs, key)
    rows = merged(rows, key, repeats)
    copies = (near_duplicate_classes(rows.select(F.col(key).alias("doc_id"), "text")).where("doc_id <> class_id")
              .select(F.col("doc_id").alias(key)).distinct())
    return rows.join(copies, key, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    key = unused(docs, "key")
    rows, _ = keyed(docs, key)
    leaks = find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), table(spark, tables, "benchmark")).select(F.col("doc_id").alias(key)).distinct()
    return rows.join(leaks, key, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of every secret; ``n_chars`` follows the new text."""
    out = redact_secrets(docs, learn_secrets(spark))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix itself: each document as often as its source's weight asks for, numbered from 1 in a new column ``copy``.

    Documents without words are left out. Rows that are equal in id, text and source
    are taken as often as the mix takes all of them, and numbered alike.
    """
    table(spark, tables, "documents")
    key, mix = unused(docs, "key"), unused(docs, "mix")
    rows, repeats = keyed(docs, key)
    taken = F.when(F.col("size") > 0, F.expr("try_divide(taken, size)")).otherwise(0).cast("int")
    times = (mix_sources(rows.select(F.col(key).alias("doc_id"), "source", "text")).groupBy("doc_id")
             .agg(F.sum(taken).cast("int").alias("times"), F.count(F.lit(1)).alias("rows")).where("times > 0")
             .select(F.col("doc_id").alias(key), F.struct("times", "rows").alias(mix)))
    every = merged(rows, key, repeats).join(times, key).select(*docs.columns, mix, F.explode(F.sequence(F.lit(0), F.col(mix)["times"] - 1)).alias(key))
    return every.select(*docs.columns, (F.floor(F.col(key) / F.col(mix)["rows"]) + 1).cast("int").alias(unused(docs, "copy")))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret redaction", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``; each result goes to the session's work folder."""
    docs = table(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = job_output(spark, tables, "corpus", f"{i + 1}-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
