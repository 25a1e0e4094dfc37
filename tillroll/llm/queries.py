"""The operators applied to a folder of Parquet tables, with production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.language_id import identify_language, learn_languages
from tillroll.llm.lexical_search import best_documents
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import near_duplicate_classes
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.repeated_passages import remove_repeated_passages
from tillroll.llm.secrets import learn_secrets, scan_secrets
from tillroll.llm.token_files import read_tokens, write_tokens
from tillroll.llm.vector_search import top_k
from tillroll.session import job_output, work_dir


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One table of the folder; the session gets a checkpoint folder if it has none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning, to measure accuracy on: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = table(spark, tables, "embeddings")
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, edited copies included."""
    return find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    model = learn_quality(docs, table(spark, tables, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, tables, "documents"))


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without passages that an earlier one holds."""
    return remove_repeated_passages(table(spark, tables, "documents"))


def duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = table(spark, tables, "documents")
    found = identify_language(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document a mix with the standard source weights takes."""
    return mix_sources(table(spark, tables, "documents"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Every credential-like string in the documents, with the forest's verdict."""
    return scan_secrets(table(spark, tables, "documents"), learn_secrets(spark))


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document in newly written token files."""
    path = job_output(spark, tables, "token_files", uuid.uuid4().hex[:12])
    write_tokens(table(spark, tables, "documents"), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return best_documents(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
