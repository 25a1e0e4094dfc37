"""Writers for every file format and codec the jobs produce.

Every write replaces its output folder. A write whose folder holds one of its
own input files, or lies inside the folder of one, is refused before anything
is deleted: Spark would empty the folder first and then fail, losing the input.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tillroll.sources.files import AVRO_CLASS, CSV_DIALECT

# Codec names each format accepts; "none" is the same as "uncompressed".
CODECS = {
    "text": ("none", "uncompressed", "gzip", "bzip2", "lz4", "snappy", "deflate"),
    "json": ("none", "uncompressed", "gzip", "bzip2", "lz4", "snappy", "deflate"),
    "csv": ("none", "uncompressed", "gzip", "bzip2", "lz4", "snappy", "deflate"),
    "parquet": ("none", "uncompressed", "snappy", "gzip", "lz4", "zstd", "brotli", "lz4_raw"),
    "orc": ("none", "uncompressed", "snappy", "zlib", "lzo", "lz4", "zstd"),
    "avro": ("uncompressed", "snappy", "deflate", "bzip2", "xz", "zstandard"),
}


class UnsafeOutputError(ValueError):
    """The output folder would replace data the same job reads."""


def _location(uri: str) -> tuple[str, str, str]:
    """(scheme, authority, normalized path) of a path or URI; bare paths get no scheme."""
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        path = parsed.path if parsed.scheme else os.path.abspath(uri)
        return "", "", os.path.normpath(path)
    return parsed.scheme, parsed.netloc, os.path.normpath(parsed.path or "/")


def _same_or_inside(inner: str, outer: str) -> bool:
    """Whether ``inner`` is ``outer`` or lies below it (schemes and hosts compared when both name one)."""
    i_scheme, i_host, i_path = _location(inner)
    o_scheme, o_host, o_path = _location(outer)
    if i_scheme and o_scheme and (i_scheme, i_host) != (o_scheme, o_host):
        return False
    return i_path == o_path or i_path.startswith(o_path.rstrip("/") + "/")


def scan_roots(df: DataFrame) -> list[str]:
    """The files or folders that ``df`` 's scans were given, without listing what is in them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            paths = leaf.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def check_output(df: DataFrame, path: str) -> None:
    """Refuse an output folder that holds one of ``df`` 's inputs or lies inside one.

    A job that cuts its plan, for instance by a checkpoint, calls this before it does.
    """
    for root in scan_roots(df):
        if _same_or_inside(root, path) or _same_or_inside(path, root):
            raise UnsafeOutputError(f"output {path} would overwrite or sit among input {root}")


def set_aside(spark: SparkSession, location: str) -> None:
    """Rename the folder at ``location``, if there is one; nothing is deleted."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    old = path(location)
    files = old.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(old):
        files.rename(old, path(f"{location}.replaced-{uuid.uuid4().hex[:12]}"))


def publish_partitions(df: DataFrame, written: str, column: str, base: str) -> list[str]:
    """Move each partition folder ``<written>/<column>=<value>`` to ``<base>/<value>``; return the new folders.

    A folder already there is set aside. ``df`` is what was written: none of its
    inputs may lie where a folder goes. The partition of null values stays.
    """
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(written).getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(path(written))]
    moves = {n: f"{base.rstrip('/')}/{unquote(n.split('=', 1)[1])}" for n in sorted(names)
             if n.startswith(f"{column}=") and not n.endswith("=__HIVE_DEFAULT_PARTITION__")}
    for target in moves.values():
        check_output(df, target)
    files.mkdirs(path(base))
    for name, target in moves.items():
        set_aside(spark, target)
        if not files.rename(path(f"{written}/{name}"), path(target)):
            raise OSError(f"could not move {written}/{name} to {target}")
    return list(moves.values())


def write_files(df: DataFrame, path: str, fmt: str, compression: str,
                single_file: bool = False, partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> str:
    """Write ``df`` to ``path`` in ``fmt`` with ``compression``, replacing the folder.

    ``single_file`` collapses the result into one file while keeping the order
    of a preceding sort; use it only for results that are small by nature.
    """
    if compression not in CODECS[fmt]:
        raise ValueError(f"{fmt} does not support compression {compression!r}")
    check_output(df, path)
    data = df.coalesce(1) if single_file else df
    writer = data.write.mode("overwrite").option("compression", compression)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "avro":
        try:
            writer.format("avro").save(path)
        except AnalysisException:
            writer.format(AVRO_CLASS).save(path)
    else:
        writer.format(fmt).save(path)
    return path


def write_text(df: DataFrame, path: str, compression: str = "none", single_file: bool = False) -> str:
    """Write a one-string-column DataFrame as text lines."""
    if len(df.columns) != 1:
        raise ValueError("text output needs exactly one string column")
    return write_files(df, path, "text", compression, single_file)


def write_json(df: DataFrame, path: str, compression: str = "none") -> str:
    """JSON lines; null fields are written out so they read back as null."""
    return write_files(df, path, "json", compression, options={"ignoreNullFields": "false"})


def write_delimited(df: DataFrame, path: str, sep: str = ",", compression: str = "none") -> str:
    """Headerless delimited text, fields that hold the separator, quotes or line breaks quoted."""
    return write_files(df, path, "csv", compression,
                       options={**CSV_DIALECT, "sep": sep, "header": "false"})


# Folder names of the two outputs of a single-pass parse.
ROWS = "rows"
QUARANTINE = "quarantine"


def write_rows_and_quarantine(tagged: DataFrame, row_columns: list[str], path: str,
                              reason: str = "reason", value: str = "value",
                              compression: str = "snappy") -> tuple[DataFrame, DataFrame]:
    """Write parsed rows and quarantined lines from one pass over the input; return both read back.

    ``tagged`` holds every input line once: the row columns, the raw ``value``
    and a ``reason`` that is null for a good row. One partitioned write puts
    good rows (``row_columns``) in ``<path>/_output=rows`` and bad lines
    (``value``, ``reason``) in ``<path>/_output=quarantine``, each a Parquet
    folder of its own, so the input is read and parsed once. The written data
    is read back with its schema, so an output with no rows reads as empty.
    """
    ok = F.col(reason).isNull()
    both = tagged.select(*[F.when(ok, F.col(c)).alias(c) for c in row_columns],
                         F.when(~ok, F.col(value)).alias("_q_value"), F.col(reason).alias("_q_reason"),
                         F.when(ok, F.lit(ROWS)).otherwise(F.lit(QUARANTINE)).alias("_output"))
    write_files(both, path, "parquet", compression, partition_by=["_output"])
    back = both.sparkSession.read.schema(both.schema).parquet(path)
    rows = back.where(F.col("_output") == ROWS).select(*row_columns)
    quarantine = back.where(F.col("_output") == QUARANTINE).select(
        F.col("_q_value").alias("value"), F.col("_q_reason").alias("reason"))
    return rows, quarantine
