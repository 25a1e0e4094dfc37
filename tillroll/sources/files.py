"""Readers for every file format and table the jobs consume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# Spark's own Avro data source; the short name "avro" needs the external
# spark-avro package, the class name works wherever the classes are bundled.
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV dialect shared by the delimited readers and writers: RFC 4180 quoting
# (a quote inside a quoted field is doubled), values kept byte for byte, and
# null written as \N so that it stays apart from an empty string.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table_file(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, schema: StructType | None, sep: str = ",",
                   multiline: bool = True, infer_schema: bool = False) -> DataFrame:
    """A headerless delimited export read by position with a declared schema.

    ``multiline`` allows quoted fields to hold line breaks; each file is then
    read whole by one task, so large exports should be many files.
    ``infer_schema`` (with no schema) makes Spark guess the types in an extra
    pass over the data; it turns text such as zip code ``00725`` into a number,
    so jobs declare their schemas instead.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true")
    return (reader.options(**CSV_DIALECT)
            .option("sep", sep).option("header", "false").option("multiLine", str(multiline).lower())
            .option("mode", "PERMISSIVE").csv(path))


def read_delimited_text(spark: SparkSession, path: str, names: list[str], sep: str = ",",
                        multiline: bool = True) -> DataFrame:
    """A headerless delimited export with every field as text, named by position."""
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": n, "type": "string", "nullable": True, "metadata": {}} for n in names]})
    return read_delimited(spark, path, schema, sep, multiline)


def typed_from_text(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns to the declared types; a value that does not convert becomes null."""
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.format("avro").load(path)
    except AnalysisException:
        return spark.read.format(AVRO_CLASS).load(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one ``value`` row per line (compressed files are detected by extension)."""
    return spark.read.text(path)


def read_format(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None,
                sep: str = ",") -> DataFrame:
    """Read a folder written in ``fmt``; the codec is detected, no option is given."""
    if fmt == "text":
        return read_lines(spark, path)
    if fmt == "avro":
        return read_avro(spark, path)
    if fmt == "csv":
        return read_delimited(spark, path, schema, sep)
    reader = spark.read
    if schema is not None and fmt == "json":
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
