"""Catalog sinks: databases, managed, partitioned, external and Hive text tables.

Every save replaces the table. With an in-memory catalog a fresh session does
not know tables saved by an earlier session while their folders still exist,
and Spark refuses to create a managed table over such a folder. The save then
sets the folder aside under a new name and creates the table afresh, so that it
stays managed and partitioned. With a persistent metastore the table is known
and is simply overwritten. A table is never saved over its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import PySparkException

from tillroll.sinks.files import check_output, set_aside


def quote_name(name: str) -> str:
    """Backquote each part of a possibly qualified name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at an explicit location."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}"
    if location:
        sql += f" LOCATION {_sql_string(location)}"
    spark.sql(sql)


def managed_location(spark: SparkSession, name: str) -> str:
    """Folder a managed table ``name`` (``table`` or ``db.table``) gets in its database."""
    parts = name.split(".")
    db = parts[0] if len(parts) > 1 else spark.catalog.currentDatabase()
    return f"{spark.catalog.getDatabase(db).locationUri.rstrip('/')}/{parts[-1].lower()}"


def _writer(df: DataFrame, fmt: str, compression: str | None, partition_by: list[str] | None,
            options: dict[str, str] | None = None):
    writer = df.write.mode("overwrite").format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def _save_as_table(df: DataFrame, name: str, fmt: str, compression: str | None,
                   partition_by: list[str] | None, options: dict[str, str] | None = None) -> DataFrame:
    spark = df.sparkSession
    location = managed_location(spark, name)
    check_output(df, location)
    try:
        _writer(df, fmt, compression, partition_by, options).saveAsTable(name)
    except PySparkException as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        set_aside(spark, location)
        _writer(df, fmt, compression, partition_by, options).saveAsTable(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def save_managed_table(df: DataFrame, name: str, fmt: str = "parquet",
                       compression: str | None = None,
                       partition_by: list[str] | None = None) -> DataFrame:
    """Save ``df`` as a managed table, replacing an existing one; return the table."""
    return _save_as_table(df, name, fmt, compression, partition_by)


def save_external_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                        compression: str = "snappy") -> DataFrame:
    """Save ``df`` as an external table whose files live at ``path``; return the table.

    Dropping the table later leaves the files at ``path`` in place.
    """
    spark = df.sparkSession
    check_output(df, path)
    (df.write.mode("overwrite").format(fmt).option("compression", compression)
     .option("path", path).saveAsTable(name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def hive_support(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive"


# Hive's default text-table field separator (Ctrl-A).
HIVE_FIELD_SEP = "\x01"


def save_text_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as a delimited-text catalog table, replacing an existing one.

    With Hive support this is a Hive ``TEXTFILE`` table. Without it, it is the
    data-source equivalent: uncompressed delimited text with Hive's Ctrl-A field
    separator, which reads back with the stored column types.
    """
    spark = df.sparkSession
    if hive_support(spark):
        return _save_as_table(df, name, "hive", None, None, {"fileFormat": "textfile"})
    return _save_as_table(df, name, "csv", None, None, {
        "sep": HIVE_FIELD_SEP, "quote": '"', "escape": '"', "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
