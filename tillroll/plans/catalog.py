"""Catalog jobs: replicate, project, partition and register tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.catalog import (create_database, save_external_table, save_managed_table,
                                    save_text_table)


def replicate_categories(categories: DataFrame, database: str = "scenario7_db",
                         table: str = "categories_replica", location: str | None = None) -> DataFrame:
    """Create ``database`` if absent and copy the categories into an uncompressed Parquet managed table."""
    create_database(categories.sparkSession, database, location)
    typed = categories.select("category_id", "category_department_id", "category_name")
    return save_managed_table(typed, f"{database}.{table}", "parquet", compression="none")


def category_names_table(categories: DataFrame, table: str = "categories_parquet") -> DataFrame:
    """Id and name of every category saved as a Parquet managed table."""
    return save_managed_table(categories.select("category_id", "category_name"), table, "parquet",
                              compression="snappy")


def partition_categories(categories: DataFrame, table: str = "default.categories_partitioned") -> DataFrame:
    """Categories saved as a Parquet table partitioned by department (one folder per department)."""
    typed = categories.select("category_id", "category_name", "category_department_id")
    return save_managed_table(typed, table, "parquet", compression="snappy",
                              partition_by=["category_department_id"])


def customers_external_table(customers: DataFrame, table: str, path: str) -> DataFrame:
    """Customers registered as an external Parquet table whose files live at ``path``."""
    return save_external_table(customers, table, path, "parquet", "snappy")


def categories_text_table(categories: DataFrame, table: str = "categories_text") -> DataFrame:
    """Categories saved as a delimited-text (Hive text-format) catalog table."""
    typed = categories.select("category_id", "category_department_id", "category_name")
    return save_text_table(typed, table)


def department_rows(table: DataFrame, department: int) -> DataFrame:
    """Rows of one department of a department-partitioned table (read with partition pruning)."""
    return table.where(F.col("category_department_id") == F.lit(int(department)))
