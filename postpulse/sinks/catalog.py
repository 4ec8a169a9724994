"""Warehouse tables and model views in the Spark catalog.

Tables are external Parquet tables whose files live under a folder passed by
the caller, so their data sits in shared storage rather than in a
machine-local default warehouse directory.  Each replacement goes to a folder of
its own before the table is switched to it: a failed write leaves the table as it
was, and results of earlier versions stay readable.  Old versions are not removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Make ``name`` a table over the Parquet files in ``path``, in place of any earlier version."""
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in schema]:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as a new version of table ``name`` under ``path``; return the rows of that version."""
    spark, version = df.sparkSession, f"{path}/{uuid.uuid4().hex}"
    df.write.parquet(version)
    stored = spark.read.parquet(version)
    point_table(spark, name, version, stored.schema)
    return stored


def create_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create table ``name`` at ``path``; fail, leaving it unchanged, when it already exists."""
    spark = df.sparkSession
    database = name.split(".")[0] if "." in name else None
    if database:
        ensure_database(spark, database)
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def replace_views(views: dict[str, DataFrame]) -> None:
    """(Re)create each named DataFrame as a session view, so SQL users can query the models."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """(Re)create a catalog view, which outlives the session; it shows what its tables hold when it is read."""
    ensure_database(spark, name.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
