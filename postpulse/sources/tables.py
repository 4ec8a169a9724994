"""Reading the lake and warehouse tables stored as Parquet.

Only the columns a query selects are read (``ReadSchema`` in the plan) and
simple filters reach the scan as ``PushedFilters``.
"""

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas

TABLE_SCHEMAS = {
    "posts": schemas.POSTS,
    "authors": schemas.AUTHORS,
    "search_pages": schemas.SEARCH_PAGE,
    "landed_records": schemas.LANDED_LINE,
    "titles": schemas.TITLES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared columns, in declared order."""
    df = spark.read.parquet(table_path(folder, name))
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def authors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "authors")


def search_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_pages")


def landed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_records")


def titles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "titles")
