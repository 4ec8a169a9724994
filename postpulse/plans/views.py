"""The warehouse models as lasting views over the warehouse tables, for any session of the catalog.

A view names its tables, so it shows the new rows as soon as a table is reloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.plans.marts import DATABASE
from postpulse.schemas import AUTHORS, POST_KEY, POSTS
from postpulse.sinks.catalog import point_table, publish_view
from postpulse.sources.tables import table_path

MODEL_VIEWS = {
    "posts_distinct": f"SELECT DISTINCT id, author_id, created_at, text FROM {DATABASE}.posts",
    "authors_dedup": f"""
        SELECT id, name, username, description FROM (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC NULLS LAST, name NULLS LAST, username NULLS LAST,
                                         description NULLS LAST) AS version
            FROM {DATABASE}.authors)
        WHERE version = 1""",
    "posts_with_authors": f"""
        SELECT p.id AS tweets_id, a.id AS username_id, a.username, a.name, a.description, p.text AS tweet, p.created_at, p.author_id
        FROM {DATABASE}.posts_distinct p LEFT JOIN {DATABASE}.authors_dedup a ON a.id = p.author_id""",
}

VIEW_SIZES = f"""
    SELECT 'posts_distinct' AS view_name, count(*) AS n_rows, count(DISTINCT author_id) AS n_authors FROM {DATABASE}.posts_distinct
    UNION ALL SELECT 'authors_dedup', count(*), count(DISTINCT id) FROM {DATABASE}.authors_dedup
    UNION ALL SELECT 'posts_with_authors', count(*), count(DISTINCT username_id) FROM {DATABASE}.posts_with_authors"""


def publish_views(spark: SparkSession) -> None:
    """(Re)create the model views; later ones read earlier ones."""
    for name, sql in MODEL_VIEWS.items():
        publish_view(spark, f"{DATABASE}.{name}", sql)


def publish_model_views(spark: SparkSession, folder: str) -> DataFrame:
    """Make the stored posts and authors the warehouse tables, publish the views, and tell what another session sees in each."""
    for name, schema in (("posts", [*POST_KEY, "ingest_date"]), ("authors", AUTHORS.names)):
        declared = POSTS if name == "posts" else AUTHORS
        point_table(spark, f"{DATABASE}.{name}", table_path(folder, name), T.StructType([declared[c] for c in schema]))
    publish_views(spark)
    seen = spark.newSession().sql(VIEW_SIZES)
    return spark.createDataFrame(seen.collect(), seen.schema)  # one row a view
