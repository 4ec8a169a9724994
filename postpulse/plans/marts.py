"""Warehouse model and mart jobs over the ``posts`` and ``authors`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postpulse.operators import models
from postpulse.session import shared_dir
from postpulse.sinks.catalog import replace_table, replace_views
from postpulse.sources import tables

DATABASE = "postpulse"
DEFAULT_TAG = "EmberCrown"


def _inputs(spark: SparkSession, folder: str):
    return tables.posts(spark, folder), tables.authors(spark, folder)


def expose_model_views(posts: DataFrame, authors: DataFrame) -> None:
    """Expose the intermediate models as views for SQL users."""
    replace_views({
        "posts_distinct": models.posts_distinct(posts),
        "authors_dedup": models.authors_dedup(authors),
        "posts_with_authors": models.posts_with_authors(posts, authors),
    })


def store_mart(spark: SparkSession, mart: DataFrame, name: str, order_by: str,
               root: str | None = None) -> DataFrame:
    """Store a mart as a warehouse table, replacing the previous one, and read it back in order."""
    root = root or f"{shared_dir(spark)}/postpulse/warehouse"
    stored = replace_table(mart, f"{DATABASE}.{name}", f"{root}/{name}")
    return stored.orderBy(F.col(order_by).asc_nulls_last())


def posts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse posts model: distinct four-column posts."""
    return models.posts_distinct(tables.posts(spark, folder))


def authors_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse authors model: one whole delivered row per author id."""
    return models.authors_dedup(tables.authors(spark, folder))


def posts_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse model joining each distinct post to its author's details."""
    return models.posts_with_authors(*_inputs(spark, folder))


def activity_10min(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship mart: expose the model views, store the mart as a table, return it in bucket order."""
    posts, authors = _inputs(spark, folder)
    expose_model_views(posts, authors)
    return store_mart(spark, models.activity_10min(posts, authors), "activity_10min", "trunc_10_minute")


def activity_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The activity mart with one-hour buckets."""
    return models.activity_hourly(*_inputs(spark, folder))


def activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The activity mart per UTC day."""
    return models.activity_daily(*_inputs(spark, folder))


def tag_activity_10min(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """The 10-minute activity mart over posts carrying one hashtag."""
    return models.tag_activity_10min(*_inputs(spark, folder), tag=tag)


def cumulative_unique_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Per 10-minute bucket, new matched authors and distinct matched authors so far."""
    return models.cumulative_unique_authors(*_inputs(spark, folder))


def author_active_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per matched author: distinct posts, active buckets, first and last bucket."""
    return models.author_active_buckets(*_inputs(spark, folder))


def top_authors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The authors with the most distinct posts and their share."""
    return models.top_authors(tables.posts(spark, folder), k)


# Embedded in-memory Derby: lives inside this Spark application's JVM, so it
# serves local-mode sessions only.  A cluster passes its database URL instead.
LOCAL_JDBC_URL = "jdbc:derby:memory:postpulse;create=true"


def jdbc_url(spark: SparkSession, url: str | None = None) -> str:
    """The given URL, else ``spark.postpulse.jdbc.url`` from the session, else embedded Derby."""
    return url or spark.conf.get("spark.postpulse.jdbc.url", None) or LOCAL_JDBC_URL


def export_mart_jdbc(spark: SparkSession, folder: str, url: str | None = None,
                     table: str = "ACTIVITY_10MIN", properties: dict | None = None) -> DataFrame:
    """Replace a database table with the 10-minute mart for dashboards, and read it back.

    The mart is one row per bucket, so the write is small whatever the post
    volume.  Timestamps keep microseconds (the database column is TIMESTAMP).
    """
    from postpulse.sinks.jdbc import read_jdbc_table, replace_jdbc_table
    url = jdbc_url(spark, url)
    replace_jdbc_table(models.activity_10min(*_inputs(spark, folder)), url, table, properties)
    back = read_jdbc_table(spark, url, table, properties)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in ("trunc_10_minute", "count_tweets", "count_users", "csum_tweets", "csum_users")]) \
        .orderBy(F.col("trunc_10_minute").asc_nulls_last())


def mart_drift(spark: SparkSession, folder: str, table: str = f"{DATABASE}.activity_10min") -> DataFrame:
    """Buckets in which a stored 10-minute mart differs from a fresh rebuild, to catch a missed or doubled batch."""
    return models.mart_drift(spark.table(table), *_inputs(spark, folder))
