"""A very busy author and forced sort-merge joins leave the results unchanged."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from postpulse.operators import constraints, models
from postpulse.sources import tables

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture()
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _hot_posts(spark, folder):
    # Add made-up posts so that one author holds about a third of all rows.
    posts = tables.posts(spark, folder)
    n = posts.count()
    hot = (spark.range(n // 2).select(
        (F.lit(9_000_000_000_000_000_000) + F.col("id")).alias("id"), F.lit(3141592653).cast("long").alias("author_id"),
        F.expr("timestamp_ntz'2024-04-01 00:00:00' + make_dt_interval(0, 0, CAST(id % 5000 AS INT), 0)").alias("created_at"),
        F.concat(F.lit("made-up busy author post "), F.col("id").cast("string")).alias("text"),
        F.lit("en").alias("lang"), F.lit("2024-04-07").cast("date").alias("ingest_date")))
    return posts.unionByName(hot)


def test_marts_same_without_broadcast(spark, sf01, no_broadcast):
    posts, authors = _hot_posts(spark, sf01), tables.authors(spark, sf01)
    mart = models.activity_10min(posts, authors)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        mart.explain("formatted")
    assert "SortMergeJoin" in buf.getvalue() and "BroadcastHashJoin" not in buf.getvalue()
    got = [tuple(r) for r in mart.collect()]
    joined = models.posts_with_authors(posts, authors)
    n_joined = joined.count()
    for k in SKEW_CONF:
        spark.conf.unset(k)
    assert got == [tuple(r) for r in models.activity_10min(posts, authors).collect()]
    assert n_joined == models.posts_distinct(posts).count()


def test_reject_reasons_with_a_hot_id_movie(spark, data_root, no_broadcast):
    titles = tables.titles(spark, f"{data_root}/sf0.01")
    # Made-up rows sharing one id_movie with a third of the table.
    n = titles.count()
    hot = spark.range(n // 2).select(
        *[(F.col("id") + 10_000_000).alias("id") if f.name == "id"
          else F.lit("tm_hot").alias("id_movie") if f.name == "id_movie"
          else F.lit("made-up title").alias("title") if f.name == "title"
          else F.lit(None).cast(f.dataType).alias(f.name) for f in titles.schema.fields])
    rows = constraints.reject_reasons(titles.unionByName(hot)).collect()
    hot_rows = sorted((r.id, r.reasons) for r in rows if r.id_movie == "tm_hot")
    assert "unique:id_movie" not in hot_rows[0][1]
    assert all("unique:id_movie" in reasons for _, reasons in hot_rows[1:])
    assert len(rows) == n + n // 2


def test_joins_split_a_busy_key(spark, no_broadcast):
    # Made-up rows: most posts are by one author, most titles share one id_movie.
    posts = spark.range(40_000).repartition(8).select(
        "id", F.when(F.col("id") % 10 > 0, F.lit(5)).otherwise(F.col("id")).alias("author_id"),
        F.expr("timestamp_ntz'2024-04-01 00:00:00'").alias("created_at"), F.sha2(F.col("id").cast("string"), 512).alias("text"))
    authors = spark.range(3_000).select("id", *[F.col("id").cast("string").alias(c) for c in ("name", "username", "description")])
    titles = posts.select("id", F.col("author_id").cast("string").alias("id_movie"), F.col("text").alias("title"))
    for joined in (models.posts_with_authors(posts, authors), constraints.reject_reasons(titles, {"title": 200})):
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
