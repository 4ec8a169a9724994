"""The weekly run from search pages to the mart, lasting views, mart drift, snapshot changes and database loads."""

import pytest
from pyspark.sql import functions as F

from landed_oracle import exact_id, parse_time
from postpulse.functions.time import bucket_start
from postpulse.operators import models
from postpulse.operators.changes import table_changes
from postpulse.plans import marts, views, weekly
from postpulse.plans.marts import DATABASE
from postpulse.sources import tables
from postpulse.sql_text import reference_sql
from support import assert_same_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def plain_mart(pages, budget=200):
    """The mart counted page by page, and the searches that are left out."""
    first = {}
    for page in pages:
        key = (page["search_id"], page["page_no"])
        if key not in first or page["fetched_at"] < first[key]["fetched_at"]:
            first[key] = page
    posts, authors, rejected = set(), set(), {}
    for search_id in {key[0] for key in first}:
        taken = []
        for number in sorted(n for s, n in first if s == search_id and n < budget):
            taken.append(first[search_id, number])
            if taken[-1]["meta"] is None or taken[-1]["meta"]["next_token"] is None:
                break
        if any(page["meta"] is None for page in taken):
            rejected[search_id] = "no_meta"
        elif not any(page["data"] for page in taken):
            rejected[search_id] = "empty"
        else:
            posts |= {(exact_id(p["id"]), exact_id(p["author_id"]), parse_time(p["created_at"]), p["text"]) for page in taken for p in page["data"] or []}
            authors |= {exact_id(u["id"]) for page in taken for u in (page["includes"] or {"users": None})["users"] or []}
    buckets = {}
    for _, author, at, _ in posts:
        bucket = at and at.replace(minute=at.minute // 10 * 10, second=0, microsecond=0)
        buckets.setdefault(bucket, []).append(author)
    rows, tweets, users = [], 0, 0
    for bucket in sorted(buckets, key=lambda b: (b is None, b)):
        matched = len({a for a in buckets[bucket] if a is not None and a in authors})
        tweets, users = tweets + len(buckets[bucket]), users + matched
        rows.append((bucket, len(buckets[bucket]), matched, tweets, users))
    return rows, rejected


def test_search_pages_to_mart(spark, folder, scratch):
    pages = tables.search_pages(spark, folder)
    expected, rejected = plain_mart(pages.collect())
    mart = weekly.search_pages_to_mart(spark, folder, base=scratch)
    assert [tuple(r) for r in mart.collect()] == expected and expected
    again = weekly.search_pages_to_mart(spark, folder, base=scratch)
    assert again.collect() == mart.collect()
    reported = spark.read.json(f"{scratch}/reports/rejected").collect() if rejected else []
    assert {r["search_id"]: r["status"] for r in reported} == rejected
    assert spark.newSession().table(f"{DATABASE}.posts_distinct").count() == expected[-1][3]


def test_weeks_in_turn_and_a_stop_end_in_the_same_mart(spark, sf01, scratch, monkeypatch):
    pages = tables.search_pages(spark, sf01)
    early = pages.groupBy("search_id").agg(F.min("fetched_at").alias("at")).where("at < timestamp_ntz '2024-05-01'").select("search_id")
    weekly.weekly_run(spark, pages.join(early, "search_id", "left_semi"), scratch)
    with monkeypatch.context() as patched:
        patched.setattr(weekly, "load_warehouse", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            weekly.weekly_run(spark, pages.join(early, "search_id", "left_anti"), scratch)
    mart = weekly.weekly_run(spark, pages.join(early, "search_id", "left_anti"), scratch)
    assert [tuple(r) for r in mart.collect()] == plain_mart(pages.collect())[0]


def test_a_week_without_posts_keeps_the_tables(spark, sf01, scratch):
    weekly.search_pages_to_mart(spark, sf01, base=f"{scratch}/full")
    before = spark.table(f"{DATABASE}.posts").count()
    assert weekly.weekly_run(spark, tables.search_pages(spark, sf01).limit(0), f"{scratch}/none").count() == 0
    assert spark.table(f"{DATABASE}.posts").count() == before > 0


def test_lasting_views(spark, data_root, scratch):
    for name in ("sf0.01", "odd"):  # the second time with reloaded tables
        folder = f"{data_root}/{name}"
        assert_same_rows(views.publish_model_views(spark, folder), reference_sql("postpulse.plans", "publish_model_views"), folder)
    posts, authors = tables.posts(spark, folder), tables.authors(spark, folder)
    other = spark.newSession()
    for view, expected in (("authors_dedup", models.authors_dedup(authors)), ("posts_with_authors", models.posts_with_authors(posts, authors))):
        assert spark_rows(other.table(f"{DATABASE}.{view}")) == spark_rows(expected)


def test_a_mart_just_rebuilt_shows_no_drift(spark, folder):
    mart = marts.activity_10min(spark, folder)
    rows = mart.count()
    assert marts.mart_drift(spark, folder).isEmpty() and spark.table(f"{DATABASE}.activity_10min").count() == rows


def test_drift_of_single_buckets(spark, folder):
    posts, authors = tables.posts(spark, folder), tables.authors(spark, folder)
    right = models.bucket_totals(posts, authors, bucket_start("created_at", 10), "trunc_10_minute")
    timeless = right.where("trunc_10_minute is null").first()
    first = right.agg(F.min("trunc_10_minute")).first()[0]
    wrong = right.where("trunc_10_minute is not null").withColumn(
        "count_users", F.col("count_users") + F.when(F.col("trunc_10_minute") == F.lit(first), 1).otherwise(0))
    found = {r[0]: tuple(r)[1:] for r in models.mart_drift(wrong, posts, authors).collect()}
    kept = right.where(F.col("trunc_10_minute") == F.lit(first)).first()
    assert found == {first: (kept[1], kept[1], kept[2] + 1, kept[2]), **({None: (0, timeless[1], 0, timeless[2])} if timeless else {})}


def test_unequal_columns_without_a_key_in_common(spark):
    a, b = (spark.createDataFrame([(i, "x")], "id bigint, v string") for i in (1, 2))
    assert sorted(map(tuple, table_changes(a, b, "id").collect())) == [(1, "removed", []), (2, "added", [])]
