"""Approximate counts stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from postpulse.operators import models
from postpulse.plans import reports
from postpulse.sources import tables


def test_distinct_authors_within_5_percent(spark, sf01):
    posts = tables.posts(spark, sf01)
    exact = {r[0]: r[1] for r in posts.groupBy("ingest_date").agg(F.count_distinct("author_id")).collect()}
    approx = {r[0]: r[1] for r in reports.distinct_authors_approx(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_activity_approx_matches_exact_counts(spark, sf01):
    posts, authors = tables.posts(spark, sf01), tables.authors(spark, sf01)
    exact = {r[0]: r for r in models.activity_10min(posts, authors).collect()}
    approx = reports.activity_10min_approx(spark, sf01).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r[0]]
        assert r["count_tweets"] == e["count_tweets"] and r["csum_tweets"] == e["csum_tweets"]
        assert abs(r["count_users"] - e["count_users"]) <= 0.05 * e["count_users"]
        assert abs(r["csum_users"] - e["csum_users"]) <= 0.05 * e["csum_users"]
    assert [r[0] for r in approx] == [r[0] for r in models.activity_10min(posts, authors).collect()]


def test_heavy_hitters_found_within_one_percent(spark, sf01):
    posts = tables.posts(spark, sf01)
    total = posts.count()
    exact = {r[0]: r[1] for r in posts.where("author_id IS NOT NULL").groupBy("author_id").count().collect()}
    got = reports.top_authors_approx(spark, sf01).collect()
    assert len(got) <= 10
    heavy = {a for a, n in exact.items() if n >= 0.05 * total}
    assert heavy <= {r[0] for r in got}
    for a, est in got:
        assert abs(est - exact[a]) <= 0.01 * total
    keys = [(-r[1], r[0]) for r in got]
    assert keys == sorted(keys)


def test_heavy_hitters_with_few_counters(spark):
    # Made-up rows: one author holds a third of them, the rest spread thin.
    rows = [(1, 7)] * 300 + [(i, 100 + i % 150) for i in range(600)]
    posts = spark.createDataFrame(rows, "id long, author_id long").repartition(6)
    from postpulse.operators.approx import top_authors_approx
    got = top_authors_approx(posts, k=3, counters=20).collect()
    assert got[0][0] == 7
    assert abs(got[0][1] - 300) <= 900 / 21


def test_same_counts_when_authors_are_too_many_to_broadcast(spark, sf01, monkeypatch):
    from postpulse.operators import approx
    first = reports.activity_10min_approx(spark, sf01).collect()
    monkeypatch.setattr(approx, "BROADCAST_AUTHORS", 10)
    assert reports.activity_10min_approx(spark, sf01).collect() == first
