"""Physical-plan properties and algebraic laws of the marts."""

import contextlib
import io

from pyspark.sql import functions as F

from postpulse.operators import models
from postpulse.sinks.lake import land_day
from postpulse.sources import tables
from postpulse.sources.landed import read_zone
from postpulse import schemas


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_marts_stay_in_the_jvm_and_prune_columns(spark, sf01):
    posts, authors = tables.posts(spark, sf01), tables.authors(spark, sf01)
    for df in (models.activity_10min(posts, authors), models.posts_with_authors(posts, authors)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "ReadSchema: struct<id:bigint,author_id:bigint,created_at:timestamp_ntz,text:string>" in plan
    # Only distinct (bucket, author) pairs matter here, so Catalyst drops the four-column distinct.
    plan = _plan(models.cumulative_unique_authors(posts, authors))
    schemas_read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert "ReadSchema: struct<author_id:bigint,created_at:timestamp_ntz>" in schemas_read
    assert not any("text" in line or "lang" in line for line in schemas_read)


def test_global_window_runs_after_aggregation(spark, sf01):
    plan = _plan(models.activity_10min(tables.posts(spark, sf01), tables.authors(spark, sf01)))
    tree = plan.split("\n\n")[0]
    single = tree.index("Exchange")
    # The only single-partition exchange feeds the window, above every aggregate.
    assert "SinglePartition" in plan
    assert tree.index("Window") < single < tree.index("HashAggregate")


def test_day_read_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([("1", "2", None, "x")], schemas.LAKE_POST)
    land_day(df.withColumn("ingest_date", F.lit("2024-01-07").cast("date")), scratch, "posts", "2024-01-07")
    land_day(df.withColumn("ingest_date", F.lit("2024-01-14").cast("date")), scratch, "posts", "2024-01-14")
    day = read_zone(spark, scratch, "posts", schemas.LAKE_POST, day="2024-01-14")
    assert "PartitionFilters: [isnotnull(ingest_date" in _plan(day)
    assert day.count() == 1


def test_repeats_and_partitioning_change_nothing(spark, sf01):
    posts, authors = tables.posts(spark, sf01), tables.authors(spark, sf01)
    base = [tuple(r) for r in models.activity_10min(posts, authors).collect()]
    doubled = posts.unionByName(posts).repartition(17, "author_id")
    again = [tuple(r) for r in models.activity_10min(doubled, authors.unionByName(authors).repartition(3)).collect()]
    assert again == base
    last = base[-1]
    assert last[3] == models.posts_distinct(posts).count()
    assert all(r[2] <= r[1] for r in base)


def test_mart_golden_rows(spark):
    import datetime as dt
    def t(m, s=0, us=0):
        return dt.datetime(2022, 10, 2, 21, m, s, us)

    # Made-up posts and authors covering bucket edges, repeats, edits, unknown and NULL authors, NULL time.
    posts = spark.createDataFrame([
        (101, 1, t(0), "a"), (101, 1, t(0), "a"), (102, 1, t(9, 59, 999000), "b"), (103, 2, t(5), "c"),
        (104, 1, t(10), "d"), (104, 1, t(10), "d2"), (105, 9, t(19), "e"), (106, None, t(45), "f"),
        (107, 2, None, "g")], "id long, author_id long, created_at timestamp_ntz, text string")
    authors = spark.createDataFrame([
        (1, "One", "one", "old", dt.date(2022, 10, 2)), (1, "One", "one", "new", dt.date(2022, 10, 9)),
        (2, "Two", "two", "", dt.date(2022, 10, 2)), (3, "Three", "three", None, dt.date(2022, 10, 2))],
        "id long, name string, username string, description string, ingest_date date")
    assert models.posts_distinct(posts).count() == 8
    dedup = {r.id: r.description for r in models.authors_dedup(authors).collect()}
    assert dedup == {1: "new", 2: "", 3: None}
    pwa = models.posts_with_authors(posts, authors).collect()
    assert len(pwa) == 8 and sum(r.username_id is None for r in pwa) == 2
    got = [tuple(r) for r in models.activity_10min(posts, authors).collect()]
    assert got == [(t(0), 3, 2, 3, 2), (t(10), 3, 1, 6, 3), (t(40), 1, 0, 7, 3), (None, 1, 1, 8, 4)]
