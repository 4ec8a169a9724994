"""Writing jobs: rerun and restart behaviour, and agreement with one-shot answers."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from landed_oracle import entity, exact_id, load, parse_time, text
from postpulse.operators import models, search
from postpulse.plans import history, ingest, warehouse
from postpulse.plans.marts import DATABASE
from postpulse.sinks.lake import replace_day_partitions
from postpulse.sources import tables
from postpulse.sql_text import reference_sql
from support import assert_same_rows, canon_rows, spark_rows


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_lands_once_and_promotes_idempotently(spark, sf01, scratch):
    pages = tables.search_pages(spark, sf01)
    out = ingest.run_weekly_ingest(spark, pages, scratch)
    expected = _bag(search.batch_posts(pages))
    assert _bag(ingest.read_trusted(spark, out["trusted"], "posts")) == expected
    with pytest.raises(FileExistsError):
        ingest.run_weekly_ingest(spark, pages, scratch)
    ingest.promote_days(spark, out["raw"], out["trusted"], "posts", out["days"])
    assert _bag(ingest.read_trusted(spark, out["trusted"], "posts")) == expected
    rejected = spark.read.json(f"{scratch}/reports/rejected")
    assert set(r.status for r in rejected.collect()) <= {"no_meta", "empty"}


def test_ingest_authors_side(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    got = ingest.ingest_search_authors(spark, folder, base=scratch)
    assert _bag(got) == _bag(search.batch_authors(tables.search_pages(spark, folder)))


def test_backfill_resumes_after_a_stop(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pages = tables.search_pages(spark, folder)
    first = ingest.backfill(spark, pages, scratch, stop_after=2)
    partial = ingest.read_trusted(spark, first["trusted"], "posts")
    assert partial.select("ingest_date").distinct().count() == 2
    ingest.backfill(spark, pages, scratch)
    assert _bag(ingest.read_trusted(spark, first["trusted"], "posts")) == _bag(search.batch_posts(pages))
    ingest.backfill(spark, pages, scratch)
    assert _bag(ingest.read_trusted(spark, first["trusted"], "posts")) == _bag(search.batch_posts(pages))


def test_replace_day_partitions_leaves_other_days(spark, scratch):
    # Made-up lake records for two days.
    rows = [("1", "a", None, "x", "2024-01-07"), ("2", "b", None, "y", "2024-01-14")]
    df = spark.createDataFrame(rows, "id string, author_id string, created_at string, text string, d string") \
        .withColumn("ingest_date", F.col("d").cast("date")).drop("d")
    replace_day_partitions(df, scratch, "posts")
    replace_day_partitions(df.where("id = '2'").withColumn("text", F.lit("z")), scratch, "posts")
    got = sorted((r.id, r.text) for r in ingest.read_trusted(spark, scratch, "posts").collect())
    assert got == [("1", "x"), ("2", "z")]


def test_load_trusted_posts_matches_python(spark, sf01, scratch):
    expected = []
    for path, day, pos, line in tables.landed_records(spark, sf01).collect():
        o = load(line)
        if entity(path) == "posts" and o is not None:
            expected.append((exact_id(text(o.get("id"))), exact_id(text(o.get("author_id"))),
                             parse_time(text(o.get("created_at"))), text(o.get("text")), day))
    got = warehouse.load_trusted_posts(spark, sf01, run=scratch)
    assert spark_rows(got) == canon_rows(expected)
    assert spark.table(f"{DATABASE}.posts").count() == len(expected)
    assert spark.read.json(f"{scratch}/quarantine/posts").count() > 0


def test_load_trusted_authors_matches_python(spark, sf01, scratch):
    expected = []
    for path, day, pos, line in tables.landed_records(spark, sf01).collect():
        o = load(line)
        if entity(path) == "authors" and o is not None:
            expected.append((exact_id(text(o.get("id"))), *[text(o.get(k)) for k in ("name", "username", "description")], day))
    assert spark_rows(warehouse.load_trusted_authors(spark, sf01, run=scratch)) == canon_rows(expected)


def test_refresh_equals_mart_over_loaded_tables(spark, sf01, scratch):
    mart = warehouse.refresh_warehouse(spark, sf01, run=scratch).collect()
    posts, authors = spark.table(f"{DATABASE}.posts"), spark.table(f"{DATABASE}.authors")
    assert [tuple(r) for r in mart] == [tuple(r) for r in models.activity_10min(posts, authors).collect()]
    assert spark.table("posts_with_authors").count() == spark.table("posts_distinct").count()
    again = warehouse.refresh_warehouse(spark, sf01, run=scratch + "-again").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in mart]


def test_weekly_snapshots_resume(spark, sf01, scratch):
    posts, authors = tables.posts(spark, sf01), tables.authors(spark, sf01)
    history.weekly_snapshots(spark, posts, authors, scratch, stop_after=3)
    assert spark.read.parquet(f"{scratch}/marts").select("as_of").distinct().count() == 3
    got = history.weekly_snapshots(spark, posts, authors, scratch)
    from postpulse.sql_text import reference_sql as ref
    assert_same_rows(got, ref("postpulse.plans", "weekly_mart_snapshots"), sf01)
    totals = got.collect()
    for a, b in zip(totals, totals[1:]):
        assert a.n_buckets <= b.n_buckets and a.total_tweets <= b.total_tweets and a.total_users <= b.total_users


def test_incremental_mart_resumes_and_reapplies(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    posts, authors = tables.posts(spark, folder), tables.authors(spark, folder)
    history.incremental_mart(spark, posts, authors, scratch, stop_after=4)
    mart = history.incremental_mart(spark, posts, authors, scratch)
    assert_same_rows(mart, reference_sql("postpulse.operators", "activity_10min"), folder)
    first_batch = sorted(str(r[0]) for r in posts.select("ingest_date").distinct().collect())[0]
    # The first batch delivered again, weeks later, must change nothing.
    history.land_batch(spark, posts.where(F.col("ingest_date") == first_batch), scratch, "redelivered")
    again = history.incremental_mart(spark, posts, authors, scratch)
    assert_same_rows(again, reference_sql("postpulse.operators", "activity_10min"), folder)


def test_failed_load_keeps_previous_table(spark, data_root, scratch):
    odd = tables.landed_records(spark, f"{data_root}/odd")
    warehouse.load_posts(spark, odd, scratch)
    before = spark.table(f"{DATABASE}.posts").count()
    sf = tables.landed_records(spark, f"{data_root}/sf0.001")
    # Reusing the run folder makes staging fail; the table must stay as it was.
    with pytest.raises(Exception):
        warehouse.load_posts(spark, sf, scratch)
    assert spark.table(f"{DATABASE}.posts").count() == before


def test_search_pages_to_stored_mart(spark, sf01, scratch):
    from postpulse.functions.ids import exact_long
    from postpulse.functions.time import parse_iso_timestamp
    pages = tables.search_pages(spark, sf01)
    out = ingest.run_weekly_ingest(spark, pages, scratch)
    mart = warehouse.refresh_from_trusted(spark, out["trusted"], f"{scratch}/load").collect()
    posts = search.batch_posts(pages).select(exact_long("id").alias("id"), exact_long("author_id").alias("author_id"),
                                             parse_iso_timestamp("created_at").alias("created_at"), "text")
    authors = search.batch_authors(pages).select(exact_long("id").alias("id"), "name", "username", "description")
    assert mart == models.activity_10min(posts, authors).collect() and mart


def test_results_and_views_outlive_a_reload(spark, data_root, scratch):
    first = warehouse.refresh_warehouse(spark, f"{data_root}/sf0.01", scratch + "/1")
    rows = first.collect()
    warehouse.refresh_warehouse(spark, f"{data_root}/odd", scratch + "/2")
    assert first.collect() == rows
    warehouse.load_trusted_authors(spark, f"{data_root}/sf0.01", scratch + "/3")
    assert spark.table("posts_with_authors").count() == spark.table("posts_distinct").count()


def test_damaged_lines_are_quarantined_on_promotion(spark, scratch):
    # Made-up raw day with a line cut off in the middle.
    lines = spark.createDataFrame([('{"id":"1","text":"x"}',), ('{"id":"2","te',)], "value string")
    lines.write.text(f"{scratch}/raw/posts/ingest_date=2024-01-07")
    ingest.promote_days(spark, f"{scratch}/raw", f"{scratch}/trusted", "posts", ["2024-01-07"])
    assert [r.id for r in ingest.read_trusted(spark, f"{scratch}/trusted", "posts").collect()] == ["1"]
    bad = spark.read.json(f"{scratch}/trusted-quarantine/posts").collect()
    assert [r.line for r in bad] == ['{"id":"2","te']


def test_backfill_takes_up_new_run_dates(spark, sf01, scratch):
    pages = tables.search_pages(spark, sf01)
    verdicts = search.search_verdicts(pages).where("status = 'accepted'")
    early = verdicts.where(F.col("run_date") == verdicts.agg(F.min("run_date")).first()[0])
    ingest.backfill(spark, pages.join(early.select("search_id"), "search_id", "left_semi"), scratch)
    out = ingest.backfill(spark, pages, scratch)
    assert _bag(ingest.read_trusted(spark, out["trusted"], "posts")) == _bag(search.batch_posts(pages))


def test_ingest_goes_on_after_a_stop_between_posts_and_authors(spark, sf01, scratch, monkeypatch):
    pages = tables.search_pages(spark, sf01)
    with monkeypatch.context() as patched:
        patched.setattr(search, "authors_of_pages", lambda accepted: accepted.select(F.raise_error(F.lit("stopped")).alias("id"), "ingest_date"))
        with pytest.raises(Exception, match="stopped"):
            ingest.run_weekly_ingest(spark, pages, scratch)
    out = ingest.run_weekly_ingest(spark, pages, scratch)
    assert _bag(ingest.read_trusted(spark, out["trusted"], "posts")) == _bag(search.batch_posts(pages))
    assert _bag(ingest.read_trusted(spark, out["trusted"], "authors")) == _bag(search.batch_authors(pages))


def test_late_batch_changes_the_weeks_after_it(spark, sf01, scratch):
    posts, authors = tables.posts(spark, sf01), tables.authors(spark, sf01)
    third = sorted(str(r[0]) for r in posts.select("ingest_date").distinct().collect())[2]
    history.weekly_snapshots(spark, posts.where(F.col("ingest_date") != third), authors, scratch)
    got = history.weekly_snapshots(spark, posts, authors, scratch)
    assert_same_rows(got, reference_sql("postpulse.plans", "weekly_mart_snapshots"), sf01)
