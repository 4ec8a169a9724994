"""Data-quality and hashtag reports agree with their reference SQL on the sf0.01 tables."""

import pytest

from postpulse.plans import reports
from postpulse.sql_text import reference_sql
from support import assert_same_rows

CASES = ["ingest_batch_summary", "late_arriving_posts", "edited_post_versions", "author_profile_changes",
         "author_handle_history",
         "posts_unknown_author", "filter_hashtag", "newest_tag_posts", "authors_of_tag_posts", "title_mentions"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hashtag_daily_counts(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(reports.hashtag_daily_counts(spark, path),
                     reference_sql("postpulse.operators", "hashtag_daily_counts"), path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("name", "package"), [
    ("activity_peaks", "operators"), ("weekly_rising_words", "operators"), ("posts_with_profile_then", "plans")])
def test_reports_over_time(spark, data_root, folder, name, package):
    path = f"{data_root}/{folder}"
    assert_same_rows(getattr(reports, name)(spark, path), reference_sql(f"postpulse.{package}", name), path)


def _posts(spark, rows):
    from pyspark.sql import functions as F
    made = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "id bigint, author_id bigint, at string, text string")
    return made.withColumn("created_at", F.col("at").cast("timestamp_ntz"))


def test_peak_over_two_buckets(spark):
    import datetime as dt

    from postpulse.operators.trends import activity_peaks
    # Made-up posts: one on the first day, then a burst that starts a day later.
    rows = [(1, "2024-03-01 10:05", "a")] + [(n % 2, f"2024-03-02 10:1{n}", "b") for n in range(4)] + [(None, f"2024-03-02 10:2{n}", "c") for n in range(5)]
    found = activity_peaks(_posts(spark, rows * 2)).collect()  # repeated posts have ids of their own here
    assert [tuple(r) for r in found] == [(dt.datetime(2024, 3, 2, 10, 10), dt.datetime(2024, 3, 2, 10, 30), 18, 2, dt.datetime(2024, 3, 2, 10, 20))]
    early = [(1, "2024-03-01 10:05", "a")] + [(n, f"2024-03-02 09:5{n}", "b") for n in range(9)]
    assert activity_peaks(_posts(spark, early)).isEmpty()


def test_words_that_rise_from_sunday_evening_on(spark):
    from postpulse.operators.trends import weekly_rising_words
    # Made-up posts around a Sunday, 21:00.
    rows = [(1, "2024-03-03 20:59:59", "old news"), (1, "2024-03-03 21:00:00", "Old NEW new"), (1, "2024-03-05 21:00:00", "new")]
    found = [(str(r["week_start"]), r["rank_no"], r["word"], r["n_posts"], r["rise"]) for r in weekly_rising_words(_posts(spark, rows), 5).collect()]
    assert sorted(found) == [("2024-02-25 21:00:00", 1, "news", 1, 1.0), ("2024-02-25 21:00:00", 2, "old", 1, 1.0), ("2024-03-03 21:00:00", 1, "new", 2, 1.0)]


def test_profile_history_covers_every_day_once(spark, sf01):
    from postpulse.operators.profiles import profile_history
    from postpulse.sources import tables
    deliveries = {}
    for r in tables.authors(spark, sf01).collect():
        deliveries.setdefault(r["id"], set()).add(r["ingest_date"])
    spans = {}
    for r in profile_history(tables.authors(spark, sf01)).collect():
        spans.setdefault(r["id"], []).append((r["profile_date"], r["valid_from"], r["valid_to"]))
    assert spans.keys() == deliveries.keys()
    for author, found in spans.items():
        found.sort()
        assert [d for d, _, _ in found] == sorted(deliveries[author]) and found[0][1] is None and found[-1][2] is None
        assert all((later[1] - earlier[2]).days == 1 for earlier, later in zip(found, found[1:]))
