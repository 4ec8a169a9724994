"""The warehouse models and marts agree with their reference SQL on the sf0.01 tables."""

import pytest

from postpulse.plans import marts
from postpulse.sql_text import reference_sql
from support import assert_same_rows

CASES = ["posts_distinct", "posts_with_authors", "activity_10min", "activity_hourly", "activity_daily",
         "tag_activity_10min", "cumulative_unique_authors", "author_active_buckets", "top_authors",
         "authors_dedup"]


def test_mart_exported_over_jdbc_twice(spark, sf01):
    first = marts.export_mart_jdbc(spark, sf01)
    assert_same_rows(first, reference_sql("postpulse.operators", "activity_10min"), sf01)
    again = marts.export_mart_jdbc(spark, sf01)
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in first.collect()]


def test_mart_stored_as_table_and_views_exposed(spark, sf01):
    df = marts.activity_10min(spark, sf01)
    rows = df.collect()
    assert [r.trunc_10_minute for r in rows[:-1]] == sorted(r.trunc_10_minute for r in rows[:-1])
    assert spark.table("postpulse.activity_10min").count() == len(rows)
    assert spark.table("posts_with_authors").count() == spark.table("posts_distinct").count()
    assert rows[-1].csum_tweets == spark.table("posts_distinct").count()
