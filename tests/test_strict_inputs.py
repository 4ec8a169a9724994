"""Inputs that were once accepted, skipped or lost without a word."""

import os

import pytest
from pyspark.sql import Window, functions as F

from postpulse.functions.ids import exact_long
from postpulse.functions.json import is_one_object
from postpulse.functions.time import parse_iso_timestamp
from postpulse.operators.landed import landed_field_profile
from postpulse.plans import ingest, streams
from postpulse.sources import tables


@pytest.mark.parametrize(("line", "expected"), [
    ('{"a":1}', True), ('{"a":1}\t', True), (' {"a":{"b":"}{"}}\r', True), ('{"a":1}{"a":2}', False), ('{"a":1} junk}', False),
    ("{'a':1}", False), ('{"a":1},{"b":2}', False), ('{"a":1},"x":{"b":2}', False), ("[1]", False), ('{"a":', False), ("", False)])
def test_one_object_per_line(spark, line, expected):
    assert spark.createDataFrame([(line,)], "line string").select(is_one_object("line")).first()[0] is expected


def test_no_trailing_newline_in_ids_and_times(spark):
    row = spark.createDataFrame([("12\n", "2024-03-03T21:00:00Z\n")], "id string, at string").select(exact_long("id"), parse_iso_timestamp("at")).first()
    assert tuple(row) == (None, None)


def test_repeated_key_counts_once(spark):
    lines = spark.createDataFrame([("raw/2024-03-03/posts/part-0.json", '{"id":"1","id":"2"}')], "path string, line string")
    assert landed_field_profile(lines.withColumn("ingest_date", F.lit("2024-03-03").cast("date"))).select("field", "n_lines").collect() == [("id", 1)]


def test_stream_reads_folder_tables_and_old_files(spark, sf01, tmp_path):
    posts = tables.posts(spark, sf01)
    posts.repartition(2).write.parquet(f"{tmp_path}/posts.parquet")
    oldest = sorted(p for p in (tmp_path / "posts.parquet").iterdir() if p.name.startswith("part-"))[0]
    os.utime(oldest, (oldest.stat().st_mtime - 30 * 86400,) * 2)
    found = streams.posts_distinct_stream(spark, str(tmp_path), f"{tmp_path}/run")
    assert found.count() == posts.select("id", "author_id", "created_at", "text").distinct().count()


def test_second_week_on_the_same_lake(spark, sf01, tmp_path):
    pages = tables.search_pages(spark, sf01)
    week = F.min("fetched_at").over(Window.partitionBy("search_id")) < F.lit("2024-04-15").cast("timestamp_ntz")
    dated = pages.withColumn("early", week)
    for early in (True, False):
        ingest.run_weekly_ingest(spark, dated.where(F.col("early") == early).drop("early"), f"{tmp_path}/two")
    ingest.run_weekly_ingest(spark, pages, f"{tmp_path}/one")
    two, one = (ingest.read_trusted(spark, f"{tmp_path}/{n}/trusted", "posts") for n in ("two", "one"))
    assert two.exceptAll(one).isEmpty() and one.exceptAll(two).isEmpty()
