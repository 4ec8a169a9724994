"""The stored line history: reading ranges of days, uniting old and new fields, erasing an author."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landed_oracle import entity, exact_id, load, text
from postpulse.operators import landed
from postpulse.plans import erasure, lake
from postpulse.plans.marts import DATABASE
from postpulse.sources import tables
from postpulse.sources.landed import zone_lines
from support import canon_rows, spark_rows
from test_plans import _plan

FIELDS = {"posts": ("id", "author_id", "created_at", "text"), "authors": ("id", "name", "username", "description")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize(("kind", "first", "last"), [
    ("posts", "2024-03-10", "2024-06-23"), ("authors", None, "2024-04-01"), ("posts", "2024-06-23", None), ("posts", "2030-01-01", None)])
def test_scan_of_a_range_of_days(spark, folder, scratch, kind, first, last):
    rows, damaged = [], Counter()
    for path, day, _, line in tables.landed_records(spark, folder).collect():
        if entity(path) == kind and (first or "0") <= str(day) <= (last or "9"):
            found = load(line)
            if found is None:
                damaged[day] += 1
            else:
                rows.append((*[text(found.get(k)) for k in FIELDS[kind]], day))
    got = lake.trusted_history_scan(spark, folder, kind, first, last, scratch)
    assert got.columns == [*FIELDS[kind], "ingest_date"] and spark_rows(got) == canon_rows(rows)
    if damaged:
        counted = spark.read.schema("ingest_date date, count bigint").json(f"{scratch}/damaged/{kind}")
        assert {r[0]: r[1] for r in counted.collect()} == damaged


def test_other_days_are_not_read(spark, sf01, scratch):
    plan = _plan(lake.trusted_history_scan(spark, sf01, base=scratch))
    filters = next(line for line in plan.splitlines() if "PartitionFilters" in line)
    assert "ingest_date" in filters and ">= 2024-03-10" in filters and "<= 2024-06-23" in filters


def test_union_of_old_and_new_fields(spark, folder, scratch):
    rows = []
    for path, _, at, line in tables.landed_records(spark, folder).collect():
        found = load(line)
        if entity(path) == "posts" and found is not None:
            counts = found.get("public_metrics")
            rows.append((path, at, *[text(found.get(k)) for k in ("id", "author_id", "created_at", "text", "lang")],
                         counts and counts.get("like_count"), counts and counts.get("reply_count")))
    got = lake.union_by_name(spark, folder, base=scratch)
    assert got.columns == ["path", "byte_pos", "id", "author_id", "created_at", "text", "lang", "public_metrics"]
    flat = got.select("*", "public_metrics.like_count", "public_metrics.reply_count").drop("public_metrics")
    assert spark_rows(flat) == canon_rows(rows)
    assert "verified" in lake.union_by_name(spark, folder, "authors", f"{scratch}/authors").columns


def test_fields_that_no_schema_declares(spark):
    # Made-up lines, one cut off, with fields that differ in case or are named like a column.
    lines = ['{"id":1,"Id":"x","path":"/a","geo":{"lat":1.5}}', '{"tags":["a","b"],"id":"2","text":""}', '{"id":"3","cut":"o', '{}']
    df = spark.createDataFrame([("raw/2024-03-03/posts/p", i, line) for i, line in enumerate(lines)], "path string, byte_pos bigint, line string")
    got = landed.united_records(df, lake.UNITED_FIELDS["posts"])
    assert got.columns[8:] == ["Id_", "geo", "path_", "tags"]
    rows = {r[1]: (r[2], r[5], *r[8:]) for r in got.collect()}
    assert rows == {0: ("1", None, "x", '{"lat":1.5}', "/a", None), 1: ("2", "", None, None, None, '["a","b"]'), 3: (None,) * 6}


def _belongs(path, line, author):
    found = load(line)
    return found is not None and exact_id(text(found.get("author_id" if entity(path) == "posts" else "id"))) == author


def _history(df):
    return Counter(tuple(r) for r in df.collect())


def test_erased_author(spark, folder, scratch):
    author = erasure.BUSIEST_AUTHOR
    landed_rows = [tuple(r) for r in tables.landed_records(spark, folder).collect()]
    good = [(path, day, line) for path, day, _, line in landed_rows if load(line) is not None]
    expected = Counter((entity(path), day, line) for path, day, line in good if not _belongs(path, line, author))
    got = erasure.erase_author(spark, folder, base=scratch)
    assert _history(got) == expected
    for table, column in (("posts", "author_id"), ("authors", "id")):
        stored = spark.table(f"{DATABASE}.{table}")
        assert stored.count() == sum(n for (kind, _, _), n in expected.items() if kind == table)
        assert stored.where(F.col(column) == author).isEmpty()
    bad = Counter(line for path, _, _, line in landed_rows if load(line) is None and str(author) not in line)
    left = [zone_lines(spark, f"{scratch}/quarantine", e) for e in erasure.ENTITIES]
    assert Counter(r["line"] for df in left for r in df.collect()) == bad
    reports = spark.read.schema("ingest_date date, n_erased bigint").json(f"{scratch}/erasures/*/history/posts/erased")
    assert {r[0]: r[1] for r in reports.collect()} == Counter(day for path, day, line in good if entity(path) == "posts" and _belongs(path, line, author))
    erasure.erase_from_history(spark, scratch, author)  # again, and an author that nobody knows
    erasure.erase_from_history(spark, scratch, 17)
    assert _history(got) == expected


def test_erasure_goes_on_after_a_stop(spark, scratch, monkeypatch):
    # Made-up lines: on one day only the erased author posted.
    def line(day, owner, n):
        return (f"raw/{day}/posts/part-0.json", dt.date.fromisoformat(day), n, json.dumps({"id": str(n), "author_id": owner, "text": "7"}))

    rows = [line("2024-03-03", 7, 1), line("2024-03-03", "8", 2), line("2024-03-10", "7", 3), line("2024-03-17", "77", 4)]
    lines = spark.createDataFrame(rows, tables.TABLE_SCHEMAS["landed_records"])
    erasure.store_history(lines, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(erasure, "replace_day_lines", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            erasure.erase_from_history(spark, scratch, 7)
    assert zone_lines(spark, f"{scratch}/history", "posts").count() == 4
    erasure.erase_from_history(spark, scratch, 9)  # finishes the stopped one first
    assert {r["line"] for r in zone_lines(spark, f"{scratch}/history", "posts").collect()} == {rows[1][3], rows[3][3]}
