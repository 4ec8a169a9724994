"""Landed-line queries agree with plain-Python readings of the same lines."""

from collections import Counter

import pytest

from landed_oracle import entity, exact_id, load, parse_time, text
from postpulse.plans import lake
from postpulse.sources import tables
from postpulse.sql_text import reference_sql
from support import assert_same_rows, canon_rows, spark_rows


@pytest.fixture(scope="module")
def lines(spark, sf01):
    return [tuple(r) for r in tables.landed_records(spark, sf01).collect()]


def test_parse_post_lines(spark, sf01, lines):
    expected = []
    for path, day, pos, line in lines:
        if entity(path) != "posts":
            continue
        o = load(line)
        if o is None:
            expected.append((path, pos, day) + (None,) * 7 + (line,))
            continue
        m = o.get("public_metrics") or {}
        expected.append((path, pos, day, *[text(o.get(k)) for k in ("id", "author_id", "created_at", "text", "lang")],
                         m.get("like_count"), m.get("reply_count"), None))
    assert spark_rows(lake.parse_post_lines(spark, sf01)) == canon_rows(expected)


def test_parse_author_lines(spark, sf01, lines):
    expected = []
    for path, day, pos, line in lines:
        if entity(path) != "authors":
            continue
        o = load(line)
        if o is None:
            expected.append((path, pos, day) + (None,) * 5 + (line,))
            continue
        expected.append((path, pos, day, *[text(o.get(k)) for k in ("id", "name", "username", "description")],
                         o.get("verified"), None))
    assert spark_rows(lake.parse_author_lines(spark, sf01)) == canon_rows(expected)


def test_parse_created_at_and_ids(spark, sf01, lines):
    times, ids = [], []
    for path, day, pos, line in lines:
        o = load(line)
        if entity(path) != "posts" or o is None:
            continue
        c = text(o.get("created_at"))
        times.append((path, pos, c, parse_time(c)))
        i, a = text(o.get("id")), text(o.get("author_id"))
        ids.append((path, pos, i, exact_id(i), a, exact_id(a)))
    assert spark_rows(lake.parse_created_at(spark, sf01)) == canon_rows(times)
    assert spark_rows(lake.cast_ids_exact(spark, sf01)) == canon_rows(ids)


def test_quarantine_bad_records(spark, sf01, lines):
    expected = []
    for path, day, pos, line in lines:
        o = load(line)
        if o is None:
            expected.append((path, pos, day, line, "unparseable"))
        elif exact_id(text(o.get("id"))) is None:
            expected.append((path, pos, day, line, "bad_id"))
    assert expected
    assert spark_rows(lake.quarantine_bad_records(spark, sf01)) == canon_rows(expected)


def test_raw_day_scan(spark, sf01, lines):
    expected = []
    for path, day, pos, line in lines:
        o = load(line)
        if path.startswith("raw/2024-03-10/posts/") and o is not None:
            expected.append((path, pos, *[text(o.get(k)) for k in ("id", "author_id", "created_at", "text")]))
    assert expected
    assert spark_rows(lake.raw_day_scan(spark, sf01)) == canon_rows(expected)


def test_landed_field_profile(spark, sf01, lines):
    counts = Counter()
    for path, day, pos, line in lines:
        o = load(line)
        if o is None:
            continue
        for k, v in o.items():
            key = (entity(path), day, k)
            counts[key + ("n",)] += 1
            counts[key + ("null",)] += v is None
    expected = [(e, d, k, counts[(e, d, k, "n")], counts[(e, d, k, "null")])
                for (e, d, k, kind) in counts if kind == "n"]
    assert spark_rows(lake.landed_field_profile(spark, sf01)) == canon_rows(expected)


@pytest.mark.parametrize("name", ["file_row_index", "filter_landed_paths", "relanded_files"])
def test_matches_reference_sql(spark, sf01, name):
    assert_same_rows(getattr(lake, name)(spark, sf01), reference_sql("postpulse.operators", name), sf01)


def test_relanded_files_finds_a_copy(spark, tmp_path):
    # Made-up landed lines: file b repeats file a; file c differs at one line; d lives in another folder.
    rows = []
    for name, folder, texts in [("a", "raw/2024-01-07/posts", ["x", "y"]), ("b", "raw/2024-01-07/posts", ["x", "y"]),
                                ("c", "raw/2024-01-07/posts", ["x", "z"]), ("d", "raw/2024-01-14/posts", ["x", "y"])]:
        for i, t in enumerate(texts):
            rows.append((f"{folder}/{name}.json", None, i * 10, t))
    df = spark.createDataFrame(rows, "path string, ingest_date date, byte_pos long, line string")
    from postpulse.operators.landed import relanded_files
    assert [tuple(r) for r in relanded_files(df).collect()] == [("raw/2024-01-07/posts/b.json", "raw/2024-01-07/posts/a.json", 2)]


def test_compact_keeps_every_line(spark, sf01, lines, scratch):
    df = lake.compact_trusted_files(spark, sf01, files_per_day=2, base=scratch)
    assert Counter(tuple(r) for r in df.collect()) == Counter((d, l) for _, d, _, l in lines)
    import os
    for day_dir in os.listdir(scratch.replace("file:", "") + "/history"):
        if day_dir.startswith("ingest_date="):
            files = [f for f in os.listdir(scratch.replace("file:", "") + "/history/" + day_dir) if f.endswith(".txt")]
            assert 1 <= len(files) <= 2
