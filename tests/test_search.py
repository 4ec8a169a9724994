"""Search-page queries agree with reference SQL, the worked selection examples and plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

from landed_oracle import parse_time
from postpulse.operators import search as ops
from postpulse.plans import search
from postpulse.sql_text import reference_sql
from postpulse import schemas
from postpulse.sources import tables
from support import assert_same_rows, canon_rows, spark_rows

SQL_CASES = ["search_pages_scan", "select_search_pages", "search_batch_verdict", "flatten_page_posts",
             "flatten_page_authors", "page_author_gaps", "search_page_anomalies"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same_rows(getattr(search, name)(spark, path), reference_sql("postpulse.operators", name), path)


def _pages(spark, n_pages, last_has_token=False, search_id="s", meta_missing=()):
    # Made-up pages: one post each; every page but the last carries a next-page token.
    rows = []
    for i in range(n_pages):
        token = None if (i == n_pages - 1 and not last_has_token) else f"t{i}"
        meta = None if i in meta_missing else (token, 1)
        rows.append((search_id, "#tag", i, dt.datetime(2024, 1, 7, 21, 0, i),
                     [(f"{i}", "1", "2024-01-07T20:00:00Z", "x")], ([("1", "a", "a", None)],), meta))
    return spark.createDataFrame(rows, schemas.SEARCH_PAGE)


@pytest.mark.parametrize("n_pages,budget,skip,expected", [
    (5, 2, False, [0, 1]), (5, 2, True, [1, 2]), (5, 200, False, [0, 1, 2, 3, 4]),
    (3, 200, True, [1, 2]), (1, 200, False, [0]), (1, 200, True, []), (5, 0, False, []),
])
def test_page_selection_examples(spark, n_pages, budget, skip, expected):
    got = ops.select_search_pages(_pages(spark, n_pages), budget, skip).orderBy("page_no").collect()
    assert [r.page_no for r in got] == expected
    assert [r.last_taken for r in got] == [i == len(expected) - 1 for i in range(len(expected))]


def test_verdicts_for_odd_searches(spark):
    cut_off = _pages(spark, 3, last_has_token=True, search_id="cut")
    no_meta = _pages(spark, 3, search_id="nometa", meta_missing=(1,))
    v = {r.search_id: r for r in ops.search_batch_verdict(cut_off.unionByName(no_meta), 200).collect()}
    assert (v["cut"].status, v["cut"].complete, v["cut"].n_taken) == ("accepted", False, 3)
    assert (v["nometa"].status, v["nometa"].n_taken) == ("no_meta", 2)
    empty = ops.search_batch_verdict(_pages(spark, 5), 0).collect()
    assert [(r.status, r.n_taken, r.n_posts) for r in empty] == [("empty", 0, 0)]


def test_query_activity_matches_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = [r.asDict(recursive=True) for r in search._pages(spark, folder).collect()]
    first = {}
    for p in sorted(pages, key=lambda p: p["fetched_at"]):
        first.setdefault((p["search_id"], p["page_no"]), p)
    taken = {(r.search_id, r.page_no) for r in search.select_search_pages(spark, folder).collect()}
    status = {r.search_id: r.status for r in search.search_batch_verdict(spark, folder).collect()}
    ids = defaultdict(set)
    for key, p in first.items():
        if key in taken and status[key[0]] == "accepted":
            for post in p["data"] or []:
                t = parse_time(post["created_at"])
                b = None if t is None else t.replace(second=0, microsecond=0, minute=t.minute - t.minute % 10)
                if post["id"] is not None:
                    ids[(p["query"], b)].add(post["id"])
    expected = [(q, b, len(s)) for (q, b), s in ids.items()]
    assert spark_rows(search.query_activity_10min(spark, folder)) == canon_rows(expected)


def test_page_author_gaps_counts_a_repeated_fetch_once(spark):
    # Made-up page: author "2" is not included; the page was fetched twice, identically.
    t = dt.datetime(2024, 1, 7, 21, 0, 0)
    posts = [("p1", "1", "2024-01-07T20:00:00Z", "x"), ("p2", "2", "2024-01-07T20:01:00Z", "y"),
             ("p3", "2", "2024-01-07T20:02:00Z", "z"), ("p4", None, "2024-01-07T20:03:00Z", "w")]
    row = ("s", "#tag", 0, t, posts, ([("1", "a", "a", None)],), (None, 4))
    later = ("s", "#tag", 0, t + dt.timedelta(seconds=5), posts[:1], ([("1", "a", "a", None)],), (None, 1))
    pages = spark.createDataFrame([row, row, later], schemas.SEARCH_PAGE)
    got = {tuple(r) for r in ops.page_author_gaps(pages).collect()}
    assert got == {("s", 0, "2", 2), ("s", 0, None, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("budget", [200, 2])
def test_coverage_gaps(spark, data_root, folder, budget):
    pages, first = tables.search_pages(spark, f"{data_root}/{folder}").collect(), {}
    for page in pages:
        key = (page["search_id"], page["page_no"])
        if key not in first or page["fetched_at"] < first[key]["fetched_at"]:
            first[key] = page
    covered = {}
    for search_id in {key[0] for key in first}:
        taken = []
        for number in sorted(n for s, n in first if s == search_id and n < budget):
            taken.append(first[search_id, number])
            if taken[-1]["meta"] is None or taken[-1]["meta"]["next_token"] is None:
                break
        if not taken or any(page["meta"] is None for page in taken):
            continue
        end = min(page["fetched_at"] for page in taken)
        times = [parse_time(p["created_at"]) for page in taken for p in page["data"] or []]
        start = min((t for t in times if t), default=None)
        if any(page["meta"]["next_token"] is None for page in taken):
            start = end - dt.timedelta(days=7)
        if start and start <= end:
            covered.setdefault(taken[0]["query"], []).append((start, end))
    gaps = []
    for query, periods in covered.items():
        reached = None
        for start, end in sorted(periods):
            if reached and start > reached:
                gaps.append((query, reached, start))
            reached = max(reached or end, end)
    found = search.search_coverage_gaps(spark, f"{data_root}/{folder}", budget)
    assert sorted(tuple(r) for r in found.collect()) == sorted(gaps)
