"""Landed search response pages: summaries, page selection, verdicts and flattening.

A search is a run of paged requests; its pages share ``search_id`` and are
numbered by ``page_no`` in fetch order.  Selection mirrors the fetch loop: a
page budget caps the pages, and the first page without a next-page token ends
the search.  Pages fetched twice count once (the earliest fetch wins).

Page rows carry whole post arrays, so windows that decide which pages to take
run on slim (search_id, page_no, flags) rows; full pages are shuffled once,
by (search_id, page_no), to drop repeated fetches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postpulse.functions.time import bucket_start, parse_iso_timestamp

DEFAULT_BUDGET = 200


def _size0(c):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def page_summary(pages: DataFrame) -> DataFrame:
    """One row per landed page row: post and author counts and its paging cursor."""
    return pages.select(
        "search_id", "query", "page_no", "fetched_at",
        _size0("data").alias("n_posts"), _size0(F.col("includes.users")).alias("n_users"),
        F.col("meta.next_token").alias("next_token"), F.col("meta").isNotNull().alias("has_meta"),
        F.col("meta.result_count").alias("result_count"))


PAGE_KEY = ("search_id", "page_no", "fetched_at", "_h")


def _with_page_hash(pages: DataFrame) -> DataFrame:
    # Content hash of a fetch: breaks ties between differing copies fetched at the same time.
    return pages.withColumn("_h", F.xxhash64("data", "includes", "meta"))


def page_flags(pages: DataFrame) -> DataFrame:
    """Slim rows, one per landed page row: fetch identity, meta flags, post count and oldest post (read only where used)."""
    return _with_page_hash(pages).select(
        "search_id", "page_no", "fetched_at", "_h", "query",
        F.col("meta").isNull().alias("meta_missing"),
        (F.col("meta").isNotNull() & F.col("meta.next_token").isNull()).alias("ends"),
        F.col("meta.next_token").isNull().alias("_stops"), _size0("data").cast("long").alias("n_posts"),
        F.array_min(F.transform("data", lambda p: parse_iso_timestamp(p["created_at"]))).alias("oldest_post"))


def unique_page_keys(pages: DataFrame) -> DataFrame:
    """The winning fetch of each (search_id, page_no), as slim rows: the earliest fetch wins."""
    w = Window.partitionBy("search_id", "page_no").orderBy(F.col("fetched_at").asc_nulls_last(), "_h")
    return page_flags(pages).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def pages_for_keys(pages: DataFrame, keys: DataFrame) -> DataFrame:
    """Full page rows of the fetches named by ``keys``, once each (one shuffle of full pages)."""
    full = _with_page_hash(pages)
    return full.join(keys, list(PAGE_KEY)).dropDuplicates(list(PAGE_KEY)).drop("_h")


def take_pages(uniq: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """Slim rows of the taken pages: (search_id, page_no, fetch key, last_taken, meta_missing, n_posts, ends).

    Candidates are page_no 0..budget-1 (1..budget with ``skip_first_page``).
    Pages are taken in page_no order up to and including the first candidate
    whose meta or next-page token is NULL.  ``uniq`` holds the slim winning
    fetches of :func:`unique_page_keys`.
    """
    lo, hi = (1, budget) if skip_first_page else (0, budget - 1)
    cand = uniq.where(F.col("page_no").between(lo, hi))
    per_search = Window.partitionBy("search_id")
    stop = F.min(F.when(F.col("_stops"), F.col("page_no"))).over(per_search)
    taken = cand.withColumn("_stop", stop).where(F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop")))
    return (taken.withColumn("last_taken", F.col("page_no") == F.max("page_no").over(per_search))
            .drop("_stop", "_stops"))


def select_search_pages(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    return take_pages(unique_page_keys(pages), budget, skip_first_page).select("search_id", "page_no", "last_taken")


def _verdicts(pages: DataFrame, taken: DataFrame) -> DataFrame:
    stats = taken.groupBy("search_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_taken"), F.sum("n_posts").alias("n_posts"),
        F.max(F.col("meta_missing").cast("int")).alias("_no_meta"),
        F.max(F.col("ends").cast("int")).alias("_ends"))
    searches = pages.groupBy("search_id").agg(F.min("query").alias("query"),
                                              F.to_date(F.min("fetched_at")).alias("run_date"))
    v = searches.join(stats, "search_id", "left")
    n_posts = F.coalesce("n_posts", F.lit(0)).cast("long")
    status = (F.when(F.coalesce("_no_meta", F.lit(0)) == 1, F.lit("no_meta"))
              .when(n_posts == 0, F.lit("empty")).otherwise(F.lit("accepted")))
    return v.select("search_id", "query", F.coalesce("n_taken", F.lit(0)).cast("int").alias("n_taken"),
                    n_posts.alias("n_posts"), status.alias("status"),
                    (F.coalesce("_ends", F.lit(0)) == 1).alias("complete"), "run_date")


def search_verdicts(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """One row per search: taken pages, posts in them, status and whether the search ended.

    status is 'no_meta' when a taken page has no meta, else 'empty' when the
    taken pages hold no posts, else 'accepted'.  ``run_date`` is the date of
    the search's earliest fetch.  Everything here runs on slim page rows.
    """
    return _verdicts(pages, take_pages(unique_page_keys(pages), budget, skip_first_page))


def search_batch_verdict(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    return search_verdicts(pages, budget, skip_first_page).drop("run_date")


def accepted_pages(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """Full taken pages of accepted searches, each with its search's ``ingest_date`` (run date).

    Selection and verdicts run on slim rows; full pages are brought in by
    one join on the winning fetch keys.
    """
    taken = take_pages(unique_page_keys(pages), budget, skip_first_page)
    accepted = (_verdicts(pages, taken).where(F.col("status") == "accepted")
                .select("search_id", F.col("run_date").alias("ingest_date")))
    keys = taken.select(*PAGE_KEY).join(accepted, "search_id")
    return pages_for_keys(pages, keys)


def flatten_page_posts(pages: DataFrame) -> DataFrame:
    """One row per post element of each page row, with its position in ``data``."""
    return pages.select("search_id", "page_no", F.posexplode("data").alias("position", "p")).select(
        "search_id", "page_no", "position", "p.id", "p.author_id", "p.created_at", "p.text")


def flatten_page_authors(pages: DataFrame) -> DataFrame:
    """One row per included author of each page row, with its position in ``includes.users``."""
    return pages.select("search_id", "page_no", F.posexplode("includes.users").alias("position", "u")).select(
        "search_id", "page_no", "position", "u.id", "u.name", "u.username", "u.description")


def posts_of_pages(accepted: DataFrame) -> DataFrame:
    """Posts of already selected pages (with ``ingest_date``): strings as given."""
    return accepted.select("ingest_date", F.explode("data").alias("p")).select(
        "p.id", "p.author_id", "p.created_at", "p.text", "ingest_date")


def authors_of_pages(accepted: DataFrame) -> DataFrame:
    """Included authors of already selected pages (with ``ingest_date``)."""
    return accepted.select("ingest_date", F.explode("includes.users").alias("u")).select(
        "u.id", "u.name", "u.username", "u.description", "ingest_date")


def batch_posts(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """Posts of the taken pages of accepted searches: strings as given, with ``ingest_date``."""
    return posts_of_pages(accepted_pages(pages, budget, skip_first_page))


def batch_authors(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """Included authors of the taken pages of accepted searches, with ``ingest_date``."""
    return authors_of_pages(accepted_pages(pages, budget, skip_first_page))


def _unmatched_posts(pages: DataFrame):
    ids = F.col("includes.users.id")
    return F.filter("data", lambda p: p["author_id"].isNull()
                    | ~F.coalesce(F.array_contains(ids, p["author_id"]), F.lit(False)))


def page_author_gaps(pages: DataFrame) -> DataFrame:
    """(search_id, page_no, author_id) of page posts whose author is not included on that page.

    The check is an array operation inside each page row; only the
    unmatched posts are exploded.  They are then kept for the winning fetch
    of each page (a semi join on slim keys, one row per post position), so
    full pages never cross a shuffle.
    """
    keys = unique_page_keys(pages).select(*PAGE_KEY)
    full = _with_page_hash(pages).where(F.size("data") > 0)
    unmatched = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.size("data") - 1).alias("pos"), F.col("data").alias("p")),
                         lambda x: x["p"]["author_id"].isNull()
                         | ~F.coalesce(F.array_contains(F.col("includes.users.id"), x["p"]["author_id"]), F.lit(False)))
    gaps = (full.select(*PAGE_KEY, F.explode(unmatched).alias("g"))
            .select(*PAGE_KEY, F.col("g.pos").alias("_pos"), F.col("g.p.author_id").alias("author_id"))
            .join(keys, list(PAGE_KEY), "left_semi")
            .dropDuplicates([*PAGE_KEY, "_pos"]))
    return gaps.groupBy("search_id", "page_no", "author_id").agg(F.count(F.lit(1)).alias("n_posts"))


def search_page_anomalies(pages: DataFrame) -> DataFrame:
    """(search_id, page_no, kind, n_rows) for every expectation a landed page breaks.

    Kinds: no_meta, no_data, count_mismatch, repeated, missing_author and
    page_gap (a smaller page_no of the same search is absent).
    """
    flags = pages.select(
        "search_id", "page_no",
        F.col("meta").isNull().alias("no_meta"), F.col("data").isNull().alias("no_data"),
        (F.col("meta").isNotNull() & ~F.col("meta.result_count").eqNullSafe(_size0("data"))).alias("count_mismatch"),
        (F.size(_unmatched_posts(pages)) > 0).alias("missing_author"))
    per_page = flags.groupBy("search_id", "page_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.max(F.col(k).cast("int")).alias(k) for k in ("no_meta", "no_data", "count_mismatch", "missing_author")])
    order = Window.partitionBy("search_id").orderBy("page_no")
    per_page = per_page.withColumn("page_gap", (F.col("page_no") != F.row_number().over(order) - 1).cast("int"))
    kinds = ["no_meta", "no_data", "count_mismatch", "repeated", "missing_author", "page_gap"]
    per_page = per_page.withColumn("repeated", (F.col("n_rows") > 1).cast("int"))
    applying = F.filter(F.array(*[F.when(F.col(k) == 1, F.lit(k)) for k in kinds]), lambda k: k.isNotNull())
    return per_page.select("search_id", "page_no", F.explode(applying).alias("kind"), "n_rows")


def query_activity_10min(pages: DataFrame, budget: int = DEFAULT_BUDGET, skip_first_page: bool = False) -> DataFrame:
    """Per searched hashtag and 10-minute bucket of creation time: distinct post ids landed."""
    acc = accepted_pages(pages, budget, skip_first_page)
    posts = acc.select("query", F.explode("data").alias("p"))
    return (posts.select("query", bucket_start(parse_iso_timestamp("p.created_at"), 10).alias("trunc_10_minute"),
                         F.col("p.id").alias("id"))
            .groupBy("query", "trunc_10_minute").agg(F.count_distinct("id").alias("n_posts")))


#: A search that ends by itself has returned all posts of this many days.
SEARCH_DAYS = 7


def search_coverage(pages: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """(query, covered_from, covered_to): the period that each search covers.

    A search covers the time up to its first fetch: seven days if it ended by itself, else back to
    its oldest post.  One with a taken page without meta, or with no such post, covers nothing.
    """
    taken = take_pages(unique_page_keys(pages), budget)
    searches = taken.groupBy("search_id").agg(
        F.min_by("query", "page_no").alias("query"), F.min("fetched_at").alias("covered_to"), F.min("oldest_post").alias("oldest"),
        F.bool_or("ends").alias("ends"), F.bool_or("meta_missing").alias("meta_missing"))
    week_before = F.col("covered_to") - F.make_dt_interval(days=F.lit(SEARCH_DAYS))
    return (searches.where(~F.col("meta_missing"))
            .select("query", F.when(F.col("ends"), week_before).otherwise(F.col("oldest")).alias("covered_from"), "covered_to")
            .where("covered_from <= covered_to"))


def search_coverage_gaps(pages: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Per query, the periods between its first and last covered moment that no search covers."""
    earlier = Window.partitionBy("query").orderBy("covered_from", "covered_to").rowsBetween(Window.unboundedPreceding, -1)
    covered = search_coverage(pages, budget).withColumn("gap_start", F.max("covered_to").over(earlier))
    return covered.where("covered_from > gap_start").select("query", "gap_start", F.col("covered_from").alias("gap_end"))
