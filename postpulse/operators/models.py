"""Warehouse models: distinct posts, one row per author, posts with authors,
and the time-bucketed activity marts.

The marts never join whole posts to authors.  Distinct posts are first reduced
to one row per (bucket, author_id) with a post count; only those small rows
meet the set of known author ids.  A busy author therefore contributes one
row per bucket to the join and the aggregation, whatever its volume, and the
final running-sum window sees one row per bucket (about 52,560 ten-minute
buckets a year), so its single partition stays small at any post volume.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from postpulse.functions.time import bucket_start
from postpulse.functions.text import has_hashtag
from postpulse.schemas import AUTHOR_COLUMNS, POST_KEY


def posts_distinct(posts: DataFrame) -> DataFrame:
    """One row per distinct (id, author_id, created_at, text); NULLs compare equal.

    Text is compared exactly.  ``distinct`` plans a partial aggregate before
    the shuffle, so repeats are removed map-side first.
    """
    return posts.select(*POST_KEY).distinct()


def authors_dedup(authors: DataFrame) -> DataFrame:
    """Keep one whole delivered row per author id, never mixing versions.

    The chosen row is deterministic: the newest ``ingest_date`` (when the
    input has one), then name, username and description ascending with NULLs
    last.  Spark plans ``row_number() == 1`` with a partial group limit
    before the shuffle, so each map task sends at most one row per id.
    """
    order = []
    if "ingest_date" in authors.columns:
        order.append(F.col("ingest_date").desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in ("name", "username", "description")]
    w = Window.partitionBy("id").orderBy(*order)
    return (authors.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1)
            .select(*AUTHOR_COLUMNS))


def known_author_ids(authors: DataFrame) -> DataFrame:
    """Distinct non-NULL author ids that have an authors row."""
    return authors.select(F.col("id").alias("_known_id")).where(F.col("_known_id").isNotNull()).distinct()


def posts_with_authors(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Each distinct post with its author's details, keeping unknown authors.

    A many-to-one left join of distinct posts to one row per author: repeated
    author deliveries never multiply posts.  ``username_id`` is the matched
    author id, NULL when the author is unknown or the post has none.  Join
    strategy is left to AQE: a broadcast when the authors side is measured
    below the threshold, else a sort-merge join whose skewed partitions (a
    very busy author) AQE splits.  It can only do so when both sides are
    shuffled for the join itself, which the rebalance of the authors ensures.
    """
    p = posts_distinct(posts).alias("p")
    a = authors_dedup(authors).hint("rebalance").alias("a")
    return (p.join(a, F.col("a.id") == F.col("p.author_id"), "left")
            .select(F.col("p.id").alias("tweets_id"), F.col("a.id").alias("username_id"),
                    F.col("a.username").alias("username"), F.col("a.name").alias("name"),
                    F.col("a.description").alias("description"), F.col("p.text").alias("tweet"),
                    F.col("p.created_at").alias("created_at"), F.col("p.author_id").alias("author_id")))


def bucket_author_counts(distinct_posts: DataFrame, bucket: Column, authors: DataFrame) -> DataFrame:
    """(bucket, author_id, n_posts, matched) from distinct posts.

    ``matched`` tells whether some authors row has this author id.
    """
    per_author = (distinct_posts.select(bucket.alias("bucket"), "author_id")
                  .groupBy("bucket", "author_id").agg(F.count(F.lit(1)).alias("n_posts")))
    known = known_author_ids(authors)
    return (per_author.join(known, per_author["author_id"] == known["_known_id"], "left")
            .select("bucket", "author_id", "n_posts", F.col("_known_id").isNotNull().alias("matched")))


def running_totals(per_bucket: DataFrame, bucket_name: str) -> DataFrame:
    """Add csum_tweets and csum_users: running sums in ascending bucket order, NULL last.

    One row per bucket reaches this window, so its single partition is small.
    """
    w = Window.orderBy(F.col(bucket_name).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (per_bucket
            .withColumn("csum_tweets", F.sum("count_tweets").over(w))
            .withColumn("csum_users", F.sum("count_users").over(w))
            .orderBy(F.col(bucket_name).asc_nulls_last()))


def bucket_totals(posts: DataFrame, authors: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Per non-empty bucket, count_tweets (distinct posts) and count_users (their distinct matched authors)."""
    counts = bucket_author_counts(posts_distinct(posts), bucket, authors)
    return (counts.groupBy("bucket")
            .agg(F.sum("n_posts").alias("count_tweets"),
                 F.count(F.when(F.col("matched"), F.lit(1))).alias("count_users"))
            .withColumnRenamed("bucket", bucket_name))


def activity(posts: DataFrame, authors: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Generic activity mart over any bucket expression of ``created_at``: :func:`bucket_totals` and running totals.

    Posts count whether their author is matched or not.  Empty buckets are absent and a
    NULL time forms one NULL bucket that sorts last.
    """
    return running_totals(bucket_totals(posts, authors, bucket, bucket_name), bucket_name)


def mart_drift(stored: DataFrame, posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Buckets whose counts in a stored 10-minute mart differ from those of a rebuild, with both.

    A bucket that one side lacks counts 0 there.  One row a bucket and side is compared.
    """
    name = "trunc_10_minute"
    sides = {"stored": stored, "rebuilt": bucket_totals(posts, authors, bucket_start("created_at", 10), name)}
    counts = {"tweets": "count_tweets", "users": "count_users"}

    def of_side(side: str) -> DataFrame:
        return sides[side].select(name, *[(F.col(column) if side == s else F.lit(0)).cast("long").alias(f"{s}_{kind}")
                                          for kind, column in counts.items() for s in sides])

    both = [f"{side}_{kind}" for kind in counts for side in sides]
    per_bucket = of_side("stored").unionByName(of_side("rebuilt")).groupBy(name).agg(*[F.sum(c).alias(c) for c in both])
    return per_bucket.where("stored_tweets <> rebuilt_tweets or stored_users <> rebuilt_users")


def activity_10min(posts: DataFrame, authors: DataFrame, minutes: int = 10) -> DataFrame:
    """Posts and matched authors per 10-minute bucket, with running totals.

    ``csum_users`` counts an author once per active bucket, not once overall.
    """
    return activity(posts, authors, bucket_start("created_at", minutes), "trunc_10_minute")


def activity_hourly(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """The activity mart with 60-minute buckets."""
    return activity(posts, authors, bucket_start("created_at", 60), "trunc_hour")


def activity_daily(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """The activity mart per UTC calendar day."""
    return activity(posts, authors, F.to_date("created_at"), "day")


def tag_activity_10min(posts: DataFrame, authors: DataFrame, tag: str) -> DataFrame:
    """The 10-minute mart restricted to distinct posts carrying ``#tag``."""
    return activity(posts.where(has_hashtag("text", tag)), authors,
                    bucket_start("created_at", 10), "trunc_10_minute")


def matched_author_buckets(posts: DataFrame, authors: DataFrame, minutes: int = 10) -> DataFrame:
    """(bucket, author_id, n_posts) for matched authors and non-NULL times."""
    counts = bucket_author_counts(posts_distinct(posts), bucket_start("created_at", minutes), authors)
    return counts.where(F.col("matched") & F.col("bucket").isNotNull()).drop("matched")


def cumulative_unique_authors(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Per bucket, matched authors first seen there and distinct matched authors so far.

    Each author's first bucket is found with a grouped ``min`` (partial
    aggregation, no global sort); the running sum then runs over one row per
    bucket.  Every bucket with a post appears, with ``new_users`` 0 when all
    its matched authors were seen before or none matched.  Posts with a NULL
    time are left out.
    """
    counts = bucket_author_counts(posts_distinct(posts), bucket_start("created_at", 10), authors) \
        .where(F.col("bucket").isNotNull())
    buckets = counts.select("bucket").distinct()
    first = (counts.where(F.col("matched")).groupBy("author_id").agg(F.min("bucket").alias("bucket"))
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("new_users")))
    per_bucket = buckets.join(first, "bucket", "left").select(
        F.col("bucket").alias("trunc_10_minute"), F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"))
    w = Window.orderBy("trunc_10_minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_bucket.withColumn("cum_users", F.sum("new_users").over(w)).orderBy("trunc_10_minute")


def author_active_buckets(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Per matched author: distinct posts, distinct active buckets, first and last bucket."""
    ab = matched_author_buckets(posts, authors)
    return ab.groupBy("author_id").agg(
        F.sum("n_posts").alias("n_posts"), F.count(F.lit(1)).alias("n_buckets"),
        F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"))


def top_authors(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most distinct posts, ties by smaller author id.

    ``share`` divides by the distinct posts that have an author id.  The
    per-author counts come from a partial aggregation; the ranking sorts one
    row per author with a top-k limit.
    """
    per_author = (posts_distinct(posts).where(F.col("author_id").isNotNull())
                  .groupBy("author_id").agg(F.count(F.lit(1)).alias("n_posts")))
    total = per_author.agg(F.sum("n_posts")).scalar()
    top = per_author.orderBy(F.col("n_posts").desc(), F.col("author_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_posts").desc(), F.col("author_id").asc())
    return top.select(F.row_number().over(w).alias("rank_no"), "author_id", "n_posts",
                      (F.col("n_posts") / total).cast("double").alias("share"))
