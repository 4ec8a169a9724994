"""Approximate counts for very large histories.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches) with 2^14 buckets, a relative standard error under 1%, so the
stated 5% bound lies more than five deviations out.  A sketch starts as a
short list and grows only with its cardinality, so thousands of small
per-bucket sketches stay cheap, and sketches merge across partitions.  Heavy hitters use mergeable Misra-Gries summaries: each partition keeps
at most ``counters`` authors, the summaries are summed per author, and every
estimate undercounts by at most (all rows) / (counters + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postpulse.functions.time import bucket_start
from postpulse.operators.models import bucket_author_counts, known_author_ids, posts_distinct, running_totals

HLL_LG_K = 14
#: Author ids are 8 bytes each; this many take about 100 MB in a task's memory.
BROADCAST_AUTHORS = 3_000_000


def distinct_authors_approx(posts: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL author ids per ingest_date."""
    return posts.groupBy("ingest_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("author_id", HLL_LG_K)).cast("long").alias("approx_authors"))


def activity_10min_approx(posts: DataFrame, authors: DataFrame, minutes: int = 10) -> DataFrame:
    """The 10-minute mart with estimated distinct matched authors per bucket.

    count_tweets and csum_tweets stay exact; count_users is a HyperLogLog
    estimate and csum_users sums the estimates.  While the known author ids are
    few enough to go to every task, each task builds its own sketch per bucket and
    only these are shuffled.  Beyond, posts are first counted per bucket and author.
    """
    bucket, known = bucket_start("created_at", minutes), known_author_ids(authors)
    if known.limit(BROADCAST_AUTHORS + 1).count() <= BROADCAST_AUTHORS:
        counts = (posts_distinct(posts).select(bucket.alias("bucket"), "author_id", F.lit(1).alias("n_posts"))
                  .join(F.broadcast(known), F.col("author_id") == F.col("_known_id"), "left")
                  .withColumn("matched", F.col("_known_id").isNotNull()))
    else:
        counts = bucket_author_counts(posts_distinct(posts), bucket, authors)
    matched = F.when(F.col("matched"), F.col("author_id"))
    per_bucket = counts.groupBy(F.col("bucket").alias("trunc_10_minute")).agg(
        F.sum("n_posts").alias("count_tweets"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(matched, HLL_LG_K)), F.lit(0))
        .cast("long").alias("count_users"))
    return running_totals(per_bucket, "trunc_10_minute")


def _misra_gries(counters: int):
    import pandas as pd

    def summarise(batches):
        totals = None
        for batch in batches:
            counts = batch["author_id"].dropna().astype("int64").value_counts()
            totals = counts if totals is None else totals.add(counts, fill_value=0)
        if totals is None or totals.empty:
            return
        totals = totals.sort_values(ascending=False)
        if len(totals) > counters:
            # Keep the largest counters, each reduced by the first dropped count.
            cut = totals.iloc[counters]
            totals = totals.iloc[:counters] - cut
            totals = totals[totals > 0]
        yield pd.DataFrame({"author_id": totals.index.astype("int64"), "est_rows": totals.values.astype("int64")})
    return summarise


def top_authors_approx(posts: DataFrame, k: int = 10, counters: int = 200) -> DataFrame:
    """Up to ``k`` heavy-hitter author ids with estimated row counts (repeats counted).

    Every author with more than (all rows)/(counters+1) rows survives the
    summaries, and each estimate is at most that far below the exact count.
    """
    summaries = posts.select("author_id").mapInPandas(_misra_gries(counters), "author_id long, est_rows long")
    merged = summaries.groupBy("author_id").agg(F.sum("est_rows").alias("est_rows"))
    return merged.orderBy(F.col("est_rows").desc(), F.col("author_id").asc()).limit(k)
