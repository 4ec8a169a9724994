"""Marts over the delivery history: per-week snapshots and a batch-by-batch mart.

Weekly snapshots rest on one observation: a distinct post counts from the
first batch that delivered it, so grouping distinct posts by (bucket, first
batch) once gives everything any week needs.  The batch-by-batch mart keeps
the distinct posts seen so far in Structured Streaming state instead.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from postpulse.functions.time import bucket_start
from postpulse.operators.models import known_author_ids, running_totals
from postpulse.plans.marts import DATABASE
from postpulse.sinks.catalog import replace_table
from postpulse.session import hadoop_path_exists, list_folder_names, new_run_folder
from postpulse.sources import tables
from postpulse.streaming import jobs
from postpulse.schemas import POST_KEY, POSTS


def first_delivery_counts(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """(bucket, author_id, matched, first_batch, n_posts): distinct posts by the batch that first delivered them."""
    first = posts.groupBy(*POST_KEY).agg(F.min("ingest_date").alias("first_batch"))
    per = (first.select(bucket_start("created_at", 10).alias("bucket"), "author_id", "first_batch")
           .groupBy("bucket", "author_id", "first_batch").agg(F.count(F.lit(1)).alias("n_posts")))
    known = known_author_ids(authors)
    return (per.join(known, per["author_id"] == known["_known_id"], "left")
            .select("bucket", "author_id", F.col("_known_id").isNotNull().alias("matched"), "first_batch", "n_posts"))


def first_delivery_by_bucket(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """(bucket, first_batch, new_posts, new_users): what each batch adds to each bucket.

    new_posts: distinct posts first delivered by that batch.  new_users:
    matched authors whose first post in the bucket came with that batch.
    One row per bucket and batch, so a week's mart reads a bucket-sized table.
    """
    counts = first_delivery_counts(posts, authors)
    posts_by = counts.groupBy("bucket", "first_batch").agg(F.sum("n_posts").alias("new_posts"))
    users_by = (counts.where("matched").groupBy("bucket", "author_id").agg(F.min("first_batch").alias("first_batch"))
                .groupBy("bucket", "first_batch").agg(F.count(F.lit(1)).alias("new_users")))
    both = (posts_by.withColumn("new_users", F.lit(0).cast("long"))
            .unionByName(users_by.withColumn("new_posts", F.lit(0).cast("long"))))
    return both.groupBy("bucket", "first_batch").agg(F.sum("new_posts").alias("new_posts"),
                                                     F.sum("new_users").alias("new_users"))


def delivery_marks(posts: DataFrame, authors: DataFrame) -> dict[str, str]:
    """For each batch date, a mark of all posts delivered up to it and of the known authors.

    It changes when an older batch arrives late, grows or is replaced, so stored weeks built from other rows are told apart.
    """
    row = F.xxhash64(*POST_KEY).cast("decimal(38,0)")
    batches = posts.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("rows")).orderBy("ingest_date").collect()
    known = known_author_ids(authors).agg(F.sum(F.xxhash64("_known_id").cast("decimal(38,0)"))).first()[0]
    marks, mark = {}, hashlib.sha256(str(known).encode())
    for batch in batches:
        mark.update(f"{batch['ingest_date']} {batch['n']} {batch['rows']};".encode())
        marks[str(batch["ingest_date"])] = mark.hexdigest()[:32]
    return marks


def weekly_snapshots(spark: SparkSession, posts: DataFrame, authors: DataFrame, base: str,
                     stop_after: int | None = None) -> DataFrame:
    """Store the mart as of each batch date, oldest first, resuming at the first week not stored.

    What each batch adds per bucket is written once; week d's mart sums the
    additions of batches <= d.  A week is stored when its folder, named after the
    :func:`delivery_marks` of its posts, has Spark's success marker.
    """
    marks = delivery_marks(posts, authors)
    if not marks:
        return spark.createDataFrame([], "as_of date, n_buckets bigint, total_tweets bigint, total_users bigint")
    counts_path = f"{base}/first_delivery/mark={list(marks.values())[-1]}"
    if not hadoop_path_exists(spark, f"{counts_path}/_SUCCESS"):
        first_delivery_by_bucket(posts, authors).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    stored, built = [], 0
    for week, mark in marks.items():
        target = f"{base}/marts/as_of={week}/mark={mark}"
        if not hadoop_path_exists(spark, f"{target}/_SUCCESS"):
            if stop_after is not None and built >= stop_after:
                break
            per_bucket = (counts.where(F.col("first_batch") <= F.lit(week).cast("date")).groupBy("bucket")
                          .agg(F.sum("new_posts").cast("long").alias("count_tweets"),
                               F.sum("new_users").cast("long").alias("count_users"))
                          .withColumnRenamed("bucket", "trunc_10_minute"))
            running_totals(per_bucket, "trunc_10_minute").write.mode("overwrite").parquet(target)
            built += 1
        stored.append(target)
    marts = spark.read.option("basePath", f"{base}/marts").parquet(*stored)
    return (marts.groupBy(F.col("as_of").cast("date").alias("as_of")).agg(
        F.count(F.lit(1)).alias("n_buckets"), F.sum("count_tweets").cast("long").alias("total_tweets"),
        F.sum("count_users").cast("long").alias("total_users")).orderBy("as_of"))


def weekly_mart_snapshots(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Store the mart as of every weekly batch and return its totals per week."""
    base = base or new_run_folder(spark, "weekly")
    return weekly_snapshots(spark, tables.posts(spark, folder), tables.authors(spark, folder), base)


INBOX_SCHEMA = T.StructType([f for f in POSTS.fields if f.name in POST_KEY])


def batch_folder(batch_date: str) -> str:
    return "b" + str(batch_date).replace("-", "")


def land_batch(spark: SparkSession, batch: DataFrame, state: str, name: str) -> None:
    """Put one batch of posts into the job's inbox folder ``name`` (replacing a failed earlier attempt)."""
    batch.select(*POST_KEY).write.mode("overwrite").parquet(f"{state}/inbox/{name}")


def empty_mart(spark: SparkSession) -> DataFrame:
    """The (empty) mart of a history with no batches."""
    schema = "trunc_10_minute timestamp_ntz, count_tweets bigint, count_users bigint, csum_tweets bigint, csum_users bigint"
    return spark.createDataFrame([], schema)


def incremental_mart(spark: SparkSession, posts: DataFrame, authors: DataFrame, state: str,
                     stop_after: int | None = None) -> DataFrame:
    """Apply the weekly batches not yet applied, one at a time in ingest_date order; store the mart.

    Each batch is landed in the job's inbox and applied by one running
    Structured Streaming query whose keyed state holds every distinct post
    seen so far, so a batch is checked against earlier posts by state
    lookups and never rereads them.  After each landing the query processes
    what arrived before the next batch lands.  Each micro-batch stores its
    (bucket, author) post counts, and the mart is rebuilt from those small
    rows.  A batch counts as landed once its inbox folder is committed; the
    stream's checkpoint records what was applied, so a restart resumes at
    the first batch not applied, and a batch delivered again adds nothing.
    """
    batches = sorted(str(r[0]) for r in posts.select("ingest_date").distinct().collect())
    inbox = f"{state}/inbox"
    landed = {n for n in list_folder_names(spark, inbox) if hadoop_path_exists(spark, f"{inbox}/{n}/_SUCCESS")}
    pending = [d for d in batches if batch_folder(d) not in landed]
    if stop_after is not None:
        pending = pending[:stop_after]
    if not landed and not pending:
        return empty_mart(spark)
    if not landed:
        land_batch(spark, posts.where(F.col("ingest_date") == F.lit(pending[0]).cast("date")), state,
                   batch_folder(pending[0]))
        pending = pending[1:]
    query = jobs.start_mart_counts(jobs.file_stream(spark, f"{inbox}/*", INBOX_SCHEMA), state, available_now=False)
    try:
        query.processAllAvailable()
        for d in pending:
            land_batch(spark, posts.where(F.col("ingest_date") == F.lit(d).cast("date")), state, batch_folder(d))
            query.processAllAvailable()
    finally:
        query.stop()
    mart = jobs.mart_from_counts(spark, authors, state)
    stored = replace_table(mart, f"{DATABASE}.activity_10min_incremental", f"{state}/mart")
    return stored.orderBy(F.col("trunc_10_minute").asc_nulls_last())


def activity_10min_incremental(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Apply the weekly batches not yet applied and return the stored mart."""
    state = state or new_run_folder(spark, "incremental")
    return incremental_mart(spark, tables.posts(spark, folder), tables.authors(spark, folder), state)
