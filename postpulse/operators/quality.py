"""Data-quality reports over delivered posts and authors.

Each report first groups the input on the full version key with a row count,
which a partial aggregate shrinks map-side; every later step works on those
grouped rows, and Spark reuses the one grouped shuffle across branches.
"""

from pyspark.sql import DataFrame, functions as F

from postpulse.operators.models import known_author_ids, posts_distinct
from postpulse.schemas import POST_KEY

def _one():
    return F.lit(1)


def _sum_where(cond):
    return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")


def ingest_batch_summary(posts: DataFrame) -> DataFrame:
    """Per ingest_date: rows, distinct posts, distinct ids, rows lacking author or time, new ids.

    ``n_new`` counts ids that no earlier batch delivered, so summed over
    batches it equals the number of distinct ids.
    """
    grouped = posts.groupBy("ingest_date", *POST_KEY).agg(F.count(_one()).alias("_n"))
    per_batch = grouped.groupBy("ingest_date").agg(
        F.sum("_n").alias("n_rows"), F.count(_one()).alias("n_distinct"),
        _sum_where(F.col("author_id").isNull()).alias("n_null_author"),
        _sum_where(F.col("created_at").isNull()).alias("n_null_time"))
    ids = grouped.select("ingest_date", "id").distinct()
    n_ids = ids.groupBy("ingest_date").agg(F.count(_one()).alias("n_ids"))
    n_new = (ids.groupBy("id").agg(F.min("ingest_date").alias("ingest_date"))
             .groupBy("ingest_date").agg(F.count(_one()).alias("n_new")))
    return (per_batch.join(n_ids, "ingest_date").join(n_new, "ingest_date", "left")
            .select("ingest_date", "n_rows", "n_distinct", "n_ids", "n_null_author", "n_null_time",
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")))


def previous_run_cutoff(ingest_date, run_hour: int = 21, days: int = 7):
    """Time of the previous weekly run: ``run_hour``:00 on the day ``days`` before the batch."""
    return (F.date_sub(ingest_date, days).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(run_hour), F.lit(0), F.lit(0)))


def late_arriving_posts(posts: DataFrame) -> DataFrame:
    """Per batch, distinct posts created before the previous weekly run, the oldest, and its lateness in days."""
    late = posts.where(F.col("created_at") < previous_run_cutoff(F.col("ingest_date")))
    per_batch = (late.select("ingest_date", *POST_KEY).distinct()
                 .groupBy("ingest_date").agg(F.count(_one()).alias("n_late"), F.min("created_at").alias("oldest")))
    has_time_of_day = F.col("oldest") != F.to_date("oldest").cast("timestamp_ntz")
    days = F.datediff("ingest_date", F.to_date("oldest")) - F.when(has_time_of_day, 1).otherwise(0)
    return per_batch.select("ingest_date", "n_late", "oldest", days.cast("int").alias("max_days_late"))


def edited_post_versions(posts: DataFrame) -> DataFrame:
    """Ids delivered with two or more (author_id, created_at, text) versions."""
    versions = posts.groupBy(*POST_KEY).agg(F.min("ingest_date").alias("_first"),
                                            F.max("ingest_date").alias("_last"))
    return (versions.groupBy("id").agg(
        F.count(_one()).alias("n_versions"), F.count_distinct("text").alias("n_texts"),
        F.min("_first").alias("first_ingest"), F.max("_last").alias("last_ingest"))
        .where(F.col("n_versions") >= 2))


def author_profile_changes(authors: DataFrame) -> DataFrame:
    """Authors delivered with two or more (name, username, description) versions."""
    versions = authors.groupBy("id", "name", "username", "description").agg(
        F.count(_one()).alias("_n"), F.min("ingest_date").alias("_first"), F.max("ingest_date").alias("_last"))
    return (versions.groupBy("id").agg(
        F.count(_one()).alias("n_versions"), F.sum("_n").alias("n_deliveries"),
        F.min("_first").alias("first_ingest"), F.max("_last").alias("last_ingest"),
        (F.count_distinct("username") > 1).alias("username_changed"))
        .where(F.col("n_versions") >= 2))


def posts_unknown_author(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Author ids referenced by posts but never delivered as authors, with their distinct posts.

    Posts are aggregated per author id before the anti join, so the join
    sees one row per referenced author.
    """
    per_author = (posts_distinct(posts).where(F.col("author_id").isNotNull())
                  .groupBy("author_id").agg(F.count(_one()).alias("n_posts"),
                                            F.min("created_at").alias("first_seen"),
                                            F.max("created_at").alias("last_seen")))
    known = known_author_ids(authors)
    return per_author.join(known, per_author["author_id"] == known["_known_id"], "left_anti")


def author_handle_history(authors: DataFrame) -> DataFrame:
    """One row per (author id, username) ever delivered: first and last delivery carrying it, and how many.

    A partial aggregate per (id, username) keeps an author delivered in
    every batch cheap; the result is what a handle audit or a rename
    lookup needs.
    """
    return authors.groupBy("id", "username").agg(
        F.min("ingest_date").alias("first_ingest"), F.max("ingest_date").alias("last_ingest"),
        F.count(_one()).alias("n_deliveries"))
