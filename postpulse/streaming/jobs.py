"""Streaming versions of the lake and warehouse steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from postpulse.functions.time import bucket_start
from postpulse.operators import landed, models
from postpulse.schemas import AUTHOR_COLUMNS, POST_KEY


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``folder`` matching ``glob``, oldest first, with a declared schema.

    A match may also be a folder of part files.  Files count however old they
    are; by default Spark passes over those a week older than the newest.
    """
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{folder}/{glob}")


def run_available(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Process everything landed so far into a file sink, exactly once, then stop."""
    writer = (stream.writeStream.format(fmt).outputMode("append").option("path", sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination()


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Drop repeated (id, author_id, created_at, text) rows however late they arrive.

    No watermark: a repeat weeks later must still be dropped, so the state
    keeps every distinct key (RocksDB state store, spilled to disk).
    """
    return posts.select(*POST_KEY).dropDuplicates(list(POST_KEY))


def posts_distinct_stream(spark: SparkSession, posts: DataFrame, base: str) -> DataFrame:
    run_available(distinct_posts(posts), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*POST_KEY)


def authors_dedup_stream(spark: SparkSession, authors: DataFrame, base: str) -> DataFrame:
    """Emit the first delivered row of each author id once; the state keeps the ids seen."""
    run_available(authors.select(*AUTHOR_COLUMNS).dropDuplicates(["id"]), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select(*AUTHOR_COLUMNS)


def flatten_pages_stream(spark: SparkSession, pages: DataFrame, base: str) -> DataFrame:
    """Flatten arriving pages into posts; a page fetched twice counts once (earliest fetch wins).

    Each distinct fetch is flattened once, one without posts to a single row
    without a position, as it too can be the earliest; the result keeps, per page, the
    rows of its earliest fetch, so a copy arriving late with an earlier
    fetch time still wins without rewriting the sink.
    """
    fetches = pages.dropDuplicates(["search_id", "page_no", "fetched_at"])
    rows = fetches.select("search_id", "page_no", "fetched_at", F.posexplode_outer("data").alias("position", "p")).select(
        "search_id", "page_no", "fetched_at", "position", "p.id", "p.author_id", "p.created_at", "p.text")
    run_available(rows, f"{base}/out", f"{base}/checkpoint")
    out = spark.read.parquet(f"{base}/out")
    first = out.groupBy("search_id", "page_no").agg(F.min("fetched_at").alias("first_fetch"))
    return out.join(first, ["search_id", "page_no"]).where("position is not null and fetched_at <=> first_fetch").select(
        "search_id", "page_no", "position", "id", "author_id", "created_at", "text")


def promote_landed_stream(spark: SparkSession, lines: DataFrame, base: str) -> DataFrame:
    """Stream landed post lines into the trusted history (by day); quarantine lines that do not parse."""
    posts = landed.parse_lines(landed.entity_lines(lines, "posts"), landed.POST_FIELDS)
    good = posts.where("_ok").select(*[F.col("_j")[c].alias(c) for c in ("id", "author_id", "created_at", "text")],
                                     "ingest_date")
    bad = posts.where(~F.col("_ok")).select("path", "byte_pos", "line", "ingest_date")
    run_available(good, f"{base}/trusted/posts", f"{base}/checkpoints/trusted", "json", ["ingest_date"])
    run_available(bad, f"{base}/quarantine/posts", f"{base}/checkpoints/quarantine", "json", ["ingest_date"])
    schema = "id string, author_id string, created_at string, text string, ingest_date date"
    return spark.read.schema(schema).json(f"{base}/trusted/posts").select(
        "ingest_date", "id", "author_id", "created_at", "text")


def start_mart_counts(posts: DataFrame, base: str, available_now: bool = True):
    """Start the stream that drops repeated posts and writes per-micro-batch (bucket, author) counts.

    Each micro-batch writes its counts under its batch id, replacing any
    earlier attempt of the same batch, so a replay after a failure writes
    the same counts.  Returns the running query.
    """
    deltas = f"{base}/deltas"

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        (batch.select(bucket_start("created_at", 10).alias("bucket"), "author_id")
         .groupBy("bucket", "author_id").agg(F.count(F.lit(1)).alias("n_posts"))
         .write.mode("overwrite").parquet(f"{deltas}/batch_id={batch_id}"))

    writer = distinct_posts(posts).writeStream.foreachBatch(write_counts).option("checkpointLocation",
                                                                                 f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def mart_from_counts(spark: SparkSession, authors: DataFrame, base: str) -> DataFrame:
    """The 10-minute mart from the stored per-micro-batch counts (running totals need a global order)."""
    counts = spark.read.parquet(f"{base}/deltas")
    known = models.known_author_ids(authors)
    pairs = (counts.groupBy("bucket", "author_id").agg(F.sum("n_posts").alias("n_posts"))
             .join(known, F.col("author_id") == known["_known_id"], "left"))
    per_bucket = pairs.groupBy("bucket").agg(
        F.sum("n_posts").cast("long").alias("count_tweets"),
        F.count("_known_id").alias("count_users")).withColumnRenamed("bucket", "trunc_10_minute")
    return models.running_totals(per_bucket, "trunc_10_minute")


def activity_10min_stream(spark: SparkSession, posts: DataFrame, authors: DataFrame, base: str) -> DataFrame:
    """Keep the 10-minute mart current as posts arrive.

    The stream drops repeated posts (keyed state) and stores small count
    rows per micro-batch; the mart is then rebuilt from those rows.
    """
    start_mart_counts(posts, base).awaitTermination()
    return mart_from_counts(spark, authors, base)
