"""What people suddenly post about: busy times and rising words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postpulse.functions.time import bucket_start
from postpulse.operators.models import posts_distinct

BUCKETS_A_DAY = 144
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _bucket_number(bucket: Column) -> Column:
    """10-minute buckets since 1970, so that neighbours differ by one in any time zone."""
    return F.datediff(F.to_date(bucket), F.lit("1970-01-01")) * BUCKETS_A_DAY + F.hour(bucket) * 6 + F.floor(F.minute(bucket) / 10)


def activity_peaks(posts: DataFrame, factor: float = 3, min_posts: int = 3) -> DataFrame:
    """Periods with far more posts than in the day before, such as while an episode airs.

    A 10-minute bucket is busy when it has at least ``min_posts`` distinct posts and more than
    ``factor`` times the average of the 144 buckets before it, empty ones included.  The first
    day of all posts has no such average and no busy bucket.  Busy buckets in a row form a peak.
    Posts are counted per bucket and author first; the windows see one row a bucket.
    """
    pairs = (posts_distinct(posts.where("created_at is not null")).select(bucket_start("created_at", 10).alias("bucket"), "author_id")
             .groupBy("bucket", "author_id").agg(F.count(F.lit(1)).alias("n")))
    buckets = pairs.groupBy("bucket").agg(F.sum("n").alias("n")).withColumn("no", _bucket_number(F.col("bucket")))
    in_order = Window.orderBy("no")
    day_before = F.coalesce(F.sum("n").over(in_order.rangeBetween(-BUCKETS_A_DAY, -1)), F.lit(0))
    earliest = F.min("no").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    busy = (buckets.withColumn("before", day_before).withColumn("earliest", earliest)
            .where((F.col("n") >= min_posts) & (F.col("n") * BUCKETS_A_DAY > F.col("before") * factor) & (F.col("no") - F.col("earliest") >= BUCKETS_A_DAY))
            .withColumn("peak", F.col("no") - F.row_number().over(in_order)).select("bucket", "peak", "n"))
    sizes = busy.groupBy("peak").agg(F.min("bucket").alias("peak_start"), F.max("bucket").alias("last"), F.sum("n").alias("n_posts"),
                                     F.min(F.struct(-F.col("n"), "bucket")).alias("top"))
    authors = pairs.join(busy.select("bucket", "peak"), "bucket").groupBy("peak").agg(F.count_distinct("author_id").alias("n_authors"))
    ten_minutes = F.make_dt_interval(mins=F.lit(10))
    return sizes.join(authors, "peak").select("peak_start", (F.col("last") + ten_minutes).alias("peak_end"), "n_posts", "n_authors",
                                              F.col("top.bucket").alias("top_bucket"))


def week_start(at: Column) -> Column:
    """The Sunday, 21:00, at or before a time: when the weekly run starts."""
    day = F.to_date(at - F.make_dt_interval(hours=F.lit(21)))
    return F.date_sub(day, F.dayofweek(day) - 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(21))


def weekly_rising_words(posts: DataFrame, n: int = 20) -> DataFrame:
    """Per week, the ``n`` words whose share of the distinct posts rose most since the week before.

    Words are compared in lower case and count once a post.  Ties go by the word.  A word's
    weeks follow each other in one small window, so no week is joined with another.
    """
    dated = posts_distinct(posts.where("created_at is not null")).select(week_start(F.col("created_at")).alias("week_start"), "text")
    totals = dated.groupBy("week_start").agg(F.count(F.lit(1)).alias("total"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    counts = (dated.select("week_start", F.explode(words).alias("word")).groupBy("week_start", "word").agg(F.count(F.lit(1)).alias("n_posts")))

    week = F.make_dt_interval(days=F.lit(7))
    before = totals.select((F.col("week_start") + week).alias("week_start"), F.col("total").alias("total_before"))
    weeks = totals.join(before, "week_start", "left").fillna(0, ["total_before"])  # one row a week
    last = Window.partitionBy("word").orderBy("week_start")
    follows = F.lag("week_start").over(last) + week == F.col("week_start")
    rows = counts.withColumn("n_before", F.when(follows, F.lag("n_posts").over(last)).otherwise(0)).join(F.broadcast(weeks), "week_start")

    # The rise times both totals: a whole number, so that equal rises are equal whatever their digits.
    exact = (F.col("n_posts").cast("decimal(19,0)") * F.greatest("total_before", F.lit(1)).cast("decimal(19,0)")
             - F.col("n_before").cast("decimal(19,0)") * F.col("total").cast("decimal(19,0)"))
    rank = F.row_number().over(Window.partitionBy("week_start").orderBy(F.col("exact").desc(), "word"))
    share = F.col("n_posts") / F.col("total")
    rise = share - F.when(F.col("total_before") > 0, F.col("n_before") / F.col("total_before")).otherwise(0.0)
    return (rows.withColumn("exact", exact).where("exact > 0").withColumn("rank_no", rank).where(F.col("rank_no") <= n)
            .select("week_start", "rank_no", "word", "n_posts", share.alias("share"), rise.alias("rise")))
