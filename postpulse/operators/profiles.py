"""Author profiles over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from postpulse.operators.models import posts_distinct
from postpulse.schemas import POST_KEY

PROFILE = ("name", "username", "description")
#: Stands for the day of a post without a time, which gets the latest profile.
NO_DAY = "9999-12-31"


def profile_history(authors: DataFrame) -> DataFrame:
    """(id, name, username, description, profile_date, valid_from, valid_to): each delivered profile and its days.

    One profile counts a day; of several, the first by its values.  It is valid from its
    delivery until the day before the next.  The first one has no ``valid_from``, as nothing
    older is known, and the last no ``valid_to``.
    """
    first = F.row_number().over(Window.partitionBy("id", "ingest_date").orderBy(*[F.col(c).asc_nulls_last() for c in PROFILE]))
    daily = authors.select("id", *PROFILE, F.col("ingest_date").alias("profile_date"), first.alias("place")).where("place = 1")
    deliveries = Window.partitionBy("id").orderBy("profile_date")
    return daily.select("id", *PROFILE, "profile_date",
                        F.when(F.lag("profile_date").over(deliveries).isNotNull(), F.col("profile_date")).alias("valid_from"),
                        F.date_sub(F.lead("profile_date").over(deliveries), 1).alias("valid_to"))


def posts_with_profile_then(posts: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct post with the profile that its author had on its day, from :func:`profile_history`.

    The profile is looked up once for each author and day.  Posts then meet it by both, so
    the posts of a busy author spread over many tasks.
    """
    dated = posts_distinct(posts).withColumn("day", F.coalesce(F.to_date("created_at"), F.lit(NO_DAY).cast("date")))
    days = dated.where("author_id is not null").select("author_id", "day").distinct()
    valid = ((F.col("author_id") == F.col("id")) & (F.col("valid_from").isNull() | (F.col("day") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to"))))
    profiles = days.join(history, valid).select("author_id", "day", *PROFILE, "profile_date")
    return dated.join(profiles, ["author_id", "day"], "left").select(*POST_KEY, *PROFILE, "profile_date")
