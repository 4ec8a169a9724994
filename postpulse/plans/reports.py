"""Report jobs over the ``posts`` and ``authors`` tables: data quality,
hashtags and approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import approx, hashtags, mentions, profiles, quality, trends
from postpulse.session import new_run_folder
from postpulse.sources import tables

DEFAULT_TAG = "EmberCrown"


def ingest_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly batch: rows, repeats, distinct posts and ids, rows lacking author or time, new ids."""
    return quality.ingest_batch_summary(tables.posts(spark, folder))


def late_arriving_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, posts created before the previous weekly run, which change reported buckets."""
    return quality.late_arriving_posts(tables.posts(spark, folder))


def edited_post_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids delivered in more than one version."""
    return quality.edited_post_versions(tables.posts(spark, folder))


def author_profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Authors whose delivered profile changed."""
    return quality.author_profile_changes(tables.authors(spark, folder))


def posts_unknown_author(spark: SparkSession, folder: str) -> DataFrame:
    """Author ids referenced by posts but never delivered as authors."""
    return quality.posts_unknown_author(tables.posts(spark, folder), tables.authors(spark, folder))


def filter_hashtag(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Post rows carrying a hashtag as a whole tag."""
    return hashtags.filter_hashtag(tables.posts(spark, folder), tag)


def newest_tag_posts(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG,
                     n: int = hashtags.SEARCH_CAP) -> DataFrame:
    """The newest distinct posts carrying a hashtag, capped as a search would be."""
    return hashtags.newest_tag_posts(tables.posts(spark, folder), tag, n)


def authors_of_tag_posts(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Delivered authors of the posts carrying a hashtag, with their post counts."""
    return hashtags.authors_of_tag_posts(tables.posts(spark, folder), tables.authors(spark, folder), tag)


def distinct_authors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct authors per weekly batch."""
    return approx.distinct_authors_approx(tables.posts(spark, folder))


def activity_10min_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The 10-minute mart with estimated distinct author counts."""
    return approx.activity_10min_approx(tables.posts(spark, folder), tables.authors(spark, folder))


def top_authors_approx(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Heavy-hitter authors by post rows, from mergeable summaries."""
    return approx.top_authors_approx(tables.posts(spark, folder), k)


def hashtag_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct posts per UTC day and lower-cased hashtag."""
    return hashtags.hashtag_daily_counts(tables.posts(spark, folder))


def author_handle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every (author id, username) delivered, with first and last delivery."""
    return quality.author_handle_history(tables.authors(spark, folder))


def title_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue title that people post about: the posts that name it, their authors, first and last time."""
    return mentions.title_mentions(tables.titles(spark, folder), tables.posts(spark, folder))


def activity_peaks(spark: SparkSession, folder: str, factor: float = 3, min_posts: int = 3) -> DataFrame:
    """Periods in which people suddenly posted much more than in the day before."""
    return trends.activity_peaks(tables.posts(spark, folder), factor, min_posts)


def weekly_rising_words(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Per week, the words whose share of posts rose most since the week before."""
    return trends.weekly_rising_words(tables.posts(spark, folder), n)


def posts_with_profile_then(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Store the history of author profiles, and show every post with the profile its author had at the time."""
    path = f"{base or new_run_folder(spark, 'profiles')}/profile_history"
    profiles.profile_history(tables.authors(spark, folder)).write.mode("overwrite").parquet(path)
    return profiles.posts_with_profile_then(tables.posts(spark, folder), spark.read.parquet(path))
