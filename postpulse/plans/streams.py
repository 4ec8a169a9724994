"""Streaming jobs over table files landing in a folder.

Each job streams the ``<name>.parquet`` files of ``folder``; new files added
later are picked up by the next run, which resumes from the checkpoint under
``base``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import new_run_folder
from postpulse.sources import tables
from postpulse.streaming import jobs
from postpulse.plans.marts import store_mart


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return jobs.file_stream(spark, folder, tables.TABLE_SCHEMAS[name], glob=f"{name}*.parquet")


def posts_distinct_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Distinct posts of the posts files landed so far, kept exactly once across runs."""
    base = base or new_run_folder(spark, "stream")
    return jobs.posts_distinct_stream(spark, _stream(spark, folder, "posts"), base)


def authors_dedup_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """One delivered row per author id over the authors files landed so far."""
    base = base or new_run_folder(spark, "stream")
    return jobs.authors_dedup_stream(spark, _stream(spark, folder, "authors"), base)


def flatten_pages_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Posts of the search-page files landed so far, each page counted once."""
    base = base or new_run_folder(spark, "stream")
    return jobs.flatten_pages_stream(spark, _stream(spark, folder, "search_pages"), base)


def promote_landed_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Promote newly landed post lines into the trusted history, quarantining bad lines."""
    base = base or new_run_folder(spark, "stream")
    return jobs.promote_landed_stream(spark, _stream(spark, folder, "landed_records"), base)


def activity_10min_stream(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The 10-minute mart kept current from the posts files landed so far."""
    base = base or new_run_folder(spark, "stream")
    mart = jobs.activity_10min_stream(spark, _stream(spark, folder, "posts"), tables.authors(spark, folder), base)
    return store_mart(spark, mart, "activity_10min_stream", "trunc_10_minute", root=f"{base}/warehouse")
