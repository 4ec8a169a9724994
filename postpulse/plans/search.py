"""Jobs over landed search response pages (``search_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import search
from postpulse.sources import tables


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.search_pages(spark, folder)


def search_pages_scan(spark: SparkSession, folder: str) -> DataFrame:
    """A summary row per landed search page: counts and paging cursor."""
    return search.page_summary(_pages(spark, folder))


def select_search_pages(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET,
                        skip_first_page: bool = False) -> DataFrame:
    """The pages each search takes under the page budget and the end-of-results token."""
    return search.select_search_pages(_pages(spark, folder), budget, skip_first_page)


def search_batch_verdict(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET,
                         skip_first_page: bool = False) -> DataFrame:
    """Per search, whether its taken pages form a loadable batch, and why not."""
    return search.search_batch_verdict(_pages(spark, folder), budget, skip_first_page)


def flatten_page_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post of every landed page."""
    return search.flatten_page_posts(_pages(spark, folder))


def flatten_page_authors(spark: SparkSession, folder: str) -> DataFrame:
    """One row per included author of every landed page."""
    return search.flatten_page_authors(_pages(spark, folder))


def page_author_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Page posts whose author is missing from the page's included authors."""
    return search.page_author_gaps(_pages(spark, folder))


def search_page_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page that breaks an expectation, with the kind of break."""
    return search.search_page_anomalies(_pages(spark, folder))


def query_activity_10min(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET) -> DataFrame:
    """Per searched hashtag and 10-minute bucket, distinct posts landed."""
    return search.query_activity_10min(_pages(spark, folder), budget)


def search_coverage_gaps(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET) -> DataFrame:
    """Per searched hashtag, the periods that no search covered."""
    return search.search_coverage_gaps(_pages(spark, folder), budget)
