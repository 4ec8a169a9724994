"""The whole weekly run: landed search pages -> lake -> warehouse tables -> views and mart.

The lake keeps a log of the run dates that it holds in full, so a run after a stop, or a
rerun, goes on with the others.  The warehouse is then reloaded from all of the lake,
which gives the same tables however often it is done.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.operators import models, search
from postpulse.plans import ingest
from postpulse.plans.history import empty_mart
from postpulse.plans.marts import expose_model_views, store_mart
from postpulse.plans.views import publish_views
from postpulse.plans.warehouse import EmptyLoad, stage_and_replace
from postpulse.session import new_run_folder
from postpulse.sources import tables
from postpulse.sources.landed import zone_lines

log = logging.getLogger(__name__)


def report_rejected(pages: DataFrame, path: str, budget: int) -> None:
    """Write the searches that are not loaded, with the reason as ``status``, replacing the reports of the same run dates."""
    rejected = search.search_verdicts(pages, budget).where("status <> 'accepted'")
    (rejected.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").json(path))


def load_warehouse(spark: SparkSession, trusted: str, run: str) -> DataFrame:
    """Reload the warehouse tables from the trusted files, then the views and the stored mart.

    An entity without any valid row keeps its old table, but the old rows do not enter the mart.
    Without posts the stored mart stays as well, and the result is empty.
    """
    loaded = {"posts": spark.createDataFrame([], schemas.POSTS), "authors": spark.createDataFrame([], schemas.AUTHORS)}
    for entity in loaded:
        try:
            loaded[entity] = stage_and_replace(spark, zone_lines(spark, trusted, entity), entity, run)
        except EmptyLoad as refused:
            log.warning("%s", refused)
            if entity == "posts":
                return empty_mart(spark)
    expose_model_views(loaded["posts"], loaded["authors"])
    if all(spark.catalog.tableExists(f"postpulse.{entity}") for entity in loaded):
        publish_views(spark)
    return store_mart(spark, models.activity_10min(loaded["posts"], loaded["authors"]), "activity_10min_weekly", "trunc_10_minute")


def weekly_run(spark: SparkSession, pages: DataFrame, base: str, budget: int = search.DEFAULT_BUDGET) -> DataFrame:
    """Take landed search pages of any run dates through the lake under ``base`` into the warehouse; return the mart.

    ``base/reports/rejected`` lists the searches that were not loaded.
    """
    report_rejected(pages, f"{base}/reports/rejected", budget)
    trusted = ingest.ingest_pending(spark, pages, base, budget)
    return load_warehouse(spark, trusted, f"{base}/warehouse/{uuid.uuid4().hex}")


def search_pages_to_mart(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET, base: str | None = None) -> DataFrame:
    """Run the weekly job over all landed pages and return the stored 10-minute mart."""
    return weekly_run(spark, tables.search_pages(spark, folder), base or new_run_folder(spark, "weekly_run"), budget)
