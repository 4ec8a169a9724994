"""Weekly ingest: landed search pages -> raw zone -> trusted history.

A run validates the pages, selects each search's pages (page budget, end
token), rejects searches with a missing meta or no posts, and lands the posts
and their included authors under the run date.  Landing fails when that day
was already landed and promoted; promotion then replaces the day's trusted partition, so a
rerun never appends a day twice.  A backfill replays every run date, oldest
first, and resumes after a stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from postpulse import schemas
from postpulse.functions.json import CORRUPT
from postpulse.operators import search
from postpulse.session import hadoop_path_exists, new_run_folder
from postpulse.sinks.lake import replace_day_partitions
from postpulse.sources import tables
from postpulse.sources.landed import read_zone

ENTITY_SCHEMAS = {"posts": schemas.LAKE_POST, "authors": schemas.LAKE_AUTHOR}


def promote_days(spark: SparkSession, raw_root: str, trusted_root: str, entity: str, days: list) -> None:
    """Copy the raw rows of ``days`` into the trusted history, replacing those days' partitions.

    Damaged lines go to ``<trusted_root>-quarantine`` in the same layout, as ``line`` with their ``_source_file``.
    """
    if not days:
        return
    raw = read_zone(spark, raw_root, entity, ENTITY_SCHEMAS[entity], keep_bad=True)
    raw = raw.where(F.col("ingest_date").isin([str(d) for d in days]))
    replace_day_partitions(raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT, "_source_file"), trusted_root, entity)
    replace_day_partitions(raw.where(F.col(CORRUPT).isNotNull()).withColumnRenamed(CORRUPT, "line"), f"{trusted_root}-quarantine", entity)


def read_trusted(spark: SparkSession, trusted_root: str, entity: str) -> DataFrame:
    cols = [f.name for f in ENTITY_SCHEMAS[entity].fields]
    return read_zone(spark, trusted_root, entity, ENTITY_SCHEMAS[entity]).select(*cols, "ingest_date")


def stage_accepted_pages(spark: SparkSession, pages: DataFrame, path: str, budget: int = search.DEFAULT_BUDGET,
                         skip_first_page: bool = False, done: set = frozenset()) -> DataFrame:
    """Select the pages once, but for run dates in ``done``, and keep them in ``path``.

    Posts and authors are flattened from this copy.

    The written copy also cuts the lineage, so a lost executor later on does
    not rerun the selection shuffle.
    """
    accepted = search.accepted_pages(pages, budget, skip_first_page)
    accepted.where(~F.coalesce(F.col("ingest_date").cast("string").isin(list(done)), F.lit(False))).write.partitionBy("ingest_date").parquet(path)
    return spark.read.schema(accepted.schema).parquet(path)


def land_and_promote(spark: SparkSession, accepted: DataFrame, base: str, days: list) -> None:
    """Land and promote the posts and authors of selected pages, all ``days`` in one write, then log the days."""
    for entity, rows in (("posts", search.posts_of_pages(accepted)), ("authors", search.authors_of_pages(accepted))):
        replace_day_partitions(rows, f"{base}/raw", entity)
        promote_days(spark, f"{base}/raw", f"{base}/trusted", entity, days)
    log_promoted(spark, f"{base}/progress", days)


def ingest_pending(spark: SparkSession, pages: DataFrame, base: str, budget: int = search.DEFAULT_BUDGET) -> str:
    """Land and promote the run dates that are not yet in the log of promoted days; return the trusted zone."""
    done = promoted_days(spark, f"{base}/progress")
    accepted = stage_accepted_pages(spark, pages, f"{base}/staged/{uuid.uuid4().hex}", budget, done=done)
    land_and_promote(spark, accepted, base, [r[0] for r in accepted.select("ingest_date").distinct().collect()])
    return f"{base}/trusted"


def run_weekly_ingest(spark: SparkSession, pages: DataFrame, base: str, budget: int = search.DEFAULT_BUDGET,
                      skip_first_page: bool = False) -> dict:
    """Validate, select, land and promote one or more run dates of search pages under ``base``.

    Writes ``base/reports/anomalies`` and ``base/reports/rejected`` before
    landing anything, then ``base/raw`` and ``base/trusted``.  Fails before
    landing when one of the run dates is already in the log of promoted days;
    a run date that a stopped run left half landed is landed again in full.
    """
    search.search_page_anomalies(pages).write.mode("overwrite").json(f"{base}/reports/anomalies")
    verdicts = search.search_verdicts(pages, budget, skip_first_page)
    verdicts.where(F.col("status") != "accepted").write.mode("overwrite").json(f"{base}/reports/rejected")
    raw, trusted = f"{base}/raw", f"{base}/trusted"
    accepted = stage_accepted_pages(spark, pages, f"{base}/staged/{uuid.uuid4().hex}", budget, skip_first_page)
    days = [r[0] for r in accepted.select("ingest_date").distinct().collect()]
    again = promoted_days(spark, f"{base}/progress").intersection(map(str, days))
    if again:
        raise FileExistsError(f"already landed for {sorted(again)}")
    land_and_promote(spark, accepted, base, days)
    return {"raw": raw, "trusted": trusted, "days": sorted(days)}


def ingest_search_batch(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET,
                        skip_first_page: bool = False, base: str | None = None) -> DataFrame:
    """Run the weekly ingest over the landed pages and return the trusted posts."""
    base = base or new_run_folder(spark, "ingest")
    out = run_weekly_ingest(spark, tables.search_pages(spark, folder), base, budget, skip_first_page)
    return read_trusted(spark, out["trusted"], "posts")


def ingest_search_authors(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET,
                          skip_first_page: bool = False, base: str | None = None) -> DataFrame:
    """Run the weekly ingest over the landed pages and return the trusted authors."""
    base = base or new_run_folder(spark, "ingest")
    out = run_weekly_ingest(spark, tables.search_pages(spark, folder), base, budget, skip_first_page)
    return read_trusted(spark, out["trusted"], "authors")


def promoted_days(spark: SparkSession, progress: str) -> set:
    if not hadoop_path_exists(spark, progress):
        return set()
    return {str(r[0]) for r in spark.read.schema("ingest_date date").json(progress).collect()}


def log_promoted(spark: SparkSession, progress: str, days: list) -> None:
    if days:
        spark.createDataFrame([(str(d),) for d in days], "d string").coalesce(1).select(
            F.col("d").cast("date").alias("ingest_date")).write.mode("append").json(progress)


def backfill(spark: SparkSession, pages: DataFrame, base: str, budget: int = search.DEFAULT_BUDGET,
             skip_first_page: bool = False, stop_after: int | None = None) -> dict:
    """Replay the weekly ingest for every run date, oldest first, resuming after a stop.

    The selection runs once over all pages, and the selected pages of run
    dates not yet promoted are staged by run date in a new folder; each run then lands and promotes only its own day
    from the staged pages (a partition-pruned read).  A progress log records promoted days, so a restart skips
    them; a day that is not in the log is landed again in full, as a stopped
    run may have left only part of it.  ``stop_after`` ends after that many
    runs, as a stopped job would.
    """
    raw, trusted, progress = f"{base}/raw", f"{base}/trusted", f"{base}/progress"
    done = promoted_days(spark, progress)
    accepted = stage_accepted_pages(spark, pages, f"{base}/staged/{uuid.uuid4().hex}", budget, skip_first_page, done)
    staged_posts = search.posts_of_pages(accepted)
    staged_authors = search.authors_of_pages(accepted)
    days = sorted(str(r[0]) for r in staged_posts.select("ingest_date").distinct().collect())
    runs = 0
    for day in days:
        if stop_after is not None and runs >= stop_after:
            break
        for entity, staged_df in (("posts", staged_posts), ("authors", staged_authors)):
            replace_day_partitions(staged_df.where(F.col("ingest_date") == F.lit(day).cast("date")), raw, entity)
            promote_days(spark, raw, trusted, entity, [day])
        log_promoted(spark, progress, [day])
        runs += 1
    return {"raw": raw, "trusted": trusted, "days": days}


def backfill_weekly_ingest(spark: SparkSession, folder: str, budget: int = search.DEFAULT_BUDGET,
                           skip_first_page: bool = False, base: str | None = None) -> DataFrame:
    """Replay the weekly ingest for every run date, oldest first, and return the trusted posts."""
    base = base or new_run_folder(spark, "backfill")
    out = backfill(spark, tables.search_pages(spark, folder), base, budget, skip_first_page)
    return read_trusted(spark, out["trusted"], "posts")
