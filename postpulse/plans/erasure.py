"""Erasing an author: from the stored history, the quarantine, the warehouse tables and the mart.

Only the days that hold lines of the author are rewritten.  The lines that stay are first
copied to a folder of the erasure; only a complete copy replaces the days.  After a stop the
next erasure starts by finishing the one before from its copy, so no other line is lost.
No other job may write to the history meanwhile.

Earlier versions of the warehouse tables are no longer in use, but their files remain until
the storage's own retention rules remove them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postpulse.functions.ids import exact_long
from postpulse.functions.json import is_one_object, parse_object
from postpulse.operators import landed
from postpulse.plans.warehouse import refresh_from_trusted
from postpulse.session import hadoop_path_exists, list_folder_names, new_run_folder
from postpulse.sinks.lake import day_folder, replace_day_lines
from postpulse.sources import tables
from postpulse.sources.landed import zone_lines

ENTITIES = ("posts", "authors")
OWNER_FIELD = {"posts": "author_id", "authors": "id"}
BUSIEST_AUTHOR = 3141592653


def belongs_to(author_id: int, entity: str) -> Column:
    """True for a line whose author is ``author_id``; the id may be a JSON string or number."""
    field = OWNER_FIELD[entity]
    owner = exact_long(parse_object("line", landed.LAKE_FIELDS[entity])[field])
    # Most lines lack the digits, written as such or escaped, and need no parsing.
    may_hold = F.col("line").contains(str(author_id)) | F.col("line").contains("\\u")
    return may_hold & F.coalesce(owner == author_id, F.lit(False))


def mentions_id(author_id: int) -> Column:
    """True for a damaged line that holds the id as a whole number."""
    return F.col("line").rlike(rf"(?<![0-9]){author_id}(?![0-9])")


def store_history(lines: DataFrame, base: str) -> None:
    """Store landed lines by entity and day: complete JSON objects under ``history``, others under ``quarantine``."""
    for entity in ENTITIES:
        of_entity = landed.entity_lines(lines, entity)
        replace_day_lines(of_entity.where(is_one_object("line")), f"{base}/history", entity)
        replace_day_lines(of_entity.where(~is_one_object("line")), f"{base}/quarantine", entity)


def copy_kept_lines(spark: SparkSession, base: str, zone: str, entity: str, erased: Column, copy: str) -> None:
    """Copy what stays of the days that hold ``erased`` lines, with one row a day that tells how many go."""
    lines = zone_lines(spark, f"{base}/{zone}", entity)
    days = lines.groupBy("ingest_date").agg(F.count_if(erased).alias("n_erased")).where("n_erased > 0").collect()
    touched = lines.where(F.col("ingest_date").isin([r["ingest_date"] for r in days]))  # other days are not read again
    counts = spark.createDataFrame(days, "ingest_date date, n_erased bigint").withColumn("line", F.lit(None).cast("string"))
    kept = touched.where(~erased).select("ingest_date", F.lit(None).cast("bigint").alias("n_erased"), "line")
    kept.unionByName(counts).write.mode("overwrite").parquet(copy)


def replace_days(spark: SparkSession, base: str, zone: str, entity: str, copy: str, report: str) -> None:
    """Put the kept lines in place of their days, report the numbers of erased lines, then empty the copy."""
    kept = spark.read.parquet(copy)
    counts = kept.where("n_erased is not null").select("ingest_date", "n_erased")
    counts.coalesce(1).write.mode("overwrite").json(report)
    lines = kept.where("line is not null")
    replace_day_lines(lines, f"{base}/{zone}", entity)
    left = {r[0] for r in lines.select("ingest_date").distinct().collect()}
    nothing = spark.createDataFrame([], "value string")
    for day in counts.collect():  # a day with nothing left is replaced by an empty file
        if day["ingest_date"] not in left:
            nothing.write.mode("overwrite").text(day_folder(f"{base}/{zone}", entity, day["ingest_date"]))
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(copy)


def finish_erasures(spark: SparkSession, base: str) -> None:
    """Replace the days of every complete copy, also those that a stopped run left."""
    for run in sorted(list_folder_names(spark, f"{base}/erasures")):
        for zone in ("history", "quarantine"):
            for entity in ENTITIES:
                folder = f"{base}/erasures/{run}/{zone}/{entity}"
                if hadoop_path_exists(spark, f"{folder}/kept/_SUCCESS") and not hadoop_path_exists(spark, f"{folder}/done"):
                    replace_days(spark, base, zone, entity, f"{folder}/kept", f"{folder}/erased")
                    spark.createDataFrame([], "value string").write.text(f"{folder}/done")


def erase_from_history(spark: SparkSession, base: str, author_id: int) -> str:
    """Take an author's lines out of the history and the quarantine under ``base``.

    Returns the folder of the erasure; ``<zone>/<entity>/erased`` in it lists the lines erased per day.
    """
    finish_erasures(spark, base)
    run = f"{base}/erasures/{uuid.uuid4().hex}"
    for entity in ENTITIES:
        copy_kept_lines(spark, base, "history", entity, belongs_to(author_id, entity), f"{run}/history/{entity}/kept")
        copy_kept_lines(spark, base, "quarantine", entity, mentions_id(author_id), f"{run}/quarantine/{entity}/kept")
    finish_erasures(spark, base)
    return run


def erase_author(spark: SparkSession, folder: str, author_id: int = BUSIEST_AUTHOR, base: str | None = None) -> DataFrame:
    """Store the landed lines as history, erase one author everywhere, and return the history that remains."""
    base = base or new_run_folder(spark, "erasure")
    store_history(tables.landed_records(spark, folder), base)
    erase_from_history(spark, base, author_id)
    refresh_from_trusted(spark, f"{base}/history", f"{base}/warehouse/{uuid.uuid4().hex}", keep_if_empty=False)
    kept = [zone_lines(spark, f"{base}/history", e).select(F.lit(e).alias("entity"), "ingest_date", "line") for e in ENTITIES]
    return kept[0].unionByName(kept[1])
