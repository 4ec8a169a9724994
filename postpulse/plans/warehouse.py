"""Lake-to-warehouse loads and the warehouse refresh.

Each load parses the whole landed history of an entity with a declared
schema, quarantines lines that cannot be loaded, and stages the typed rows in
a fresh folder.  Only after the staged rows pass validation is the warehouse
table replaced from them, so a failed or invalid load leaves the previous
table in place, and rerunning after a failure at any step is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from postpulse.functions.ids import exact_long, is_decimal_id
from postpulse.functions.time import parse_iso_timestamp
from postpulse.operators import landed, models
from postpulse.plans.lake import write_quarantine
from postpulse.plans.marts import DATABASE, expose_model_views, store_mart
from postpulse.plans.views import publish_views
from postpulse.session import new_run_folder
from postpulse.sinks.catalog import point_table, replace_views
from postpulse.sources import tables
from postpulse.sources.landed import zone_lines


TYPED_COLUMNS = {
    "posts": ("id", "author_id", "created_at", "text", "ingest_date"),
    "authors": ("id", "name", "username", "description", "ingest_date"),
}


#: A load with a greater share of lines that do not parse is refused.
MAX_BAD_SHARE = 0.5


class InvalidLoad(ValueError):
    """Staged rows failed validation; the warehouse table was left unchanged."""


class EmptyLoad(InvalidLoad):
    """No line had a valid id; the warehouse table was left unchanged."""


def _typed_columns(entity: str):
    j = F.col("_j")
    if entity == "posts":
        return [exact_long(j["id"]).alias("id"), exact_long(j["author_id"]).alias("author_id"),
                parse_iso_timestamp(j["created_at"]).alias("created_at"), j["text"].alias("text")]
    return [exact_long(j["id"]).alias("id"), j["name"].alias("name"), j["username"].alias("username"),
            j["description"].alias("description")]


def stage_and_replace(spark: SparkSession, lines: DataFrame, entity: str, run: str,
                      max_bad_share: float = MAX_BAD_SHARE, keep_if_empty: bool = True) -> DataFrame:
    """Parse an entity's landed lines once, stage them, validate, then point the warehouse table at them.

    The staged copy under ``run`` keeps loadable and other lines in folders of
    their own, so the table needs no second copy and quarantine no second
    parse.  A load is refused when no line has a valid id, when more than
    ``max_bad_share`` of the lines do not parse, or when an id lost its exact
    value.  Without ``keep_if_empty`` a load without valid ids empties the table.  Returns the staged typed rows, which later reloads never overwrite.
    """
    fields = landed.POST_FIELDS if entity == "posts" else landed.AUTHOR_FIELDS
    staged_path = f"{run}/staged/{entity}"
    staged = landed.parse_lines(lines, fields).select(
        "path", "byte_pos", "ingest_date", F.col("_ok").alias("loadable"), F.when(~F.col("_ok"), F.col("line")).alias("bad_line"),
        is_decimal_id(F.col("_j")["id"]).alias("id_ok"), *_typed_columns(entity))
    staged.write.mode("errorifexists").partitionBy("loadable").parquet(staged_path)
    schema, staged = staged.schema, spark.read.schema(staged.schema).parquet(staged_path)
    bad = staged.where(~F.col("loadable")).select("path", "byte_pos", "ingest_date", F.col("bad_line").alias("line"),
                                                  F.lit("unparseable").alias("reason"))
    write_quarantine(bad, f"{run}/quarantine/{entity}")
    check = staged.agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("loadable")).alias("bad"),
                       F.count_if(F.col("loadable") & F.col("id_ok")).alias("id_texts"),
                       F.count_if(F.col("loadable") & F.col("id").isNotNull()).alias("ids")).first()
    columns = T.StructType([schema[c] for c in TYPED_COLUMNS[entity]])
    if not check.ids and not keep_if_empty:
        spark.createDataFrame([], columns).write.mode("append").parquet(f"{staged_path}/loadable=true")
    elif not check.ids:
        raise EmptyLoad(f"{entity}: no landed line has a valid id; the table stays as it is")
    if check.bad > max_bad_share * check.lines or check.id_texts != check.ids:
        raise InvalidLoad(f"{entity}: {check.bad} of {check.lines} lines do not parse, "
                          f"{check.ids} exact ids for {check.id_texts} id texts; the table stays as it is")
    point_table(spark, f"{DATABASE}.{entity}", f"{staged_path}/loadable=true", columns)
    return spark.read.schema(columns).parquet(f"{staged_path}/loadable=true")


def load_posts(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Replace the warehouse posts table from landed lines (validated first)."""
    return stage_and_replace(spark, landed.entity_lines(lines, "posts"), "posts", run)


def load_authors(spark: SparkSession, lines: DataFrame, run: str) -> DataFrame:
    """Replace the warehouse authors table from landed lines (validated first)."""
    return stage_and_replace(spark, landed.entity_lines(lines, "authors"), "authors", run)


def load_trusted_posts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Reload the warehouse posts table from the whole landed post history."""
    run = run or new_run_folder(spark, "warehouse")
    lines = tables.landed_records(spark, folder)
    posts = load_posts(spark, lines, run)
    if spark.catalog.tableExists(f"{DATABASE}.authors"):
        expose_model_views(posts, spark.table(f"{DATABASE}.authors"))
    return posts.select("id", "author_id", "created_at", "text", "ingest_date")


def load_trusted_authors(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Reload the warehouse authors table from the whole landed author history."""
    run = run or new_run_folder(spark, "warehouse")
    authors = load_authors(spark, tables.landed_records(spark, folder), run)
    if spark.catalog.tableExists(f"{DATABASE}.posts"):
        expose_model_views(spark.table(f"{DATABASE}.posts"), authors)
    return authors.select("id", "name", "username", "description", "ingest_date")


def refresh_warehouse(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Reload posts and authors from the lake, recreate the model views, store the 10-minute mart."""
    run = run or new_run_folder(spark, "warehouse")
    lines = tables.landed_records(spark, folder)
    posts = load_posts(spark, lines, run)
    authors = load_authors(spark, lines, run)
    expose_model_views(posts, authors)
    publish_views(spark)
    return store_mart(spark, models.activity_10min(posts, authors), "activity_10min_refreshed", "trunc_10_minute")


def refresh_from_trusted(spark: SparkSession, trusted_root: str, run: str | None = None, keep_if_empty: bool = True) -> DataFrame:
    """As :func:`refresh_warehouse`, from the trusted zone that the weekly ingest writes."""
    run = run or new_run_folder(spark, "warehouse")
    posts, authors = (stage_and_replace(spark, zone_lines(spark, trusted_root, e), e, run, keep_if_empty=keep_if_empty)
                      for e in ("posts", "authors"))
    expose_model_views(posts, authors)
    publish_views(spark)
    return store_mart(spark, models.activity_10min(posts, authors), "activity_10min_refreshed", "trunc_10_minute")
