"""Jobs over the landed JSON lines (``landed_records``): parsing, typing,
profiling, quarantine and history compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postpulse import schemas
from postpulse.operators import landed
from postpulse.session import new_run_folder
from postpulse.sinks.lake import replace_day_lines, write_compacted_lines
from postpulse.sources import tables
from postpulse.sources.landed import zone_lines

DEFAULT_DAY = "2024-03-10"
DEFAULT_MARKER = "raw/2024-05-01"
QUARANTINE_SCHEMA = "path string, byte_pos bigint, line string, reason string, ingest_date date"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.landed_records(spark, folder)


def parse_post_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed post line parsed against the declared post fields, bad lines kept as text."""
    return landed.parse_post_lines(_lines(spark, folder))


def parse_author_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed author line parsed against the declared author fields, bad lines kept as text."""
    return landed.parse_author_lines(_lines(spark, folder))


def raw_day_scan(spark: SparkSession, folder: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The parseable post records of one raw day folder, all files of that day included."""
    return landed.raw_day_scan(_lines(spark, folder), day)


def filter_landed_paths(spark: SparkSession, folder: str, marker: str = DEFAULT_MARKER,
                        name: str = "posts") -> DataFrame:
    """Landed lines of files that sort after a start marker and whose path names an entity."""
    return landed.filter_landed_paths(_lines(spark, folder), marker, name)


def file_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based position of every landed line within its file."""
    return landed.file_row_index(_lines(spark, folder))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Creation-time text of each parseable post line and its UTC timestamp."""
    return landed.parse_created_at(_lines(spark, folder))


def cast_ids_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Id texts of each parseable post line and their exact 64-bit values."""
    return landed.cast_ids_exact(_lines(spark, folder))


def landed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift report: top-level fields carried per entity and day, and how often they are null."""
    return landed.landed_field_profile(_lines(spark, folder))


def relanded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files landed twice under a second name, with the original they repeat."""
    return landed.relanded_files(_lines(spark, folder))


def write_quarantine(bad: DataFrame, path: str) -> DataFrame:
    """Write bad lines with their reasons to ``path`` (by day) and read them back."""
    bad.write.mode("overwrite").partitionBy("ingest_date").json(path)
    spark = bad.sparkSession
    return (spark.read.schema(QUARANTINE_SCHEMA).json(path)
            .select("path", "byte_pos", "ingest_date", "line", "reason"))


def quarantine_bad_records(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """List lines that cannot be loaded, writing them to ``<base>/quarantine`` beside the history."""
    base = base or new_run_folder(spark, "lake")
    return write_quarantine(landed.bad_records(_lines(spark, folder)), f"{base}/quarantine")


def compact_trusted_files(spark: SparkSession, folder: str, files_per_day: int = 1,
                          base: str | None = None) -> DataFrame:
    """Rewrite the line history with at most ``files_per_day`` files per day; return it read back."""
    base = base or new_run_folder(spark, "lake")
    path = f"{base}/history"
    write_compacted_lines(_lines(spark, folder), path, files_per_day)
    back = spark.read.option("lineSep", "\n").text(path)
    return back.select(F.col("ingest_date").cast("date").alias("ingest_date"), F.col("value").alias("line"))


def set_aside(lines: DataFrame, base: str, entity: str) -> None:
    """Write the damaged ones of ``lines`` to ``<base>/quarantine/<entity>``, and how many there are a day to ``<base>/damaged/<entity>``."""
    bad = write_quarantine(landed.damaged_lines(lines), f"{base}/quarantine/{entity}")
    bad.groupBy("ingest_date").count().coalesce(1).write.mode("overwrite").json(f"{base}/damaged/{entity}")


def scan_history(spark: SparkSession, history: str, entity: str, first_day: str | None, last_day: str | None, base: str) -> DataFrame:
    """An entity's records from a range of days of the stored history, fields as text.

    Other days are not read.  Damaged lines are set aside under ``base`` and counted.
    """
    lines = zone_lines(spark, history, entity, first_day, last_day)
    set_aside(lines, base, entity)
    return landed.good_records(lines, entity).select(*[f.name for f in landed.LAKE_FIELDS[entity]], "ingest_date")


def trusted_history_scan(spark: SparkSession, folder: str, entity: str = "posts", first_day: str | None = "2024-03-10",
                         last_day: str | None = "2024-06-23", base: str | None = None) -> DataFrame:
    """Store the landed lines by entity and day, then read one entity's records for a range of days only."""
    base = base or new_run_folder(spark, "lake")
    replace_day_lines(landed.entity_lines(_lines(spark, folder), entity), f"{base}/history", entity)
    return scan_history(spark, f"{base}/history", entity, first_day, last_day, base)


#: Fields whose type is known; all others are kept as text.
UNITED_FIELDS = {"posts": schemas.POST_LINE_FIELDS, "authors": schemas.LAKE_AUTHOR}


def union_by_name(spark: SparkSession, folder: str, entity: str = "posts", base: str | None = None) -> DataFrame:
    """All records of an entity in one table, old and new files alike, with every field that any file has."""
    lines = landed.entity_lines(_lines(spark, folder), entity)
    set_aside(lines, base or new_run_folder(spark, "lake"), entity)
    return landed.united_records(lines, UNITED_FIELDS[entity])
