"""Writing the raw and trusted lake zones.

Raw landing writes one day's folder and fails when it exists, so a batch is
landed once.  Promotion replaces whole ``ingest_date`` partitions (dynamic
partition overwrite), so rerunning a day replaces it instead of appending it
twice.  Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postpulse.sources.landed import zone_path

JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "true"}


def day_folder(root: str, entity: str, day) -> str:
    return f"{zone_path(root, entity)}/ingest_date={day}"


def land_day(df: DataFrame, root: str, entity: str, day) -> str:
    """Write one day's records of ``entity`` to the raw zone; fail if that day is already landed."""
    path = day_folder(root, entity, day)
    df.drop("ingest_date").write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
    return path


def replace_day_partitions(df: DataFrame, root: str, entity: str, fmt: str = "json") -> None:
    """Replace the ``ingest_date`` partitions present in ``df``; other days stay untouched.

    A rebalance by day gives each day folder few files while AQE still
    splits a very large day over several tasks.
    """
    (df.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").options(**JSON_OPTIONS).format(fmt).save(zone_path(root, entity)))


def write_compacted_lines(lines: DataFrame, path: str, files_per_day: int = 1) -> None:
    """Rewrite (ingest_date, line) rows as text, at most ``files_per_day`` files per day folder.

    Rows are spread over ``files_per_day`` slots per day by a hash of their
    position; each (day, slot) lands in exactly one task, hence one file.
    """
    slot = F.pmod(F.xxhash64("path", "byte_pos"), F.lit(files_per_day))
    (lines.withColumn("_slot", slot).repartition("ingest_date", "_slot")
     .select("ingest_date", "line")
     .write.mode("overwrite").option("lineSep", "\n").partitionBy("ingest_date").text(path))


def stamp_run_date(df: DataFrame, run_date) -> DataFrame:
    """Label every row of a batch with its run date (one value for the whole run)."""
    return df.withColumn("ingest_date", F.lit(str(run_date)).cast("date"))


def append_history(df: DataFrame, root: str, entity: str) -> None:
    """Append rows to the history unchanged (no replacement: a rerun adds the day again)."""
    df.write.mode("append").partitionBy("ingest_date").options(**JSON_OPTIONS).json(zone_path(root, entity))


def replace_day_lines(lines: DataFrame, root: str, entity: str) -> None:
    """As :func:`replace_day_partitions`, for (ingest_date, line) rows kept as they are, one a line of text."""
    replace_day_partitions(lines.select("ingest_date", F.col("line").alias("value")), root, entity, fmt="text")
