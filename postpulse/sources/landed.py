"""Reading the raw and trusted lake zones.

Zones are JSON-lines folders partitioned as ``<root>/<entity>/ingest_date=<day>/``,
so a one-day read prunes to that folder.  Reads always use a declared schema;
a ``_corrupt_record`` column keeps lines that do not parse, and
``_metadata.file_path`` names the file each row came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from postpulse.functions.json import CORRUPT
from postpulse.schemas import LANDED_LINE
from postpulse.session import hadoop_path_exists


def zone_path(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}"


def read_zone(spark: SparkSession, root: str, entity: str, schema: T.StructType,
              day: str | None = None, keep_bad: bool = False) -> DataFrame:
    """Read an entity's JSON lines with ``schema`` (plus ``ingest_date``), optionally one day.

    With ``keep_bad`` the ``_corrupt_record`` column and the source file path
    are kept, so bad lines can be quarantined; otherwise a bad line fails the read.
    """
    if keep_bad:
        fields = list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)]
        reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    else:
        fields = list(schema.fields)
        reader = spark.read.option("mode", "FAILFAST")
    fields.append(T.StructField("ingest_date", T.DateType(), True))
    reader = reader.schema(T.StructType(fields)).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    df = reader.json(zone_path(root, entity))
    if day is not None:
        df = df.where(F.col("ingest_date") == F.lit(day).cast("date"))
    if keep_bad:
        return df.withColumn("_source_file", F.col("_metadata.file_path"))
    return df


def zone_lines(spark: SparkSession, root: str, entity: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """An entity's lines as landed lines (path, ingest_date, byte_pos, line); ``byte_pos`` is NULL.

    Days outside the given bounds, both inclusive, are not read.  An entity that never landed has no lines.
    """
    path = zone_path(root, entity)
    lines = spark.read.option("lineSep", "\n").text(path) if hadoop_path_exists(spark, path) else None
    if lines is None or "ingest_date" not in lines.columns:  # no day has a file
        return spark.createDataFrame([], LANDED_LINE)
    for bound, keeps in ((first_day, lines["ingest_date"].__ge__), (last_day, lines["ingest_date"].__le__)):
        if bound is not None:
            lines = lines.where(keeps(F.lit(bound).cast("date")))
    return _as_landed(lines, F.col("ingest_date"))


def file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of several JSON-lines files or folders as landed lines; the day is the one in the path, if any."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"(?:^|[/=])(\d{4}-\d{2}-\d{2})/", 1)
    return _as_landed(lines, F.when(day != "", day).cast("date"))


def _as_landed(lines: DataFrame, day: Column) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("path"), day.alias("ingest_date"),
                        F.lit(None).cast("long").alias("byte_pos"), F.col("value").alias("line"))
