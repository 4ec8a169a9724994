"""Landed JSON lines: parsing, typing, profiling and file bookkeeping.

Input is a DataFrame of landed lines ``(path, ingest_date, byte_pos, line)``,
as :mod:`postpulse.sources.landed` reads it from the raw zone.  Every line is
parsed once, in the JVM, against a declared schema; there is no inference, so
a field that appears only in later files is simply NULL in earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from postpulse.functions.ids import exact_long, is_decimal_id
from postpulse.functions.json import inline_object, is_one_object, landed_entity, parse_object
from postpulse.functions.time import parse_iso_timestamp
from postpulse.operators.ordering import dense_index
from postpulse.schemas import LAKE_AUTHOR, LAKE_POST

S = T.StringType()
POST_FIELDS = T.StructType([T.StructField(n, S) for n in
                            ("id", "author_id", "created_at", "text", "lang", "public_metrics")])
AUTHOR_FIELDS = T.StructType([T.StructField(n, S) for n in ("id", "name", "username", "description", "verified")])
METRICS = T.StructType([T.StructField("like_count", S), T.StructField("reply_count", S)])
LAKE_FIELDS = {"posts": LAKE_POST, "authors": LAKE_AUTHOR}
ID_ONLY = T.StructType([T.StructField("id", S)])


def entity_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines whose path segment after the date is ``entity`` ('posts' or 'authors')."""
    return lines.where(landed_entity("path") == entity)


def parse_lines(lines: DataFrame, fields: T.StructType) -> DataFrame:
    """Add ``_ok`` (one complete JSON object) and ``_j`` (the declared fields, as text).

    Every field is read as a string, so a JSON number keeps its decimal text
    and no type mismatch can turn a good object into a bad record.
    """
    return lines.withColumn("_j", parse_object("line", fields)).withColumn("_ok", F.col("_j").isNotNull())


def _field(name: str):
    return F.when(F.col("_ok"), F.col("_j")[name])


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """One row per post line: the fields as text, reply and like counts, or the bad line."""
    p = parse_lines(entity_lines(lines, "posts"), POST_FIELDS)
    metrics = F.from_json(_field("public_metrics"), METRICS)
    return p.select(
        "path", "byte_pos", "ingest_date", *[_field(c).alias(c) for c in ("id", "author_id", "created_at", "text", "lang")],
        metrics["like_count"].try_cast("long").alias("like_count"),
        metrics["reply_count"].try_cast("long").alias("reply_count"),
        F.when(~F.col("_ok"), F.col("line")).alias("bad_line"))


def parse_author_lines(lines: DataFrame) -> DataFrame:
    """One row per author line: the fields as text, ``verified`` as a boolean, or the bad line."""
    p = parse_lines(entity_lines(lines, "authors"), AUTHOR_FIELDS)
    verified = F.lower(_field("verified"))
    return p.select(
        "path", "byte_pos", "ingest_date", *[_field(c).alias(c) for c in ("id", "name", "username", "description")],
        F.when(verified.isin("true", "false"), verified == "true").alias("verified"),
        F.when(~F.col("_ok"), F.col("line")).alias("bad_line"))


def good_records(lines: DataFrame, entity: str) -> DataFrame:
    """Those of an entity's lines that parse, as (path, byte_pos, ingest_date) and the entity's four lake fields as text."""
    return lines.select("path", "byte_pos", "ingest_date", inline_object("line", LAKE_FIELDS[entity]))


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one complete JSON object, with the reason 'unparseable'."""
    return (lines.where(~is_one_object("line"))
            .select("path", "byte_pos", "ingest_date", "line", F.lit("unparseable").alias("reason")))


def top_level_fields(lines: DataFrame) -> list[str]:
    """Names of all fields that some complete JSON object has; each distinct list of names is sent once."""
    names = lines.where(is_one_object("line")).select(F.json_object_keys("line").alias("names")).distinct()
    return sorted(r[0] for r in names.select(F.explode("names")).distinct().collect())


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        parts = F.from_json(text, T.StructType([T.StructField(f.name, S) for f in kind]))
        return F.when(text.startswith("{"), F.struct(*[parts[f.name].try_cast(f.dataType).alias(f.name) for f in kind]))
    return text if kind == S else text.try_cast(kind)


def united_records(lines: DataFrame, declared: T.StructType) -> DataFrame:
    """Every complete JSON object as a row, with all fields that any of them has, matched by their exact names.

    Columns: path, byte_pos, the ``declared`` fields with their types, then all others as text.
    A field that an object lacks is NULL.  A field named like an earlier column, ignoring case,
    gets as many underscores as it takes to tell them apart.
    """
    kinds = {f.name: f.dataType for f in declared}
    names = [*kinds, *[n for n in top_level_fields(lines) if n not in kinds]]
    taken, columns = {"path", "byte_pos"}, []
    for i, name in enumerate(names):
        column = name
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        columns.append(_typed(F.col(f"_{i}"), kinds.get(name, S)).alias(column))
    fields = inline_object("line", T.StructType([T.StructField(n, S) for n in names]))
    return lines.select("path", "byte_pos", fields.alias(*[f"_{i}" for i in range(len(names))])).select("path", "byte_pos", *columns)


def good_post_records(lines: DataFrame) -> DataFrame:
    """Parseable post lines as (path, byte_pos, ingest_date, id, author_id, created_at, text) text."""
    return good_records(entity_lines(lines, "posts"), "posts")


def raw_day_scan(lines: DataFrame, day: str) -> DataFrame:
    """Parseable post records of one raw day folder, every file included, fields as text."""
    day_lines = lines.where(F.col("path").startswith(f"raw/{day}/posts/"))
    return good_post_records(day_lines).select("path", "byte_pos", "id", "author_id", "created_at", "text")


def filter_landed_paths(lines: DataFrame, marker: str, name: str) -> DataFrame:
    """Lines whose path sorts after ``marker`` (by code points) and contains ``name``."""
    return (lines.where((F.col("path") > F.lit(marker)) & F.col("path").contains(name))
            .select("path", "byte_pos", "ingest_date"))


def file_row_index(lines: DataFrame) -> DataFrame:
    """Zero-based position of each line within its file, by byte offset."""
    return dense_index(lines.select("path", "byte_pos"), ["path"], ["byte_pos"], "row_index")


def parse_created_at(lines: DataFrame) -> DataFrame:
    """Creation time text of each parseable post line and its UTC timestamp."""
    r = good_post_records(lines)
    return r.select("path", "byte_pos", F.col("created_at").alias("created_at_text"),
                    parse_iso_timestamp("created_at").alias("created_at"))


def cast_ids_exact(lines: DataFrame) -> DataFrame:
    """Id and author id text of each parseable post line and their exact 64-bit values."""
    r = good_post_records(lines)
    return r.select("path", "byte_pos", F.col("id").alias("id_text"), exact_long("id").alias("id"),
                    F.col("author_id").alias("author_id_text"), exact_long("author_id").alias("author_id"))


def bad_records(lines: DataFrame) -> DataFrame:
    """Lines that cannot be loaded: 'unparseable', or 'bad_id' when the id is missing or not an id."""
    p = parse_lines(lines, ID_ONLY)
    reason = (F.when(~F.col("_ok"), F.lit("unparseable"))
              .when(~is_decimal_id(F.col("_j")["id"]), F.lit("bad_id")))
    return (p.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("path", "byte_pos", "ingest_date", "line", "reason"))


def landed_field_profile(lines: DataFrame) -> DataFrame:
    """Per entity, day and top-level key: parseable lines that carry the key, and those where it is null."""
    fields = F.from_json("line", T.MapType(S, S))
    ok = fields.isNotNull() & is_one_object("line")
    once = F.transform(F.array_distinct(F.map_keys("_m")), lambda k: F.struct(k.alias("field"), F.element_at("_m", k).alias("_v")))
    kv = (lines.select(landed_entity("path").alias("entity"), "ingest_date", fields.alias("_m"), ok.alias("_ok"))
          .where("_ok").select("entity", "ingest_date", F.inline(once)))
    return kv.groupBy("entity", "ingest_date", "field").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("_v").isNull(), F.lit(1))).alias("n_null"))


def _hash_sum(*cols, seed: int):
    return F.sum(F.xxhash64(F.lit(seed), *cols).cast("decimal(38,0)"))


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files that repeat another file of the same folder line for line, with their original.

    Each file gets a fingerprint from its line count and two order-free
    sums of 64-bit hashes of (byte_pos, line); only files with equal
    fingerprints in one folder are candidates.  Each candidate is then
    checked line by line against the group's first path, so a hash
    collision can never report a false copy, and no group is expanded into
    all its pairs.
    """
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    per_file = (lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"), _hash_sum("byte_pos", "line", seed=17).alias("_h1"),
        _hash_sum("line", "byte_pos", seed=29).alias("_h2"))
        .withColumn("_folder", folder))
    group = Window.partitionBy("_folder", "n_lines", "_h1", "_h2")
    candidates = (per_file.withColumn("original_path", F.min("path").over(group))
                  .withColumn("_size", F.count(F.lit(1)).over(group))
                  .where((F.col("_size") > 1) & (F.col("path") != F.col("original_path")))
                  .select("path", "original_path", "n_lines"))
    copy_lines = lines.select("path", "byte_pos", "line").join(candidates, "path")
    originals = candidates.select(F.col("original_path").alias("_orig")).distinct()
    orig_lines = (lines.join(originals, lines["path"] == originals["_orig"], "left_semi")
                  .select(F.col("path").alias("original_path"), "byte_pos", F.col("line").alias("_oline")))
    matched = (copy_lines.join(orig_lines, ["original_path", "byte_pos"])
               .where(F.col("line") == F.col("_oline"))
               .groupBy("path", "original_path", "n_lines").agg(F.count(F.lit(1)).alias("_matched")))
    return matched.where(F.col("_matched") == F.col("n_lines")).select("path", "original_path", "n_lines")
