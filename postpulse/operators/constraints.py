"""Declared titles constraints, checked as data: NOT NULL, UNIQUE and VARCHAR limits.

A Parquet table ignores NOT NULL and a cast to ``varchar(n)`` checks nothing,
so violations are found with queries.  Each check scans the table once and
unpivots the checked columns with ``explode``; uniqueness is a grouped count
whose partial aggregation keeps a very common value cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postpulse.operators.ordering import dense_index
from postpulse.schemas import TITLES_MAX_LENGTH, TITLES_NOT_NULL, TITLES_UNIQUE


def counted_length(c) -> F.Column:
    """Length in Unicode code points after removing trailing spaces (excess trailing spaces are allowed)."""
    return F.char_length(F.rtrim(F.col(c) if isinstance(c, str) else c))


def _explode_named(items):
    return F.explode(F.filter(F.array(*items), lambda x: x.isNotNull()))


def check_not_null(titles: DataFrame, columns=TITLES_NOT_NULL) -> DataFrame:
    """(id, column_name) for every NULL in a NOT NULL column."""
    hits = [F.when(F.col(c).isNull(), F.lit(c)) for c in columns]
    return titles.select("id", _explode_named(hits).alias("column_name"))


def check_unique(titles: DataFrame, columns=TITLES_UNIQUE) -> DataFrame:
    """(column_name, value, n_rows) for every non-NULL value held by more than one row."""
    pairs = [F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("string").alias("value"))) for c in columns]
    vals = titles.select(_explode_named(pairs).alias("v")).select("v.column_name", "v.value")
    return (vals.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def check_max_length(titles: DataFrame, limits: dict = TITLES_MAX_LENGTH) -> DataFrame:
    """(id, column_name, max_length, length) for text values longer than their declared limit."""
    hits = [F.when(counted_length(c) > n, F.struct(F.lit(c).alias("column_name"), F.lit(n).alias("max_length"),
                                                   counted_length(c).alias("length")))
            for c, n in limits.items()]
    return titles.select("id", _explode_named(hits).alias("h")).select(
        "id", "h.column_name", "h.max_length", "h.length")


def validation_report(titles: DataFrame) -> DataFrame:
    """Violation counts for all 15 declared rules, zeros included, in one pass per check."""
    rules = ([("not_null", c) for c in TITLES_NOT_NULL] + [("unique", c) for c in TITLES_UNIQUE]
             + [("max_length", c) for c in TITLES_MAX_LENGTH])
    nn = check_not_null(titles).groupBy("column_name").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("not_null").alias("rule"), "column_name", "n")
    uq = check_unique(titles).groupBy("column_name").agg(F.sum("n_rows").alias("n")) \
        .select(F.lit("unique").alias("rule"), "column_name", "n")
    ml = check_max_length(titles).groupBy("column_name").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit("max_length").alias("rule"), "column_name", "n")
    found = nn.unionByName(uq).unionByName(ml)
    spark = titles.sparkSession
    all_rules = spark.createDataFrame(rules, "rule string, column_name string")
    return (all_rules.join(found, ["rule", "column_name"], "left")
            .select("rule", "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("violations")))


def serial_key(titles: DataFrame, start: int = 0) -> DataFrame:
    """(id, serial_id): dense keys start+1..start+N in id_movie order (code points, NULL last), ties by id.

    Numbering runs on range partitions with per-task offsets, never in one
    task over the whole table.
    """
    order = [F.col("id_movie").asc_nulls_last(), F.col("id").asc_nulls_last()]
    return dense_index(titles.select("id", "id_movie"), [], order, "serial_id", start + 1).select("id", "serial_id")


def reject_reasons(titles: DataFrame, limits: dict = TITLES_MAX_LENGTH) -> DataFrame:
    """Add ``reasons``: why a row cannot be loaded (empty array when it can).

    Reasons: a NULL id_movie or title, a text column over its limit, or an
    id_movie already held by a row of smaller id.  The smallest id per
    id_movie comes from a grouped ``min`` joined back; AQE splits the join
    when one id_movie is very common, as the rebalance lets it.
    """
    first = (titles.where(F.col("id_movie").isNotNull()).groupBy("id_movie")
             .agg(F.min("id").alias("_first_id")).hint("rebalance"))
    t = titles.join(first, "id_movie", "left")
    reasons = [F.when(F.col("id_movie").isNull(), F.lit("not_null:id_movie")),
               F.when(F.col("title").isNull(), F.lit("not_null:title")),
               *[F.when(counted_length(c) > n, F.lit(f"max_length:{c}")) for c, n in limits.items()],
               F.when(F.col("id") > F.col("_first_id"), F.lit("unique:id_movie"))]
    return t.withColumn("reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull())).drop("_first_id") \
        .select(*titles.columns, "reasons")
