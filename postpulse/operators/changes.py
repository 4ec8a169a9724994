"""What changed between two versions of a table."""

from pyspark.sql import DataFrame, functions as F


def table_changes(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """(key, change, changed_columns) for every key that is in one version only or has unequal values.

    Both versions have the same columns, and each key once.  NULL equals NULL and nothing else.
    Only keys meet in the join's shuffle with their rows; equal rows end there.
    """
    columns = [c for c in newer.columns if c != key]
    old, new = (df.select(F.col(key), F.struct(*columns).alias(side)) for df, side in ((older, "old"), (newer, "new")))
    unequal = F.array_compact(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]))
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    compared = old.join(new, key, "full").select(
        key, F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(in_both, unequal).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return compared.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def merged_week(held: DataFrame | None, current: DataFrame, key: str, week: str) -> DataFrame:
    """The rows held so far brought up to date with one week's rows, dropped ones included.

    Besides the columns of ``current``: added_on is the first week that held the key, changed_on the
    latest week whose values differ from those last held before, and removed_on the first week after
    it was last held, NULL while it is there.  Merging the same week again changes nothing.
    """
    day, columns = F.lit(week).cast("date"), [c for c in current.columns if c != key]
    if held is None:
        return current.select("*", day.alias("added_on"), day.alias("changed_on"), F.lit(None).cast("date").alias("removed_on"))
    old = held.select(F.col(key), F.struct(*columns).alias("old"), "added_on", "changed_on", "removed_on")
    both = old.join(current.select(F.col(key), F.struct(*columns).alias("new")), key, "full")
    same = F.col("new").isNull() | F.col("new").eqNullSafe(F.col("old"))
    values = F.coalesce("new", "old")
    return both.select(key, *[values[c].alias(c) for c in columns], F.coalesce("added_on", day).alias("added_on"),
                       F.when(same, F.col("changed_on")).otherwise(day).alias("changed_on"),
                       F.when(F.col("new").isNull(), F.coalesce("removed_on", day)).alias("removed_on"))
