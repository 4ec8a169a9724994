"""Dense positions within ordered groups without a single-task window.

``row_number()`` over a whole table, or over one huge group, runs in one
task.  Here rows are range-partitioned on (group, order) so that even a group
holding a third of the table spreads over many tasks.  Each task numbers its
rows with ``monotonically_increasing_id`` (consecutive within a task, after
the sort); a small table of per-(task, group) counts gives each task's
offset within its group, and one join adds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def dense_index(df: DataFrame, group_cols: list[str], order_cols: list, name: str,
                start: int = 0) -> DataFrame:
    """Add ``name``: ``start`` + the 0-based position of each row in its group's order.

    ``order_cols`` may hold columns or sort expressions; rows that tie on
    group and order must be identical, or the order among them is arbitrary.
    With no ``group_cols`` the whole table is one group.
    """
    keys = [F.col(c) for c in group_cols]
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # With a count of its own Spark keeps the partitions as they are, in the numbering and in the offsets alike.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()))
    stats = ranged.groupBy("_task", *group_cols).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if not group_cols:
        # One row per task: bounded by the partition count, so broadcasting it is safe.
        offsets = F.broadcast(offsets)
    offsets = offsets.select(F.col("_task").alias("_o_task"), *[F.col(c).alias(f"_o_{c}") for c in group_cols],
                             "_first", "_offset")
    cond = [ranged["_task"] == offsets["_o_task"]] + [ranged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in group_cols]
    joined = ranged.join(offsets, cond)
    return joined.withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_seq") - F.col("_first")).cast("long")) \
        .drop("_task", "_seq", "_first", "_offset", "_o_task", *[f"_o_{c}" for c in group_cols])
