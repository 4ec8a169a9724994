"""Mixing document sources to target weights.

Capped water-filling gives every source a target number of words: sources whose
weighted share exceeds ``max_epochs`` passes over their words are clamped there,
and what they leave is shared among the others by weight.  Targets are then met
with whole passes over a source plus one fractional pass, which takes documents
in seeded hash order until the source's words are used up; the one document on
that border gives only its leading words.

NULL texts have size 0, NULL is a source of its own, and rows repeated in full
are taken alike.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from postpulse.llm.frames import broadcast_if_small, count_words, stored

#: Hash ranges per source; the exact order is only worked out inside the range on the border.
RANGES_LOG2 = 10


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, in code point order with NULL last, the ``weights`` in turn as ``weight``."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size, weight): words to take from each.

    Clamping goes by rising cap per weight.  The common level (words per unit of
    weight) that remains after clamping all earlier sources rises up to the first
    source that is not clamped and falls from there, so its maximum is the level
    at which the shares are feasible.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (sources.withColumn("level", (total - before) / weight_left)
            .withColumn("target", F.least(cap, F.col("weight") * F.max("level").over(everything)))
            .drop("level"))


def mix_plan(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
             weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``docs`` (doc_id, text, source) with ``size``, ``source_size``, ``target`` and ``taken`` words.

    A document is taken ``div(taken, size)`` times in full and, at the border,
    once more with its leading ``taken % size`` words.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    sized = docs.withColumns({"size": count_words(F.col("text")), "_order": order})
    part = F.shiftright("_order", 64 - RANGES_LOG2)
    ranges = stored(sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words")))
    sources = water_fill(cycled_weights(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights),
                         share, max_epochs)
    rate = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    sources = stored(sources.withColumn("passes", rate.cast("long")).withColumn(
        "extra", F.round("target").cast("long") - F.col("passes") * F.col("source_size")))

    running = Window.partitionBy("source").orderBy("part")
    border = (ranges.withColumn("upto", F.sum("words").over(running))
              .join(sources.select(F.col("source").alias("_s"), "extra"), F.col("source").eqNullSafe(F.col("_s")))
              .where((F.col("upto") >= F.col("extra")) & (F.col("upto") - F.col("words") < F.col("extra")))
              .select("_s", F.col("part").alias("_part"), (F.col("extra") - F.col("upto") + F.col("words")).alias("left")))
    border = broadcast_if_small(stored(border))
    in_order = Window.partitionBy("_s").orderBy("_order")
    cut = (sized.select("source", "size", "_order")
           .join(border, F.col("source").eqNullSafe(F.col("_s")) & (part == F.col("_part")))
           .groupBy("_s", "left", "_order").agg(F.sum("size").alias("words"), F.count("*").alias("copies"))
           .withColumn("upto", F.sum("words").over(in_order))
           .where((F.col("upto") >= F.col("left")) & (F.col("upto") - F.col("words") < F.col("left")))
           .select("_s", F.col("_order").alias("_last"),
                   F.floor((F.col("left") - F.col("upto") + F.col("words")) / F.col("copies")).alias("_cut")))
    plan = stored(sources.join(cut, F.col("source").eqNullSafe(F.col("_s")), "left")
                  .select(F.col("source").alias("_source"), "source_size", "target", "passes", "_last", "_cut"))
    again = (F.when(F.col("_order") < F.col("_last"), F.col("size"))
             .when(F.col("_order") == F.col("_last"), F.col("_cut")).otherwise(F.lit(0)))
    return (sized.drop("source_size", "target", "passes", "taken")
            .join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("passes") * F.col("size") + again)
            .drop("_source", "_order", "_last", "_cut", "passes"))


def leading_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, white space as it was."""
    return F.array_join(F.slice(F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), words.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated or left out as :func:`mix_plan` says."""
    slim = docs.select("doc_id", "text", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))
    whole, rest = F.expr("taken div size"), F.col("taken") % F.col("size")
    none = F.array().cast("array<bigint>")
    lengths = F.concat(F.array_repeat(F.lit(None).cast("long"), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(none))
    rows = mix_plan(slim, **options).where("taken > 0").select("text", "_row", F.explode(lengths).alias("_words"))
    entire = F.col("_words").isNull()
    made = {"text": F.when(entire, F.col("text")).otherwise(leading_words(F.col("text"), F.col("_words")))}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.when(entire, F.col("_row.n_chars")).otherwise(F.length(made["text"]))
    return rows.select(*[made.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
