"""What each filter removes, alone and in every order with the others.

Texts are read once, to list the ids of the documents that fail each filter: sorted
posting lists, kept per part of the corpus and range of ids.  One galloping merge over
the lists of a range gives the size of every union of them.  Summed over the ranges,
the unions answer all questions: what a filter removes after others is the union with
it less the union without it.

A null text counts as empty, a null part as the empty string.  A document without an id
goes by a hash of its text and counts as the latest copy of it.  Rows of one part that
share an id count as one document, which fails what any of them fails.  An empty table
gives no rows.
"""

from __future__ import annotations

import itertools
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postpulse.llm.frames import WORD, broadcast_if_small, stored

#: Ids of one range agree in all but this many low bits, so no list is longer than 2 to this power.
RANGE_BITS = 14


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on the text alone: too short, repetitive, many capitals, symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failures(docs: DataFrame) -> DataFrame:
    """(doc_id, id, part, A to E): what each document fails.  E is a copy of the text under a smaller id."""
    text = F.coalesce("text", F.lit(""))
    judged = stored(docs.select(
        "doc_id", F.coalesce(F.col("doc_id"), F.xxhash64("text")).alias("id"), F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"), *[failed.alias(name) for name, failed in text_failures(text).items()]))
    # One row a repeated text.  While these are few, the documents need no shuffle and a text with very many copies no task of its own.
    repeated = stored(judged.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                      .where("copies > 1").drop("copies"))
    copied = F.coalesce(F.col("doc_id") > F.col("first_id"), F.col("first_id").isNotNull())
    return judged.join(broadcast_if_small(repeated), "content", "left").withColumn("E", copied).drop("content", "first_id")


def posting_lists(rows: DataFrame, lists: Sequence[str]) -> DataFrame:
    """(part, id_range, ids, one sorted list of ids for each boolean column of ``lists``)."""
    ids = [F.array_sort(F.collect_set(F.when(F.col(name), F.col("id")))).alias(name) for name in lists]
    return rows.groupBy("part", F.shiftright("id", RANGE_BITS).alias("id_range")).agg(F.count_distinct("id").alias("ids"), *ids)


def gallop(ids: list, start: int, bound) -> int:
    """The first position from ``start`` on whose id is not below ``bound``, found in doubling steps."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        start, step = start + step, 2 * step
    return bisect_left(ids, bound, start, min(start + step, len(ids)))


def shared_ids(lists: list[list]) -> Counter:
    """How many ids lie in exactly which of the sorted lists; bit i of a key stands for list i."""
    found, at = Counter(), [0] * len(lists)
    while True:
        heads = [(ids[at[i]], i) for i, ids in enumerate(lists) if at[i] < len(ids)]
        if not heads:
            return found
        lowest = min(heads)[0]
        holders = [i for head, i in heads if head == lowest]
        if len(holders) == 1:  # alone up to the next head of another list
            i = holders[0]
            others = [head for head, _ in heads if head != lowest]
            end = gallop(lists[i], at[i], min(others)) if others else len(lists[i])
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1


def union_sizes(postings: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """(part, ids, all_ids, one array for each mark): sizes of the unions of the filters' lists.

    Position u of an array belongs to the filters whose bits are set in u.  ``all_ids``
    counts every id of a union, a mark's array only those in the mark's list too.
    """
    names, unions = ["all_ids", *marks], range(1 << len(filters))

    def merged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                shared = shared_ids([list(row[name]) for name in (*filters, *marks)])
                counted = [shared] + [{held: n for held, n in shared.items() if held >> len(filters) + m & 1} for m in range(len(marks))]
                rows.append((row["part"], row["ids"], *[[sum(n for held, n in some.items() if held & u) for u in unions] for some in counted]))
            yield pd.DataFrame(rows, columns=["part", "ids", *names])

    schema = ", ".join(["part string", "ids bigint", *[f"{name} array<bigint>" for name in names]])
    sizes = postings.mapInPandas(merged, schema)
    return sizes.groupBy("part").agg(F.sum("ids").alias("ids"), *[
        F.array(*[F.sum(F.col(name)[u]) for u in unions]).alias(name) for name in names])


def every_order(filters: Sequence[str]) -> Column:
    """All orders of the filters, one row a step: the filters before it and its own as bits."""
    steps = [{"filter_order": "".join(order), "step": step + 1, "own": 1 << filters.index(name),
              "before": sum(1 << filters.index(earlier) for earlier in order[:step])}
             for order in itertools.permutations(filters) for step, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string, step:int, own:int, before:int>>")


def interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes in each part of the corpus, at each step of every order of the filters.

    ``good_lost`` and ``toxic_lost`` count removed documents with these labels;
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    filters, marks = ["A", "B", "C", "D", "E"], ["good", "toxic"]
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    sizes = union_sizes(posting_lists(failures(docs).join(marked, "doc_id", "left"), [*filters, *marks]), filters, marks)

    def gained(name: str) -> Column:
        return F.element_at(name, F.col("through") + 1) - F.element_at(name, F.col("before") + 1)

    everything = F.lit((1 << len(filters)) - 1)
    steps = sizes.select("*", F.inline(every_order(filters))).withColumn("through", F.col("before").bitwiseOR(F.col("own")))
    removed = gained("all_ids")
    steps = steps.select(
        "part", "filter_order", "step", (F.col("ids") - F.element_at("all_ids", F.col("through") + 1)).alias("kept"),
        removed.alias("removed"), (F.element_at("all_ids", F.col("own") + 1) - removed).alias("redundant"),
        (F.element_at("all_ids", everything + 1) - F.element_at("all_ids", everything - F.col("own") + 1)).alias("unique_fails"),
        gained("good").alias("good_lost"), gained("toxic").alias("toxic_lost"), "own")
    totals = steps.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return steps.join(totals, ["part", "own"]).drop("own")
