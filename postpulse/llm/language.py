"""Language identification with rank-order profiles.

A language's profile is its most frequent letter n-grams in order of frequency.
A document's own order is compared with each profile: every n-gram adds by how
many places it is out of place, or the full profile length if it is missing.
The nearest profile wins; ties go to the language that sorts first.

NULL texts and texts without letters are ``und`` with score 0.  With no labelled
rows to learn from, every text is ``und``.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

PROFILE = 400
UNKNOWN = "und"
#: Characters whose n-grams are counted together, which bounds the memory of a task.
COUNTED_AT_ONCE = 500_000
#: A text is in none of the learned languages if it scores less than this share of the lowest scores of labelled texts.
BELOW_LOWEST = 0.8
#: The most that can be asked of a text: few labelled texts fit their own profiles far better than other texts do.
MOST_ASKED = 0.35


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ranked_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters, words padded by a blank, most frequent first; and their counts."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    chars = np.concatenate(([0], np.where(_letters()[chars], chars, 0), [0])).astype(np.uint64)
    chars = chars[np.concatenate(([True], (chars[1:] != 0) | (chars[:-1] != 0)))]
    if len(chars) < 3:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    pairs = chars[:-1] | chars[1:] << np.uint64(21)
    triples = (pairs[:-1] | chars[2:] << np.uint64(42))[chars[1:-1] != 0]
    grams, counts = np.unique(np.concatenate((chars[chars != 0], pairs, triples)), return_counts=True)
    order = np.lexsort((grams, -counts))
    return grams[order], counts[order]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        part = batch["text"].str.len().cumsum() // COUNTED_AT_ONCE
        for (lang, _), texts in batch.groupby(["lang", part])["text"]:
            grams, counts = ranked_grams("\n".join(texts))
            yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": counts})


def _known(labelled: DataFrame) -> DataFrame:
    return labelled.where("lang is not null and text is not null")


def learn_profiles(labelled: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Profiles of the languages in ``labelled`` (text, lang), from all of its texts."""
    counts = _known(labelled).select("text", "lang").mapInPandas(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    found: dict[str, list[int]] = {}
    for row in rows:
        found.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in found.items()}


def _judge(profiles: dict[str, np.ndarray]) -> Callable[[str | None], tuple[str, float]]:
    """A function that names the language of a text and says how well it fits."""
    sorted_profiles = [(lang, np.sort(p), np.argsort(p)) for lang, p in sorted(profiles.items())]

    def judge(text: str | None) -> tuple[str, float]:
        grams = ranked_grams(text)[0][:PROFILE]
        if not len(grams) or not sorted_profiles:
            return UNKNOWN, 0.0
        best = (2.0, UNKNOWN)
        for lang, known, places in sorted_profiles:
            at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
            apart = np.where(known[at] == grams, np.abs(places[at] - np.arange(len(grams))), PROFILE)
            best = min(best, (float(apart.mean()) / PROFILE, lang))
        return best[1], 1 - best[0]
    return judge


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, lang_pred and score, 1 for a text in the very order of the profile."""
    judge = _judge(profiles)

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [judge(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return docs.select("doc_id", "text").mapInPandas(judged, "doc_id bigint, lang_pred string, score double")


def least_score(labelled: DataFrame, profiles: dict[str, np.ndarray]) -> float:
    """The score that a text in one of the languages of ``profiles`` reaches, from all texts of ``labelled`` (doc_id, text, lang).

    One in a thousand labelled texts may score less, so that a few wrong labels don't let every text pass.
    """
    scores = identify(_known(labelled), profiles).where(F.col("lang_pred") != UNKNOWN)
    # Counted by ten-thousandths, so that the percentile never has to hold more than 10,001 scores.
    counts = scores.groupBy((F.floor(F.col("score") * 10_000) / 10_000).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    lowest = counts.agg(F.percentile("score", F.lit(0.001), F.col("n"))).first()[0]
    return min(MOST_ASKED, BELOW_LOWEST * (lowest or 0.0))


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], least: float) -> DataFrame:
    """``docs`` without those in none of the languages of ``profiles``, which score under ``least``."""
    judge = _judge(profiles)

    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([lang != UNKNOWN and fit >= least for lang, fit in map(judge, texts)], dtype=bool)

    return docs.where(F.pandas_udf(known, "boolean")("text"))
