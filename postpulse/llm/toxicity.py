"""Toxicity scoring with a lexicon, misspellings included.

The lexicon holds words that labelled toxic documents have and others hardly
do.  Its words form a trie, and a Levenshtein automaton runs over that trie: a
state is the set of trie nodes reachable from the letters read so far, each with
the edits spent.  States and their transitions are built when first met and then
remembered, so most words cost a few look-ups and end after some letters.

Words inside quotation marks, or right after a word of reporting, count less
than words used by the writer.  A logistic model turns the sums into a score.

NULL, empty and unmatched texts get the score of a text without any match.  With
no labelled toxic rows the lexicon is empty and all texts score alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postpulse.llm.frames import stored

#: Words keep the digits and signs that stand for letters: "w0rthless", "id!ot".
WORDS = re.compile(r"[^\W\d_](?:[^\W_]|[@$!*](?=[^\W_]))*|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
REPORTING = frozenset("said says called quoted wrote word term dijo llamó palabra dit écrit mot sagte schrieb wort".split())
NEAR = 4
QUOTED = 0.25
SHORTEST = 4


class FuzzyLexicon:
    """Finds the lexicon word within one edit of a word.

    A word under six letters is often one edit away from another word, as "crown" from "clown".  It
    may differ only if it is none of the ``ordinary`` words; without these it may not differ at all.
    """

    def __init__(self, terms: list[str], ordinary: frozenset[str] | None = None):
        self.ordinary = ordinary
        self.trie: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.trie[node]:
                    self.trie.append({})
                    self.trie[node][letter] = len(self.trie) - 1
                node = self.trie[node][letter]
            self.ends[node] = term
        self.start = self._closed({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    def _closed(self, state: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving a letter of the lexicon word out."""
        for node, edits in list(state.items()):
            if edits == 0:
                for after in self.trie[node].values():
                    state.setdefault(after, 1)
        return frozenset(state.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        found: dict[int, int] = {}
        for node, edits in state:
            after = self.trie[node]
            reached = [(after[letter], edits)] if letter in after else []
            if edits == 0:
                reached += [(node, 1), *((n, 1) for n in after.values())]
            for n, e in reached:
                found[n] = min(e, found.get(n, e))
        return self._closed(found)

    def find(self, word: str) -> tuple[str, int] | None:
        """The nearest lexicon word with its edits, if near enough."""
        state = self.start
        for letter in word:
            after = self.steps.get((state, letter))
            if after is None:
                after = self.steps[state, letter] = self._step(state, letter)
            state = after
            if not state:
                return None
        ends = [(edits, self.ends[node]) for node, edits in state if node in self.ends]
        edits, term = min(ends, default=(9, ""))
        if edits == 0 or edits == 1 and (min(len(word), len(term)) >= 6 or self.ordinary is not None and word not in self.ordinary):
            return term, edits
        return None


def learn_lexicon(labelled: DataFrame, max_docs: int = 50_000, least_docs: int = 3, purity: float = 0.9) -> FuzzyLexicon:
    """Words of at least ``least_docs`` toxic rows of ``labelled`` (text, toxic) that are toxic ``purity`` of the time.

    Learns from a seeded sample of about ``max_docs`` rows, which also bounds the number of words.  Short
    words of other rows count as ordinary words, not as misspellings.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    counts = (_sampled(labelled, max_docs).select("toxic", F.explode(words).alias("word")).where(F.length("word") >= SHORTEST)
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    is_term = (F.col("bad") >= least_docs) & (F.col("bad") >= purity * F.col("n"))
    is_ordinary = (F.length("word") <= 6) & (F.col("n") > F.col("bad"))
    rows = counts.select("word", is_term.alias("is_term")).where(is_term | is_ordinary).orderBy("word").collect()
    return FuzzyLexicon([r["word"] for r in rows if r["is_term"]], frozenset(r["word"] for r in rows if not r["is_term"]))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_docs: int = 50_000) -> DataFrame:
    """(text, toxic) of a seeded sample of about ``max_docs`` labels, kept in the shared folder.

    The sample is drawn from the ``labels`` (doc_id, toxic) alone, so only its few ids meet the documents.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    part = int(1_000_000 * min(1.0, max_docs / max(known.count(), 1)))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < part)
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def _sampled(labelled: DataFrame, max_docs: int) -> DataFrame:
    known = labelled.where("text is not null and toxic is not null")
    part = int(1_000_000 * min(1.0, max_docs / max(known.count(), 1)))
    return known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part)


def _matches(text: str | None, lexicon: FuzzyLexicon, known: dict[str, tuple[str, int] | None]) -> tuple[float, float, float]:
    """Sums over a text: exact words, misspelled ones (both as used by the writer), and quoted ones."""
    tokens = WORDS.findall((text or "").lower())
    if len(known) > 300_000:
        known.clear()
    for word in set(tokens).difference(known):
        known[word] = lexicon.find(word) if len(word) >= SHORTEST else None
    sums = [0.0, 0.0, 0.0]
    if any(known[w] for w in set(tokens)):
        inside = False
        for i, word in enumerate(tokens):
            if word in QUOTES:
                inside = not inside
            elif match := known[word]:
                quoted = inside and any(w in QUOTES for w in tokens[i + 1:i + 40]) or not REPORTING.isdisjoint(tokens[max(0, i - NEAR):i])
                sums[2 if quoted else match[1]] += 1
    return tuple(sums)


def matched(docs: DataFrame, lexicon: FuzzyLexicon, model: np.ndarray | None = None) -> DataFrame:
    """``docs`` (text, ...) without the text, with the sums of their matches and, given a ``model``, their score.

    The new columns replace those of the same names.
    """
    docs = docs.drop("exact", "fuzzy", "quoted", "score")

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = {}
        for batch in batches:
            sums = np.array([_matches(t, lexicon, known) for t in batch["text"]]).reshape(-1, 3)
            yield batch.drop(columns="text").assign(exact=sums[:, 0], fuzzy=sums[:, 1], quoted=sums[:, 2],
                                                    score=score(sums, model) if model is not None else 0.0)

    kept = docs.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.mapInPandas(match, f"{schema}, exact double, fuzzy double, quoted double, score double")


def _features(sums: np.ndarray) -> np.ndarray:
    used = sums[:, 0] + 0.7 * sums[:, 1] + QUOTED * sums[:, 2]
    return np.stack([np.ones(len(sums)), np.minimum(used, 1), np.log1p(used)], axis=1)


def score(sums: np.ndarray, model: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_features(sums) @ model))


def fit_score(labelled: DataFrame, lexicon: FuzzyLexicon, max_docs: int = 50_000) -> np.ndarray:
    """A logistic model of ``toxic`` on the matches, by Newton steps with a weak prior."""
    sample = matched(_sampled(labelled, max_docs).select("toxic", "text"), lexicon)
    rows = sample.groupBy("exact", "fuzzy", "quoted").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).toPandas()
    x, bad, n = _features(rows[["exact", "fuzzy", "quoted"]].to_numpy(float).reshape(-1, 3)), rows["bad"].to_numpy(float), rows["n"].to_numpy(float)
    prior = np.array([-2.5, 3.0, 1.0])
    model = prior.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ model))
        slope = x.T @ (bad - n * p) - (model - prior)
        model = model + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(3), slope)
    return model
