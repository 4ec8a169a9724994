"""Quality filtering by weak supervision.

Rules look at simple counts of a text and vote for, weakly against or strongly
against it, or abstain.  Several votes for a text can outweigh a weak one against it.
Expectation-maximisation over all documents estimates how often each rule votes
rightly on good and on bad texts, without any labels, and a document is kept by
its posterior probability of being good instead of having to pass every rule.
Documents matter to the estimate only by their combination of votes, of which
there are at most four to the power of the rules, so Spark counts the combinations and the
iterations run over that small table.

NULL and empty texts have no words and fail the base rule.  Repeated rows are
judged alike.  An empty table keeps the prior estimates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from postpulse.llm.frames import stored

NOT_WORD = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FOR, ABSTAIN, AGAINST, STRONGLY_AGAINST = 1, 0, -1, -2
#: What the estimates are held to, so that texts which fail a single rule by far aren't taken for a variety of
#: good ones: the least share of bad texts that pass a rule, the most good and the least bad ones that fail it by far.
PASSED_BY_BAD, FAILED_BY_GOOD, FAILED_BY_BAD = 0.7, 0.001, 0.2
#: These hold for a rule as long as it alone rejects at most this share of all texts by far.  One that rejects
#: more against all others is taken to be wrong about this corpus, and only the estimates count.
ALONE = 0.25
#: A weak vote against a text makes it at most so many times less likely to be good.
WEAK = 2.5


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words."""
    text = F.coalesce("text", F.lit(""))
    words, spans = F.col("_words"), F.col("_spans")
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, NOT_WORD, "")) > 0)

    def span(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])

    counted = docs.withColumns({
        "_words": F.array_remove(F.split(F.regexp_replace(text, NOT_WORD, " "), " "), ""),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_lines": lines})
    counted = counted.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_spans": F.slice(F.transform(words, span), F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))})
    counted = counted.withColumn("_repeats", F.size(spans) > F.size(F.array_distinct(spans)))
    return counted.withColumn("n_repeat_words", F.when(F.col("_repeats"), _covered(spans)).otherwise(F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_spans", "_repeats")


def _covered(spans: Column) -> Column:
    """Words inside windows that occur more than once: equal windows are neighbours once sorted."""
    def bound(value: Column, body) -> Column:
        return F.transform(F.array(value), body)[0]

    def places(ranked: Column) -> Column:
        twice = F.filter(ranked, lambda s, i: (F.get(ranked, i - 1)["span"] == s["span"]) | (F.get(ranked, i + 1)["span"] == s["span"]))
        return F.array_sort(F.transform(twice, lambda s: s["place"]))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.coalesce(F.least(F.get(starts, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ranked = F.sort_array(F.transform(spans, lambda s, i: F.struct(s.alias("span"), i.alias("place"))))
    return bound(bound(ranked, places), length)


def _vote(good: Column, bad: Column, very_bad: Column) -> Column:
    return F.when(good, FOR).when(very_bad, STRONGLY_AGAINST).when(bad, AGAINST).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on the columns of :func:`with_counts`."""
    n = F.greatest("n_words", F.lit(1))
    length, symbols = F.col("word_chars") / n, F.col("n_symbols") / n
    repeats, lines = F.col("n_repeat_words") / n, F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    capitals = (size - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))) / size
    shouts = (size - F.length(F.translate(text, "!?", ""))) / n
    return {
        "long_enough": _vote(n >= 30, F.lit(False), F.lit(False)),
        "word_length": _vote(length.between(3, 9), ~length.between(2, 14), ~length.between(1.5, 20)),
        "few_symbols": _vote(symbols < 0.02, symbols > 0.1, symbols > 0.25),
        "few_repeats": _vote(repeats < 0.02, repeats > 0.1, repeats > 0.2),
        "few_copied_lines": _vote(lines < 0.05, lines > 0.3, lines > 0.6),
        "few_capitals": _vote(capitals < 0.12, capitals > 0.35, capitals > 0.6),
        "calm": _vote(shouts < 0.05, shouts > 0.3, shouts > 1),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50,
              prior: float = 0.8) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Estimate the share of good texts and, per rule and vote, its probability on (good, bad) texts.

    Abstaining says nothing about a text, so it counts as equally likely on both.
    ``patterns`` are vote combinations with their number of documents.  Starts
    from rules that are right four times in five; a little pseudo-evidence for
    that start keeps a rule that never votes from deciding anything.
    """
    rules = len(patterns[0][0]) if patterns else 0
    start = {FOR: (0.9, 0.6), ABSTAIN: (0.069, 0.15), AGAINST: (0.03, 0.1), STRONGLY_AGAINST: (0.001, 0.15)}
    model = [start | {ABSTAIN: (1.0, 1.0)} for _ in range(rules)]
    total = sum(n for _, n in patterns)
    strength = 1.0 + 0.01 * total
    alone = [sum(n for votes, n in patterns if votes[j] == STRONGLY_AGAINST and sum(v < 0 for v in votes) == 1) for j in range(rules)]
    for _ in range(rounds):
        mass, seen = [0.0, 0.0], [{v: [0.0, 0.0] for v in start} for _ in range(rules)]
        for votes, n in patterns:
            good = posterior(votes, prior, model)
            for side, weight in enumerate((good * n, (1 - good) * n)):
                mass[side] += weight
                for j, v in enumerate(votes):
                    seen[j][v][side] += weight
        prior = min(0.9, max(0.5, (mass[0] + 0.8 * strength) / (total + strength))) if total else prior
        for j in range(rules):
            good, bad = ({v: (seen[j][v][s] + strength * start[v][s]) / (mass[s] + strength) for v in start} for s in (0, 1))
            if alone[j] > ALONE * total:
                model[j] = {v: (good[v], bad[v]) for v in start} | {ABSTAIN: (1.0, 1.0)}
                continue
            weak = bad[AGAINST]
            model[j] = {FOR: (good[FOR], max(bad[FOR], PASSED_BY_BAD)), ABSTAIN: (1.0, 1.0),
                        AGAINST: (min(max(good[AGAINST], weak / WEAK), weak), weak),
                        STRONGLY_AGAINST: (min(good[STRONGLY_AGAINST], FAILED_BY_GOOD), max(bad[STRONGLY_AGAINST], FAILED_BY_BAD))}
    return prior, model


def posterior(votes: tuple[int, ...], prior: float, model: list[dict[int, tuple[float, float]]]) -> float:
    """The probability that a text with these votes is good."""
    odds = math.log(prior / (1 - prior)) + sum(math.log(m[v][0] / m[v][1]) for v, m in zip(votes, model))
    return 1 / (1 + math.exp(-odds))


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the text, with the counts, ``base_failed``, the ``quality`` probability and ``kept``.

    These replace columns of the same names.
    """
    n = F.col("n_words")
    votes = {f"_{name}": vote for name, vote in rule_votes().items()}
    counted = with_counts(docs).withColumns(votes)
    counted = stored(counted.drop("text")) if "text" in docs.columns else counted
    patterns = [(tuple(r[v] for v in votes), r["count"]) for r in counted.groupBy(*votes).count().collect()]
    prior, model = fit_votes(patterns)
    odds = F.lit(math.log(prior / (1 - prior)))
    for name, seen in zip(votes, model):
        for vote, (good, bad) in seen.items():
            odds = odds + F.when(F.col(name) == vote, math.log(good / bad)).otherwise(0.0)
    failed = (n < 10) | (F.col("n_repeat_words") * 100 > n * 20)
    return counted.withColumns({"base_failed": failed, "quality": 1 / (1 + F.exp(-odds))}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).drop(*votes)
