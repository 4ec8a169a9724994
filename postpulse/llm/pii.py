"""Personal data by bootstrapped contextual extraction.

Fixed patterns find e-mail and IP addresses, card and phone numbers, and secrets
that are written out ("token = ...").  These are the seeds.  What stands before a
seed is a lexical pattern; Spark joins patterns and the identifiers they introduce
into a graph and scores both in turn: a pattern by the confidence of its
identifiers, an identifier by its patterns.  A pattern that also stands before
ordinary words, such as "the ", loses trust with each of them.  Patterns that end up
with high confidence then mark identifiers which no fixed pattern knows, as kind ``id``.

Found spans never replace the fixed ones, and numbers that look like a card or an
address but fail its check are never marked.  NULL and empty texts have no spans, an
empty table gives no patterns.  Repeated identifiers count once for a pattern.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from postpulse.llm.frames import BROADCAST_ROWS, broadcast_if_small, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs from being tried at each digit.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Secrets are long strings with a digit after a word for them, access keys with a fixed start, and passwords.
SECRET = re.compile(r"\b(AKIA[0-9A-Z]{16})\b|(?:[Tt]oken|TOKEN|[Ss]ecret|SECRET|[Kk]ey|KEY)[\"']?\x20?[:=]\x20?[\"']?(?=[A-Za-z_+/=-]*[0-9])([A-Za-z0-9_+/=-]{16,})"
                    r"|(?:[Pp]assword|PASSWORD)[\"']?\x20?[:=]\x20?[\"']?([^\s\"']{6,})")
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9@._+-])(?=[A-Za-z@._+-]{0,40}[0-9])[A-Za-z0-9][A-Za-z0-9@._+-]{6,98}[A-Za-z0-9](?![A-Za-z0-9@._+-])")
CUE = re.compile(r"[^\W\d_]+[^\w\n]{1,4}\Z")
#: The same before a word of letters only, in a whole text.
CUE_OF_WORD = re.compile(r"[^\W\d_]+[^\w\n]{1,4}(?=[^\W\d_]+(?:[\s.,;:!?]|\Z))")
FOUND = ("doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, fixed string, "
         "secrets string, introduced array<struct<cue:string,start:int,end:int>>")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find, by kind and place."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _cue(text: str, start: int) -> str | None:
    """The word and marks right before ``start`` on the same line."""
    cue = CUE.search(text[max(0, start - 40):start])
    return cue[0].lower() if cue else None


def _introduced(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifier-like words with their cues."""
    for m in IDENTIFIER.finditer(text):
        if cue := _cue(text, m.start()):
            yield cue, m.start(), m.end()


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    return [("secret", *m.span(m.lastindex)) for m in SECRET.finditer(text)]


def _is_refused(value: str) -> bool:
    """Whether ``value`` has the form of a card number or an IP address; those that pass are fixed spans already."""
    return bool(IP.fullmatch(value) or CARD.fullmatch(value) and 16 <= sum(map(str.isdigit, value)) <= 19)


def _observed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"].dropna():
            seeds = fixed_spans(text) + secret_spans(text)
            places = {(start, end): cue for cue, start, end in _introduced(text)}
            begun = {start for start, _ in places}  # a seed that is such a word, or begins one, is there already
            places |= {(s, e): cue for _, s, e in seeds if s not in begun and (cue := _cue(text, s))}
            for (start, end), cue in places.items():
                rows.append((cue, text[start:end], float(any(s < end and start < e for _, s, e in seeds))))
        yield pd.DataFrame(rows, columns=["cue", "value", "seed"])


def _before_words(wanted: frozenset[str] | None):
    """How often patterns, all or only the ``wanted`` ones, stand before ordinary words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                found = CUE_OF_WORD.findall(text.lower())
                seen.update(found if wanted is None else filter(wanted.__contains__, found))
            if len(seen) > 200_000:
                yield pd.DataFrame(seen.items(), columns=["cue", "n"])
                seen.clear()
        yield pd.DataFrame(seen.items(), columns=["cue", "n"]).astype({"n": "int64"})
    return count


def learn_cues(docs: DataFrame, rounds: int = 3, least_values: int = 5, confidence: float = 0.8) -> DataFrame:
    """All patterns (cue, score) that introduce at least ``least_values`` identifiers with enough confidence."""
    seen = docs.select("text").mapInPandas(_observed, "cue string, value string, seed double")
    graph = stored(seen.groupBy("cue", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")))
    sizes = stored(graph.groupBy("cue").agg(F.count("*").alias("n")).where(F.col("n") >= least_values))
    few = [r["cue"] for r in sizes.select("cue").limit(BROADCAST_ROWS + 1).collect()]
    words = docs.select("text").mapInPandas(_before_words(frozenset(few) if len(few) <= BROADCAST_ROWS else None), "cue string, n bigint")
    sizes = stored(sizes.join(words.groupBy("cue").agg(F.sum("n").alias("ordinary")), "cue", "left")
                   .select("cue", (F.col("n") + 1 + F.coalesce("ordinary", F.lit(0))).alias("size")))
    values = graph.groupBy("value").agg(F.max("seed").alias("trust"))
    for _ in range(rounds):
        cues = stored(graph.join(values, "value").groupBy("cue").agg(F.sum("trust").alias("sum"))
                      .join(sizes, "cue").select("cue", (F.col("sum") / F.col("size")).alias("score")))
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.coalesce("score", F.lit(0.0)), F.lit(1e-9)))))
        values = graph.join(cues, "cue", "left").groupBy("value").agg(F.greatest(F.max("seed"), 1 - doubt).alias("trust"))
    return cues.where(F.col("score") >= confidence)


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def _found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"]):
            text = text or ""
            fixed = fixed_spans(text)
            secrets = [x for x in secret_spans(text) if not any(x[1] < e and s < x[2] for _, s, e in fixed)]
            more = [{"cue": cue, "start": s, "end": e} for cue, s, e in _introduced(text)
                    if not _is_refused(text[s:e]) and not any(a < e and s < b for _, a, b in fixed + secrets)]
            counts = [sum(k == kind for k, _, _ in fixed) for kind in KINDS]
            rows.append((doc, *counts, hashlib.sha256(_listed(fixed).encode()).hexdigest(), _listed(fixed), _listed(secrets), more))
        yield pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "fixed", "secrets", "introduced"]).astype({"doc_id": "Int64"})


def personal_data(docs: DataFrame, cues: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts by kind, ``base_sha256`` of the fixed spans, and all ``spans``.

    Spans are listed as kind:start:end, fixed ones first, then those that a pattern of ``cues`` (cue) introduces, then secrets.
    """
    found = stored(docs.select("doc_id", "text").mapInPandas(_found, FOUND).withColumn("_row", F.monotonically_increasing_id()))
    span = F.concat_ws(":", F.lit("id"), "start", "end")
    marked = stored(found.select("_row", F.inline("introduced")).join(broadcast_if_small(cues.select("cue")), "cue")
                    .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("start", span.alias("span"))))["span"].alias("ids")))
    parts = F.array(F.col("fixed"), F.array_join("ids", ","), F.col("secrets"))
    return found.join(broadcast_if_small(marked), "_row", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", F.array_join(F.filter(parts, lambda p: p != ""), ",").alias("spans"))
