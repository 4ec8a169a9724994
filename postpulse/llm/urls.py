"""URL filtering with pattern rules indexed by their rarest literal token.

Each rule is a regular expression over ``host || path`` plus the literal tokens
that any URL it matches must contain.  Tokens are counted over the URLs at hand
and a rule is filed under its rarest one, so a URL fetches only the few rules
filed under its own tokens and only those run their regular expressions.

Rules that need no literal token are tried on every URL.  Rules can be many: their
index is broadcast only while it is small.

An empty table of pages or of rules gives no rows or no matches.  A NULL URL, or one without ``://``, has an empty host and path and gets the
default verdict.  Equal URLs share one verdict; of several matching rules the
longest wins, host and path rules before word rules.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from postpulse.llm.frames import broadcast_if_small, lower_ascii, stored

TOKEN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


class Rule(NamedTuple):
    name: str
    pattern: str
    tokens: list[str]
    verdict: str
    rank: int


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains, and for paths that start with ``path``.

    The last token of ``path`` may go on in the URL, so only whole tokens before it count as literals.
    """
    whole = re.findall(r"[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return Rule(host + path, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}",
                re.findall(r"[a-z0-9]+", host.lower()) + whole, verdict, 1_000_000 + len(host + path))


def word_rule(word: str, verdict: str = "block", host_only: bool = False) -> Rule:
    """A rule for a whole word, or words with signs between them, anywhere in the host or path, in any case."""
    before = r"^([^/]*[^a-z0-9/])?" if host_only else r"(^|[^a-z0-9])"
    return Rule(word, rf"(?i){before}{re.escape(word)}([^a-z0-9]|$)", re.findall(r"[a-z0-9]+", word.lower()), verdict, len(word))


def pattern_rule(name: str, pattern: str, verdict: str = "block", tokens: tuple[str, ...] = ()) -> Rule:
    """A rule for any regular expression; ``tokens`` are lower-case words that every URL it matches has, if there are any."""
    return Rule(name, pattern, list(tokens), verdict, len(name))


#: Words of adult, gambling, pharmacy, loan, piracy and link-spam sites.
BLOCKED_WORDS = ("adult", "porn", "porno", "xxx", "sex", "escort", "escorts", "nude", "nudes", "hentai", "camgirls", "onlyfans",
                 "casino", "casinos", "poker", "bets", "betting", "jackpot", "slots", "roulette", "bingo", "lottery",
                 "pills", "viagra", "cialis", "levitra", "tramadol", "payday", "forex", "replica-watches",
                 "warez", "torrent", "torrents", "keygen", "malware", "phishing", "spam", "backlinks")
#: Words that name a server of adverts or trackers when its host has them.
BLOCKED_HOST_WORDS = ("ads", "adserver", "doubleclick", "tracker", "popads")
WORD_RULES = (*map(word_rule, BLOCKED_WORDS), *(word_rule(w, host_only=True) for w in BLOCKED_HOST_WORDS),
              pattern_rule("numeric host", r"^[0-9]+(\.[0-9]+){3}(:[0-9]+)?(/|$)"))


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lower_ascii(address), F.lit(TOKEN), F.lit(0)))


def rule_table(spark: SparkSession, rules: tuple[Rule, ...]) -> DataFrame:
    return spark.createDataFrame(list(rules), "name string, pattern string, tokens array<string>, verdict string, rank int")


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``rules`` with the ``token`` of each that is rarest among ``addresses`` (address), or an empty one."""
    wanted = stored(rules.select(F.explode("tokens").alias("token")).distinct())
    seen = (addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
            .join(broadcast_if_small(wanted), "token").groupBy("token").count())
    return (rules.withColumn("token", F.explode_outer("tokens")).join(seen, "token", "left")
            .groupBy("name", "pattern", "verdict", "rank")
            .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.coalesce("token", F.lit("")).alias("token")))["token"].alias("token")))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] | DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` (url, ...) with ``host``, ``path``, the winning ``rule`` (or NULL) and ``verdict``.

    ``rules`` can also be a table with the fields of :class:`Rule` as columns.
    """
    table = rules if isinstance(rules, DataFrame) else rule_table(pages.sparkSession, rules)
    placed = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    addresses = (placed.select(F.concat("host", "path").alias("address")).where("address != ''").distinct())
    index = stored(rule_index(addresses, table))
    best = (addresses.withColumn("token", F.explode(F.array_append(_tokens(F.col("address")), F.lit(""))))
            .join(broadcast_if_small(index), "token")
            .where(F.expr("address rlike pattern"))
            .groupBy("address").agg(F.max(F.struct("rank", "name", "verdict")).alias("_won")))
    return (placed.withColumn("_address", F.concat("host", "path")).join(best.withColumnRenamed("address", "_address"), "_address", "left")
            .withColumns({"rule": F.col("_won.name"), "verdict": F.coalesce("_won.verdict", F.lit(default))})
            .drop("_address", "_won"))
