"""URL rules, personal data patterns and quality votes on small tables made up here."""

import random
import re

from postpulse.llm import pii, quality, urls


def test_url_rules_against_trying_every_rule(spark):
    rules = (*urls.WORD_RULES, urls.word_rule("web-cam"), urls.word_rule("Lucky"), urls.site_rule("net", "/ok/", "allow"),
             urls.pattern_rule("no letters", r"/[0-9]+/[0-9]+$"))
    rng = random.Random(2)
    words = ["casino", "Web-Cam", "cam", "lucky", "ads", "pills", "news", "12", "7", "ok", "x"]
    rows = [(i, f"http://{rng.choice(words)}.{rng.choice(['net', 'org'])}/{rng.choice(words)}/{rng.choice(words)}", "x") for i in range(300)]
    rows += [(300, "http://10.0.0.1/a", None), (301, None, None), (302, "", None), rows[0]]
    table = spark.createDataFrame(rows, "id int, url string, address string")

    def plain(url):
        parts = re.match(r"[^:]*://([^/?#]*)([^?#]*)", url or "")
        address = parts[1].lower() + parts[2] if parts else ""
        fits = [(r.rank, r.name, r.verdict) for r in rules if address and re.search(r.pattern, address)]
        return max(fits)[1:] if fits else (None, "allow")

    for given in (rules, urls.rule_table(spark, rules)):
        found = urls.judge_urls(table, given).collect()
        assert len(found) == len(rows) and "address" in found[0].asDict()
        assert {r["id"]: (r["rule"], r["verdict"]) for r in found} == {i: plain(url) for i, url, _ in rows}
    assert urls.judge_urls(table.limit(0), rules).count() == 0
    assert {r["verdict"] for r in urls.judge_urls(table, urls.rule_table(spark, rules).limit(0)).collect()} == {"allow"}


def test_secrets_and_cues_before_ordinary_words(spark, monkeypatch):
    # Secrets and numbers are made up for the test; the card numbers fail their check.
    secret = "9f3c" * 8
    rows = [(i, f'the 10.0.0.{i} and the house. the garden; token = "{secret[i:]}{i}"') for i in range(1, 13)]
    rows += [(20 + i, f"case no: 10.1.{i}.1") for i in range(12)]
    rows += [(50, "case no: AB-1234567, the CD-1234567"), (51, "case no: 4111111111111112"), (52, None), (53, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    cues = pii.learn_cues(docs)
    assert {r["cue"] for r in cues.collect()} == {'token = "', "no: "}
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs, cues).collect()}
    start = rows[0][1].index(secret[1:])
    assert found[1] == f"ip:4:12,secret:{start}:{len(rows[0][1]) - 1}"
    assert (found[50], found[51], found[52], found[53]) == ("id:9:19", "", "", "")
    monkeypatch.setattr(pii, "broadcast_if_small", lambda table: table)  # as with more patterns than can be broadcast
    monkeypatch.setattr(pii, "BROADCAST_ROWS", 0)
    assert sorted(pii.learn_cues(docs).collect()) == sorted(cues.collect())
    assert {r["doc_id"]: r["spans"] for r in pii.personal_data(docs, cues).collect()} == found


def test_a_rule_that_is_often_wrong_loses_its_weight():
    rng = random.Random(3)
    seen = {}
    for i in range(4000):  # one text in ten fails most rules; the last rule strongly rejects four in ten at random
        votes = [rng.choice((1, -1, -2, -2)) if i % 10 == 0 else 1 if rng.random() < 0.97 else -1 for _ in range(6)]
        votes = (*votes, -2 if rng.random() < 0.4 else 1)
        seen[votes] = seen.get(votes, 0) + 1
    prior, model = quality.fit_votes(list(seen.items()))
    assert quality.posterior((1,) * 6 + (-2,), prior, model) > 0.5 > quality.posterior((-2, -2, -1, 1, 1, 1, 1), prior, model)


def test_quality_counts_of_symbols_and_lines(spark):
    rows = [(1, "a # b\nc|d\na # b\n\n \na # b"), (2, None), (3, "<x> $5 & 7%"), (4, "same\nsame \nsame")]
    table = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, calm string")
    for row in quality.judge_quality(table).collect():
        text = dict(rows)[row["doc_id"]] or ""
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row["n_symbols"], row["n_dup_lines"], row["calm"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), "kept")
