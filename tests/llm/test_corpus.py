"""Corpus operators against plain versions of themselves, on small rows made up here, odd ones included."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import decontaminate, language, mixing, neardup, pages, pii, quality, tokens, toxicity, urls

WORDS = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
DOCS = "doc_id bigint, text string, lang string, source string, n_words string"


def text(start: int, n: int) -> str:
    return " ".join(WORDS[(start + i * 7) % 400] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """With a null and an empty text, a null id and source, a repeated row, copies, and a column named like a result."""
    rows = [(1, text(0, 60)), (2, text(0, 60)), (3, text(0, 58) + " x y"), (4, text(100, 60)), (5, None), (6, ""), (7, "one two"),
            (8, text(200, 3000)), (None, text(300, 50)), (4, text(100, 60)), (9, text(50, 40) + "\n" + text(50, 40)), (10, "One  Two ")]
    return spark.createDataFrame([(i, t, "en", None if i == 7 else f"s{(i or 0) % 3}", "x") for i, t in rows], DOCS)


def test_contaminated_words(spark, docs):
    items = [(1, text(0, 20)), (2, "one two"), (3, None), (4, "!"), (5, text(50, 13))]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    assert found.count() == docs.count()
    hits = {r["doc_id"]: (r["n_hit"], sorted(r["item_ids"] or [])) for r in found.collect()}
    assert hits[1] == hits[2] == hits[3] == (20, [1]) and hits[7] == hits[10] == (2, [2]) and hits[9] == (26, [5]) and hits[5] == (0, [])
    cut = decontaminate.without_spans(found).where("doc_id = 1").first()["text"]
    assert cut == " ".join(text(0, 60).split()[20:])


def test_mix_meets_its_targets(docs):
    plan = mixing.mix_plan(docs).collect()
    total = sum(r["size"] for r in plan)
    by_source = {r["source"]: (r["source_size"], r["target"]) for r in plan}
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in by_source.items():
        taken = sum(r["taken"] for r in plan if r["source"] == source)
        assert target <= 2 * size and abs(taken - target) <= 2
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in plan)


def test_near_duplicates_against_all_pairs(docs):
    def shingles(t):
        w = re.findall(r"\S+", (t or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.collect() if r["doc_id"] is not None]
    least = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    found = {r["doc_id"]: r["component_id"] for r in neardup.near_duplicates(docs).collect() if r["doc_id"] is not None}
    assert found == least
    kept = neardup.without_near_duplicates(docs)
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"]) == sorted({v for v in least.values()}) and kept.columns == docs.columns


def test_different_texts_without_or_with_equal_ids_stay(spark):
    rows = [(None, text(0, 60)), (None, text(100, 60)), (None, text(100, 59) + " x"), (5, text(200, 60)), (5, text(300, 60)), (6, text(300, 60)), (None, None)]
    kept = neardup.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = {(r["doc_id"], r["text"]) for r in kept}
    assert len(kept) == 5 and {rows[0], rows[3], rows[4], rows[6]} < found and len(found & {rows[1], rows[2]}) == 1


def test_blocks_of_a_bucket_lose_no_link(docs, monkeypatch):
    whole = {tuple(r) for r in neardup.near_duplicates(docs).collect()}
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 40)
    assert {tuple(r) for r in neardup.near_duplicates(docs).collect()} == whole


def test_language_of_clear_texts(spark):
    known = [("the cat and the dog are in the house with them", "en"), ("der Hund und die Katze sind nicht in dem Haus", "de")] * 3
    profiles = language.learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    rows = [(1, "the house and the cat"), (2, "die Katze und der Hund nicht"), (3, None), (4, "12 !?")]
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(spark.createDataFrame(rows, "doc_id bigint, text string"), profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_texts_in_unlearned_languages_go(spark):
    english = ("All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should "
               "act towards one another in a spirit of brotherhood. Everyone has the right to life, liberty and the security of person.")
    german = ("Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen "
              "einander im Geist der Brüderlichkeit begegnen. Jeder hat das Recht auf Leben, Freiheit und Sicherheit der Person.")
    polish = "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem."
    rows = [(1, english, "en"), (2, german, "de"), (3, polish, None), (4, "the right of others", None), (5, "das Recht der anderen", None), (6, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language.learn_profiles(docs)
    kept = language.in_known_language(docs, profiles, language.least_score(docs, profiles))
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 4, 5}


def test_languages_are_learned_from_every_text(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", range(27, 0, -1), k=rng.randrange(3, 40))) for _ in range(25_000)]  # made-up words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("lang", F.lit("xx"))
    profiles = language.learn_profiles(docs)
    assert np.array_equal(profiles["xx"], language.ranked_grams("\n".join(texts))[0][:language.PROFILE])
    scores = [r["score"] for r in language.identify(docs, profiles).where("lang_pred = 'xx'").collect()]
    lowest = language.BELOW_LOWEST * np.percentile(scores, 0.1)
    assert lowest < language.MOST_ASKED and lowest - 1e-4 <= language.least_score(docs, profiles) <= lowest


def test_token_file_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(20, "It's A.B, c.  x\x1cy <|endoftext|> É́ Ⅷ z ... ."), (21, "İstanbul ΣΑΣ 12,5 a, b")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    tokens.write_tokens(both, scratch, file)
    found = tokens.read_tokens(spark, scratch).orderBy("start").collect()
    encode, at = Tokenizer.from_file(file), 0
    for row, (doc, content) in zip(found, both.orderBy(F.col("doc_id").asc_nulls_first(), "text").collect(), strict=True):
        ids = np.array(encode.encode(content or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert (row["doc_id"], row["start"], row["ids"], row["ids_crc32"]) == (doc, at, ids, zlib.crc32(ids))
        at += row["n_tokens"]


def test_decoding_from_a_checkpoint():
    ids = np.random.default_rng(1).geometric(0.01, 300_001).astype(np.uint32)
    freq = tokens.frequencies(np.bincount(ids))
    words, states, offsets = tokens.encode_block(ids, freq)
    slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
    assert np.array_equal(tokens.decode_block(words, states, offsets, len(ids), freq, slots), ids)
    step = tokens.CHECKPOINT * tokens.LANES
    assert np.array_equal(tokens.decode_block(words, states, offsets, len(ids), freq, slots, 1, 1), ids[step:2 * step])


def test_quality_counts(docs):
    for row in quality.judge_quality(docs.drop("n_words").withColumn("t", F.col("text"))).collect():
        words = (row["t"] or "").split()
        spans = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if spans[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), len("".join(words)), len(covered))


def test_quality_outweighs_one_weak_vote(spark):
    # Made-up texts: with every eighth word a hashtag, with 3 of 60 lines repeated, and of symbols only.
    tagged = " ".join(("#" if i % 8 == 0 else "") + w for i, w in enumerate(text(3, 200).split()))
    lines = [" ".join(line) for line in np.random.default_rng(1).choice(WORDS, (57, 12))]
    rows = [(i, text(i, 80)) for i in range(10, 100)] + [(1, tagged), (2, "\n".join(lines + lines[:3])), (3, text(0, 90).replace(" ", "%%% "))]
    rows += [(i, text(i, 90).replace(" ", "$$ ")) for i in range(100, 110)]
    judged = {r["doc_id"]: r["kept"] for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert judged[1] and judged[2] and not judged[3] and not any(judged[i] for i in range(100, 110))


def test_misspelled_and_quoted_insults():
    lexicon = toxicity.FuzzyLexicon(["worthless", "clown"])
    assert lexicon.find("worthles") == lexicon.find("worthlesss") == lexicon.find("w0rthless") == ("worthless", 1)
    assert lexicon.find("clown") == ("clown", 0) and lexicon.find("crown") is None and lexicon.find("worth") is None
    assert toxicity._matches('you worthless clown', lexicon, {}) == (2, 0, 0)
    assert toxicity._matches('they called him "a clown" there', lexicon, {}) == (0, 0, 1)


def test_page_text(spark):
    menu = "<nav><a>Home</a></nav>"
    rows = [(1, "http://a.org/1", f"{menu}<article><h1>A &amp; B</h1><p>one<br>two<b>x</b><p>three<div class=ad>Buy</div></article>"),
            (2, "http://b.org/1", "<div>Our site</div><p>First story</p>"), (3, "http://b.org/2", "<div>Our site</div><p>Second story</p>"),
            (4, None, None), (5, "http://c.org/", "<script>if (a<b) '<p>'</script>plain")]
    found = {r["page_id"]: r["text"] for r in pages.main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[1] == "A & B\none twox\nthree" and found[4] == "" and found[5] == "plain"
    assert found[3].endswith("Second story") and found[2].endswith("First story")
    assert pages.shared_places(["Our site", "Second story"], ["Our site", "First story"]) == [0]


def test_url_rules(spark):
    rules = (urls.site_rule("org", "/", "allow"), urls.site_rule("a.org", "/en/1", "block"), urls.word_rule("casino"))
    rows = [(1, "http://X.a.ORG/en/12?q"), (2, "https://b.org/en/1"), (3, "http://b.org"), (4, None), (5, "http://casino.net/"), (6, "a.org/en/1"), (7, "http://za.org/en/1")]
    found = {r["id"]: (r["rule"], r["verdict"]) for r in urls.judge_urls(spark.createDataFrame(rows, "id int, url string"), rules).collect()}
    assert found == {1: ("a.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("casino", "block"),
                     6: (None, "allow"), 7: ("org/", "allow")}


def test_personal_data(spark):
    # Numbers and addresses are made up for the test.
    content = "mail a@b.c+x@d.ee, 1.2.3.4.5.6.7.8 and 300.1.1.1; +1 (555) 010-9999 é 4111 1111 1111 1111"
    assert [content[s:e] for _, s, e in pii.fixed_spans(content)] == [
        "a@b.c", "+x@d.ee", "1.2.3.4", "5.6.7.8", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    rows = [(i, f"user code: {9 * i}.{i}.{i}.{i}") for i in range(1, 20)] + [(50, "user code: AB-1234567"), (51, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs, pii.learn_cues(docs)).collect()}
    assert found[50] == "id:11:21" and found[51] == ""


def test_cue_learned_from_phone_numbers_only(spark):
    # Numbers are made up for the test.
    rows = [(i, f"phone: +1 555 010 {1000 + i}") for i in range(1, 20)] + [(50, "phone: 555-010-9999")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in pii.personal_data(docs, pii.learn_cues(docs)).collect()}
    assert found[50] == "id:7:19"


def test_empty_tables(spark, docs, scratch):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontaminate.contamination(none, items).count() == mixing.mixed_documents(none).count() == neardup.near_duplicates(none).count() == 0
    assert quality.judge_quality(none.drop("n_words")).count() == language.identify(none, {}).count() == 0
    tokens.write_tokens(none, scratch, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert tokens.read_tokens(spark, scratch).count() == pii.personal_data(none, pii.learn_cues(none)).count() == 0


def test_words_encoded_together_equal_whole_texts():
    # Made-up texts with marks, control characters, accents, signs and special tokens in odd places.
    texts = ["a\0b c", "\0", "x \0 y", "", "  ", "\x1c a\x1db", "don't stop, it's. ok.", "É é ́x ß%x É'S.", "a<|endoftext|>b.",
             "<|ENDOFTEXT|> x", "a,\tb.\nc.. d", "İstanbul ΣΑΣ Σ", "x\x85y\xa0z a.b,c %a%% a'll.", "١٢٣ 12 3.5,"]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = tokens.WordTokenizer(file.read())
    whole = [tokenizer.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [found.tolist() for found in tokenizer.encode(texts)] == whole
