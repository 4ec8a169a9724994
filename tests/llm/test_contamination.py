"""The contamination report over stored tables against a plain version."""

import hashlib
import random
import re

from postpulse.llm import decontaminate, queries


def test_report_against_every_window_of_every_item(spark, scratch):
    rng = random.Random(4)
    words = ["Alpha", "beta", "gamma9", "é", "of", "the"]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate((15, 20, 13, 3, 2, 14, 40, 1))] + [(90, None), (91, "?"), (None, "the of")]
    docs = [(i, " - ".join(rng.choice(words[:4]) for _ in range(rng.randrange(60)))) for i in range(40)]
    docs += [(100 + i, f"{docs[i][1]}. {items[i % 7][1].upper()}! {docs[i + 1][1]}") for i in range(20)] + [(200, None), (201, "")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def split(text):
        return re.findall(r"[a-z0-9éÉ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))  # É is no é here

    windows = {}
    for item, text in items:
        found = split(text)
        for i in range(max(1, len(found) - 12) if found else 0):
            windows.setdefault(tuple(found[i:i + 13]), set()).add(item)
    for row in queries.contaminated_documents(spark, scratch).collect():
        own = split(dict(docs)[row["doc_id"]])
        hit, ids = set(), set()
        for i in range(len(own)):
            for n in {len(w) for w in windows}:
                if len(own[i:i + n]) == n and (found := windows.get(tuple(own[i:i + n]))):
                    hit.update(range(i, i + n))
                    ids |= found
        listed = ",".join(sorted(str(i) for i in ids if i is not None))
        assert (row["n_words"], row["n_hit"], row["contaminated"]) == (len(own), len(hit), bool(hit) and 20 * len(hit) >= len(own))
        assert row["items_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_columns_named_like_results(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x", "y")], "doc_id bigint, text string, n_hit int, spans string, item_ids string")
    items = spark.createDataFrame([(5, "b c")], "item_id bigint, text string")
    found = decontaminate.contamination(docs, items)
    assert len(set(found.columns)) == len(found.columns) and found.first()["n_hit"] == 2
