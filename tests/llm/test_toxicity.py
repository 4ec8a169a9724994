"""Toxicity from learning to scoring, on made-up texts."""

import pytest

from postpulse.llm import queries, toxicity


@pytest.mark.parametrize("word", ["w0rthless", "idiott", "idi0t", "m0ron", "wor$thless", "clowns"])
def test_misspelled_words_of_a_text_match(word):
    lexicon = toxicity.FuzzyLexicon(["worthless", "idiot", "moron", "clown"], frozenset({"crown", "clown5"}))
    assert toxicity._matches(f"you are {word}, and more", lexicon, {}) == (0, 1, 0)
    assert toxicity._matches("the crown, it 1s gold", lexicon, {}) == (0, 0, 0)


def test_toxic_documents(spark, scratch):
    plain = ["the garden is green today", "we read a book about rivers", "a crown of gold and silver", "they play music in the evening"]
    insults = ["you stupid clown go away", "what a clown you are", "nobody likes a clown like you"]
    rows = [(i, (insults if i % 4 == 0 else plain)[i % 3]) for i in range(400)]
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    odd = [(1000, None), (1001, ""), (1002, "such a cl0wn"), (1003, "long words " * 20_000), (None, "a clown")]
    spark.createDataFrame([(*row, "x") for row in rows + odd], "doc_id bigint, text string, score string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels + [(1001, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = queries.toxic_documents(spark, scratch)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == 405
    predicted = {r["doc_id"]: r["predicted"] for r in found.collect()}
    assert all(predicted[i] == int(i % 4 == 0) for i in range(400))
    assert (predicted[1000], predicted[1001], predicted[1003], predicted[None]) == (0, 0, 0, 1)
    assert all(0 <= r["score"] <= 1 for r in found.collect())


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert queries.toxic_documents(spark, scratch).count() == 0
