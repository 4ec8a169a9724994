"""The filter audit against counting by hand, over made-up documents."""

import itertools
import random
import re

import pytest

from postpulse.llm import filter_audit, queries

SCHEMA = "doc_id bigint, text string, source string, part string, id string, A string"
LABELS = "doc_id bigint, quality int, toxic int"


def failed(rows):
    """{(source, id): letters of the filters that the document fails}"""
    out = {}
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(i < doc_id and (t or "") == text for i, t, _ in rows)}
        out[source or "", doc_id] = {name for name, fail in fails.items() if fail}
    return out


def counted(rows, labels):
    fails, quality = failed(rows), {i: (q, t) for i, q, t in labels}
    result, shapley = {}, {}
    for part in {part for part, _ in fails}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = {i for p, i in fails if p == part}
            everyone = set(left)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[part, i]}
                early = {i for i in everyone - left if name in fails[part, i]}
                left -= gone
                only = sum(fails[part, i] == {name} for i in everyone)
                result[part, order, step] = (len(left), len(gone), len(early), only, sum(quality.get(i, (0, 0))[0] == 1 for i in gone),
                                             sum(quality.get(i, (0, 0))[1] == 1 for i in gone))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return {(part, order, step): (*row, shapley[part, order[step - 1]]) for (part, order, step), row in result.items()}


def made_up(n: int):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words[:rng.choice([60, 500])], k=rng.choice([20, 150, 199, 200, 400])))
             + rng.choice(["", "", " #", " " + "X" * 60]) for _ in range(n // 2)] + [None, "", " "]
    return [(i * 1000, rng.choice(texts), rng.choice(["web", "web", "web", "books", None, ""])) for i in range(n)]


def test_counts_of_every_order(spark, scratch):
    rows = made_up(300) + [(7, "one long text " * 5000, "web")]
    labels = [(i, n % 3 % 2, int(n % 7 == 0)) for n, (i, _, _) in enumerate(rows) if n % 2] + [(3, 1, 1), (7, None, None)]
    spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{scratch}/labels.parquet")
    found = queries.filter_interactions(spark, scratch)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == counted(rows, labels)


def test_no_documents_no_rows_and_missing_ids(spark):
    labels = spark.createDataFrame([], LABELS)
    assert filter_audit.interactions(spark.createDataFrame([], SCHEMA), labels).count() == 0
    docs = spark.createDataFrame([(None, "a", "s"), (None, "b", "s"), (4, "a", "s"), (5, "c", "s"), (5, "c", "s")], "doc_id bigint, text string, source string")
    first = filter_audit.interactions(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["removed"], first["kept"]) == (1, 3)  # the copy without an id goes; the repeated row counts once


@pytest.mark.parametrize("seed", range(20))
def test_merge_of_sorted_lists(seed):
    rng = random.Random(seed)
    lists = [sorted(rng.sample(range(300), rng.choice([0, 1, 40, 250]))) for _ in range(5)]
    expected = {}
    for i in range(300):
        held = sum(1 << n for n, ids in enumerate(lists) if i in ids)
        if held:
            expected[held] = expected.get(held, 0) + 1
    assert dict(filter_audit.shared_ids(lists)) == expected
