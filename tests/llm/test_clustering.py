"""Clusters against a plain search over all centroids, on made-up vectors."""

import hashlib
import math
import random

import pytest

from postpulse.llm import clustering, queries

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, distance string"


def plain_clusters(rows, clusters=40, rounds=5):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    lots = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "~", v) for i, v in kept)
    centroids = [v for _, v in lots[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    return sorted(((i, n, d) for i, v in kept for d, n in [nearest(v)]), key=str), centroids


def made_up(n):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)]) for i in range(n)]
    rows += [(n + i, rows[i][1]) for i in range(20)]  # copies: equal centroids, hence ties
    odd = [0.5] * 64
    return rows + [(None, odd), (1, rows[1][1]), (-1, None), (-2, []), (-3, odd[:63]), (-4, odd + [1.0]), (-5, odd[:63] + [None]),
                   (-6, odd[:63] + [math.nan]), (-7, odd[:63] + [math.inf]), (-8, [0.0] * 64), (-9, [-1000.0] * 64)]


@pytest.mark.parametrize("n", [0, 400])
def test_clusters_of_every_vector(spark, scratch, n):
    rows = [(i, [float(f) if f is not None else None for f in v] if v is not None else None) for i, v in made_up(n or 20)]
    if not n:
        rows = rows[:5]  # fewer vectors than centroids
    vectors = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    vectors.repartition(5).write.parquet(f"{scratch}/embeddings.parquet")
    single = [(r["vec_id"], r["embedding"]) for r in vectors.collect()]  # as stored: single precision
    expected, centroids = plain_clusters(single)
    found = queries.clustered_vectors(spark, scratch).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in found), key=str) == expected
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for _, _, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_no_vectors_and_too_large_ones(spark):
    assert clustering.clustered(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(Exception, match="component beyond"):
        clustering.clustered(spark.createDataFrame([(1, [1e9] * 64, "", "")], SCHEMA)).count()
