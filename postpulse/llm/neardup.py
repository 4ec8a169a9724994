"""Near-duplicate documents by min-max hashing.

Texts are sets of word shingles.  Each hash function gives two signature values,
the least and the greatest over the set, so a signature needs half as many hash
evaluations as plain minhash; both agree between two sets with a probability
equal to their Jaccard similarity.  Bands of four values put similar sets into
common buckets.  Inside each bucket the links are confirmed on the full sets.

Nothing is expanded into all pairs: sets that are equal count once, and a bucket
gives only the links of a spanning forest, found by walking from text to linked
text.  Buckets too large for one task are split into blocks, and every two
blocks meet in a task of their own, so no link is lost.

NULL and empty texts have no shingles and are linked with nothing; a text with
fewer words than a shingle is one shingle.  Rows are told apart by id and text, so
different texts without an id, or with the same one, stay apart.  Repeated rows
fall together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postpulse.llm.frames import stored

SEEDS = 32
BAND = 4
BANDS = 2 * SEEDS // BAND
#: Shingles that one block of a bucket holds, about; two blocks meet in a task.
BLOCK_SHINGLES = 1_000_000
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(20240303)
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
FACTORS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``words``-word shingles of ``text``, A-Z lower-cased."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    inside = np.concatenate(([False], ~SPACES[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    begun = np.zeros(len(data), np.int64)
    begun[starts] = starts
    place = (np.arange(len(data)) - np.maximum.accumulate(begun)).astype(np.uint64)
    codes = _mixed(BYTE_CODES[data] + place * ODD)
    codes[SPACES[data]] = 0
    hashes = _mixed(np.add.reduceat(codes, starts) + (ends - starts).astype(np.uint64))
    n = min(words, len(hashes))
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += _mixed(hashes[k:len(hashes) - n + 1 + k] + FACTORS[k % 64])
    return np.unique(_mixed(total + np.uint64(n)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least and greatest value of the set under each hash function."""
    out = np.empty(2 * SEEDS, np.uint64)
    for i in range(SEEDS):
        values = shingles * FACTORS[2 * i] + FACTORS[2 * i + 1]
        values ^= values >> np.uint64(32)
        values *= FACTORS[(2 * i + 7) % 64]
        out[2 * i], out[2 * i + 1] = values.min(), values.max()
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One hash per band; a band takes values of different hash functions."""
    rows = values.reshape(SEEDS, 2).T.reshape(BANDS, BAND)
    out = np.arange(BANDS, dtype=np.uint64) * ODD
    for k in range(BAND):
        out = _mixed(out + rows[:, k])
    return out.view(np.int64)


def row_key() -> Column:
    """What tells the rows of a table (doc_id, text) apart; rows without an id sort last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def _signed(words: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                rows.append((len(found), node_of(found), bands(signature(found))) if len(found) else (0, None, None))
            yield batch[["key"]].join(pd.DataFrame(rows, columns=["n_shingles", "node", "bands"], index=batch.index))
    return sign


def linked(sets: list[np.ndarray], similarity: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between ``sets`` with at least ``similarity`` per cent in common."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    inside = np.zeros(codes.max() + 1, np.int32)
    left, queue = np.arange(len(sets)), []
    while len(left):
        if not queue:
            queue, taken = [int(left[0])], np.arange(len(left)) == 0
        else:
            current = queue.pop()
            inside[own[current]] = 1
            common = np.add.reduceat(inside[codes], np.cumsum(sizes[left]) - sizes[left])
            inside[own[current]] = 0
            taken = 100 * common >= similarity * (sizes[current] + sizes[left] - common)
            yield from ((current, int(i)) for i in left[taken])
            queue.extend(map(int, left[taken]))
        if taken.any():
            codes, left = codes[np.repeat(~taken, sizes[left])], left[~taken]


def _confirmed(words: int, similarity: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, found = None, {}

        def links() -> pd.DataFrame:
            nodes = list(found)
            pairs = linked(list(found.values()), similarity) if len(nodes) > 1 else ()
            return pd.DataFrame([(nodes[a], nodes[b]) for a, b in pairs], columns=["a", "b"])

        for batch in batches:
            out = []
            for key, one, two, node, text in zip(*(batch[c] for c in ("bucket", "one", "two", "node", "text"))):
                if (key, one, two) != task:
                    out.append(links())
                    task, found = (key, one, two), {}
                shingles = shingle_set(text, words)
                if node == node_of(shingles):  # another text may share the id and hash
                    found[node] = shingles
            yield pd.concat(out) if out else pd.DataFrame([], columns=["a", "b"])
        yield links()
    return confirm


def node_of(shingles: np.ndarray) -> bytes:
    """128 bits that name a set of shingles."""
    return np.array([np.add.reduce(_mixed(shingles)), np.add.reduce(_mixed(shingles ^ ODD))]).tobytes()


def confirmed_links(docs: DataFrame, nodes: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links (a, b) between ``nodes`` that connect all that share a bucket and are similar enough."""
    members = nodes.select("node", "first_row", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = (members.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"))
               .where("n > 1").groupBy("n", "size", "who").agg(F.min("bucket").alias("bucket"))  # equal buckets of other bands
               .select("bucket", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    tasks = stored(members.join(buckets, "bucket").withColumn("block", block)
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .select("bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "first_row"))
    texts = docs.select(row_key().alias("first_row"), "text").join(tasks.select("first_row").distinct(), "first_row", "left_semi")
    return (tasks.join(texts.dropDuplicates(["first_row"]), "first_row").select("bucket", "one", "two", "node", "text")
            .repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
            .mapInPandas(_confirmed(words, similarity), "a binary, b binary"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, as ``root``, for all nodes of ``links`` (a, b).

    Every node is tied to the least of its neighbours, first the greater ones
    and then the smaller ones, until nothing changes; each component is then a star.
    """
    def tied(pairs: DataFrame, greater: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if greater else pairs
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = both.join(least, "a")
        if greater:
            return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        return moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", "root")).where("a != b").distinct()

    pairs = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs), None
    while True:
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before, pairs = state, stored(tied(tied(pairs, True), False))


def _grouped(docs: DataFrame, words: int, similarity: int) -> DataFrame:
    """Per row of ``docs``: its key, n_shingles, and the least key of its component as ``first``."""
    signed = stored(docs.select(row_key().alias("key"), "text").mapInPandas(
        _signed(words), "key struct<no_id: boolean, doc_id: bigint, text_hash: bigint>, n_shingles bigint, node binary, bands array<bigint>"))
    nodes = stored(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("key").alias("first_row"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    roots = stored(components(confirmed_links(docs, nodes, words, similarity)))
    named = nodes.select("node", "first_row").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("first_row").alias("first"))
    found = named.join(names, "root").select("node", "first")
    return signed.join(found, "node", "left").select("key", "n_shingles", F.coalesce("first", "key").alias("first"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (its least doc_id) and ``kept``."""
    return _grouped(docs, words, similarity).select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("key") == F.col("first")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the least doc_id."""
    kept = stored(_grouped(docs, words, similarity).where("key = first").groupBy(F.col("key").alias("_kept")).agg(F.count("*").alias("_rows")))
    rows = docs.withColumn("_key", row_key()).join(kept, F.col("_key") == F.col("_kept"))
    once = rows.where("_rows = 1").unionByName(rows.where("_rows > 1").dropDuplicates(["_key"]))
    return once.select(docs.columns)
