"""Token files: documents as token ids, packed with a static range asymmetric numeral system.

Documents go in ascending ``doc_id`` order (NULL first) and are grouped into
blocks of whole documents.  One frequency table, counted over all tokens, serves
every block, so blocks are coded and decoded independently.  Inside a block the
tokens are dealt in turn over up to ``LANES`` coder states that advance together
and share one stream of 32-bit words.  Every ``CHECKPOINT`` steps the states are
kept, so that decoding can start there, and a CRC-32 guards the ids of a block.

A token file is a folder: ``blocks`` has a Parquet row per block, ``table`` the
frequencies.  NULL and empty texts are just the end id.  An empty table gives an
empty file.  Rows that share a ``doc_id`` follow each other in order of their text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LANES = 1024
CHECKPOINT = 128
BLOCK_TOKENS = 262_144
SCALE = 20
LOW = np.uint64(1 << 31)
WORD_BITS, SCALE_BITS = np.uint64(32), np.uint64(SCALE)
#: A Python worker remembers at least this many recent words and at most twice as many, about 50 MB.
CACHED_WORDS = 150_000
#: Documents whose distinct words are looked up together.
BATCH = 1_500
#: Letters that lower-casing and normalizing leave as they are.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Signs after a letter begin a token of their own.
SIGN = f"([{LETTERS}])([.,:;!?%&*#$])"
#: Ends no token but its own.
MARK = "\0"
RAW = "part int, block int, doc_ids array<bigint>, sizes array<int>, ids binary, seen binary, counts binary"
CODED = "part int, block int, doc_ids array<bigint>, sizes array<int>, crc32 bigint, words binary, states binary, offsets array<int>"


class WordTokenizer:
    """Token ids of texts, for lower-casing tokenizers that split at white space and around punctuation.

    Each distinct word of a batch is looked up once among the recent words, and encoded
    if it is not there.  Words of plain letters go to the tokenizer's model directly, if it
    takes letters one by one; all others go through the whole tokenizer, many at a
    time, with ``MARK`` as a word of its own between them.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer, self.recent, self.older = Tokenizer.from_str(content), {}, {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        pieces = [split.pre_tokenize_str(letters) for letters in (*LETTERS, LETTERS)] if split else []
        self.letters = {ord(c): p[0][0] for c, p in zip(LETTERS, pieces)} if all(len(p) == 1 for p in pieces) else {}
        if not pieces or LETTERS.translate(self.letters) != pieces[-1][0][0]:
            self.letters = {}
        self.is_plain = re.compile(f"[{LETTERS}]+" if self.letters else "(?!)").fullmatch

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        mixed = []
        for word in words:
            if self.is_plain(word):
                self.recent[word] = np.array([t.id for t in self.model.tokenize(word.translate(self.letters))], np.uint32).tobytes()
            else:
                mixed.append(word)
        joined = [w for w in mixed if MARK not in w] if len(self.mark) == 1 else []
        groups = [joined[i:i + 500] for i in range(0, len(joined), 500)]
        texts = [f" {MARK} ".join(g) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, np.uint32)
            marks, data = 4 * np.flatnonzero(ids == self.mark[0]), ids.tobytes()
            self.recent.update(zip(group, map(data.__getitem__, map(slice, [0, *(marks + 4).tolist()], [*marks.tolist(), len(data)]))))
        for word in set(mixed).difference(joined):
            self.recent[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def recall(self, words: list[str]) -> list[bytes]:
        """The ids of distinct ``words``, learned if need be."""
        if len(self.recent) > CACHED_WORDS:
            self.recent, self.older = {}, self.recent
        unknown = [w for w in words if w not in self.recent]
        self.recent.update((w, self.older[w]) for w in unknown if w in self.older)
        self.learn([w for w in unknown if w not in self.older])
        return list(map(self.recent.__getitem__, words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        lowered = pa.array(map(_lowered, texts), pa.large_string())
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(lowered, SIGN, r"\1 \2"))
        coded = words.flatten().dictionary_encode()
        known, order = self.recall(coded.dictionary.to_numpy(zero_copy_only=False).tolist()), coded.indices.to_numpy()
        # Every word's ids are copied from those of the distinct words in one go.
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        pool, starts, taken = np.frombuffer(b"".join(known), np.uint32), np.cumsum(sizes) - sizes, sizes[order]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = pool[np.arange(ends[-1]) + np.repeat(starts[order] - ends[:-1], taken)]
        return np.split(ids, ends[words.offsets.to_numpy()[1:-1]])


def _lowered(text: str) -> str:
    """``text`` in lower case where Python and tokenizers surely agree on it, else as it is."""
    if "<|" in text:  # may be a special token, whose case counts
        return text
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


@cache
def _tokenizer(content: str) -> WordTokenizer:
    """One for all tasks of a Python worker."""
    return WordTokenizer(content)


def _blocks(content: str, end_id: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, docs, ids, total, block, part = _tokenizer(content), [], [], 0, 0, 0

        def row() -> pd.DataFrame:
            all_ids = np.concatenate(ids)
            counts = np.bincount(all_ids)
            seen = np.flatnonzero(counts)
            return pd.DataFrame({"part": [part], "block": [block], "doc_ids": [docs], "sizes": [[len(i) for i in ids]], "ids": [all_ids.tobytes()],
                                 "seen": [seen.astype(np.uint32).tobytes()], "counts": [counts[seen].astype(np.uint32).tobytes()]})

        for batch in batches:
            for first in range(0, len(batch), BATCH):
                some = batch.iloc[first:first + BATCH]
                part = int(some["part"].iloc[0])
                for doc, found in zip(some["doc_id"], tokenizer.encode([t or "" for t in some["text"]])):
                    docs.append(None if pd.isna(doc) else int(doc))
                    ids.append(np.append(found, np.uint32(end_id)))
                    total += len(ids[-1])
                    if total >= BLOCK_TOKENS:
                        yield row()
                        docs, ids, total, block = [], [], 0, block + 1
                pa.default_memory_pool().release_unused()  # other jobs share the machine with this worker
        if docs:
            yield row()
    return deal


def _tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for seen, counts in zip(batch["seen"], batch["counts"]):
            ids = np.frombuffer(seen, np.uint32)
            total = np.pad(total, (0, max(0, int(ids.max()) + 1 - len(total))))
            total[ids] += np.frombuffer(counts, np.uint32)
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"id": seen, "n": total[seen]})


def frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to the sum ``2 ** SCALE``, with at least 1 for each id that occurs."""
    if not counts.sum():
        return counts.astype(np.uint64)
    scaled = np.maximum(counts * ((1 << SCALE) - np.count_nonzero(counts)) // counts.sum(), 0) + (counts > 0)
    scaled[np.argmax(scaled)] += (1 << SCALE) - scaled.sum()
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, freq: np.ndarray) -> tuple[bytes, bytes, list[int]]:
    """The shared words, the kept states, and the word at which decoding goes on from each of them."""
    lanes, starts = min(LANES, len(ids)), np.cumsum(freq) - freq
    state, out, kept = np.full(lanes, LOW), [], []
    for step in reversed(range(-(-len(ids) // lanes))):
        symbols = ids[step * lanes:(step + 1) * lanes]
        x, f = state[:len(symbols)], freq[symbols]
        full = x >= (((LOW >> SCALE_BITS) << WORD_BITS) * f)
        out.append(x[full].astype(np.uint32))
        x[full] >>= WORD_BITS
        high, low = np.divmod(x, f)
        x[:] = (high << SCALE_BITS) + low + starts[symbols]
        if step % CHECKPOINT == 0:
            kept.append((state.copy(), len(out)))
    sizes = np.cumsum([0, *(len(w) for w in reversed(out))])
    return (np.concatenate(out[::-1]).tobytes(), np.concatenate([s for s, _ in reversed(kept)]).tobytes(),
            [int(sizes[len(out) - n]) for _, n in reversed(kept)])


def decode_block(words: bytes, states: bytes, offsets: list[int], size: int, freq: np.ndarray, slots: np.ndarray,
                 checkpoint: int = 0, checkpoints: int | None = None) -> np.ndarray:
    """The ids of a block of ``size`` tokens, or those from one checkpoint on for so many ``checkpoints``."""
    lanes, starts, stream = min(LANES, size), np.cumsum(freq) - freq, np.frombuffer(words, np.uint32).astype(np.uint64)
    first = checkpoint * CHECKPOINT
    last = -(-size // lanes) if checkpoints is None else min(first + checkpoints * CHECKPOINT, -(-size // lanes))
    state = np.frombuffer(states, np.uint64)[checkpoint * lanes:(checkpoint + 1) * lanes].copy()
    at, out = offsets[checkpoint], []
    for step in range(first, last):
        x = state[:size - step * lanes]
        slot = x & np.uint64((1 << SCALE) - 1)
        symbols = slots[slot]
        x[:] = freq[symbols] * (x >> SCALE_BITS) + slot - starts[symbols]
        low = np.flatnonzero(x < LOW)
        x[low] = (x[low] << WORD_BITS) | stream[at:at + len(low)]
        at += len(low)
        out.append(symbols)
    return np.concatenate(out)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write ``docs`` (doc_id, text) as a token file at ``path``, each document followed by ``end_id``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    ordered = (docs.select("doc_id", "text").repartitionByRange(F.col("doc_id"))
               .sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id()))
    ordered.mapInPandas(_blocks(content, end_id), RAW).write.option("compression", "zstd").parquet(f"{path}/raw")
    raw = spark.read.schema(RAW).parquet(f"{path}/raw")
    raw.select("seen", "counts").mapInPandas(_tally, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/table")
    freq = _frequencies(spark, path)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [encode_block(np.frombuffer(ids, np.uint32), freq) for ids in batch["ids"]]
            yield batch.drop(columns="ids").assign(
                crc32=[zlib.crc32(ids) for ids in batch["ids"]], words=[p[0] for p in packed],
                states=[p[1] for p in packed], offsets=[p[2] for p in packed])

    raw.drop("seen", "counts").mapInPandas(coded, CODED).write.parquet(f"{path}/blocks")


def _frequencies(spark: SparkSession, path: str) -> np.ndarray:
    rows = spark.read.schema("id bigint, n bigint").parquet(f"{path}/table").collect()  # the vocabulary at most
    counts = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row["id"]] = row["n"]
    return frequencies(counts)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of a token file: doc_id, start (ids before it), n_tokens, ids_crc32 and ids (unsigned 32-bit, little-endian).

    All ids are decoded and checked also without ``with_ids``, which only leaves out their column.
    """
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("part", "block", size.alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("all"))
    before = parts.select("part", (F.sum("all").over(Window.orderBy("part")) - F.col("all")).alias("before"))
    in_part = Window.partitionBy("part").orderBy("block")
    starts = sizes.join(before, "part").select(
        "part", "block", (F.col("before") + F.sum("size").over(in_part) - F.col("size")).alias("start"))
    freq = _frequencies(spark, path)

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))
        for batch in batches:
            for b in batch.itertuples():
                ids = decode_block(b.words, b.states, b.offsets, int(sum(b.sizes)), freq, slots)
                if zlib.crc32(ids.tobytes()) != b.crc32:
                    raise ValueError(f"damaged block {b.block} of part {b.part}")
                own = [i.tobytes() for i in np.split(ids, np.cumsum(b.sizes)[:-1])]
                found = pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in b.doc_ids], "Int64"),
                    "start": b.start + np.cumsum(b.sizes) - b.sizes, "n_tokens": b.sizes,
                    "ids_crc32": [zlib.crc32(i) for i in own]})
                yield found.assign(ids=own) if with_ids else found

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + (", ids binary" if with_ids else "")
    return blocks.join(starts, ["part", "block"]).mapInPandas(decoded, schema)
