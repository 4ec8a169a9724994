"""Benchmark decontamination with a broadcast hash set of benchmark n-grams.

Benchmark items are cut into windows of ``window`` consecutive words (an item
with fewer words is one window).  Every window of a document is
looked up in the broadcast hash set of n-grams by their longest word; all words of a
match are then compared, so sharing that word alone never counts.  Words are lower-cased runs of letters, digits and
non-ASCII characters.

NULL and empty texts have no words and no hits.  Items without words are
ignored.  Repeated rows each get the result of their text.  An empty table of
documents gives an empty result, an empty benchmark no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from postpulse.llm.frames import BROADCAST_ROWS, broadcast_if_small, lower_ascii, stored

WINDOW = 13
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same after lower-casing, and the other way round.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word, as written, with what separates it from the next one.
PIECE = r"^[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*|[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"


def words_of(text: Column) -> Column:
    """Lower-cased words of ``text``; NULL for NULL."""
    return F.array_remove(F.split(F.regexp_replace(lower_ascii(text), NOT_WORD, " "), " "), "")


def benchmark_grams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The distinct windows of ``benchmark`` (item_id, text): gram, n_gram and the item_ids that have it.

    ``key`` is the longest word of the window, as long words are rare, and ``key_place`` its place there.
    """
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
    return (benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(words, i, window))).alias("gram"))
            .groupBy("gram").agg(F.collect_set("item_id").alias("item_ids")).withColumn("n_gram", F.size("gram"))
            .withColumn("key_place", F.array_position(F.transform("gram", F.octet_length), F.array_max(F.transform("gram", F.octet_length))) - 1)
            .withColumn("key", F.get("gram", F.col("key_place").cast("int"))))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per distinct (doc_id, text) with a hit: ``n_hit`` words, their ``spans`` and the ``item_ids`` found.

    ``spans`` holds (first word, end) pairs, 1-based with exclusive end, in order and without overlap.
    """
    grams = stored(benchmark_grams(benchmark, window))
    parts = grams.count() // BROADCAST_ROWS + 1
    texts = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    hits = None
    for part in range(parts):  # more than one only for benchmarks beyond the size that is safe to broadcast
        table = F.broadcast(grams.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part))
        # The outer form keeps Spark from testing the words in a filter, which would split the text twice.
        found = (texts.select("doc_id", "text", "words", F.posexplode_outer("words").alias("place", "key"))
                 .join(table, "key").withColumn("start", (F.col("place") - F.col("key_place") + 1).cast("int"))
                 .where((F.col("start") > 0) & (F.slice("words", F.greatest("start", F.lit(1)), F.col("n_gram")) == F.col("gram")))
                 .select("doc_id", F.xxhash64("text").alias("text_hash"), "start", (F.col("start") + F.col("n_gram")).alias("end"), "item_ids"))
        hits = found if hits is None else hits.union(found)
    merged = (hits.groupBy("doc_id", "text_hash")
              .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("found"),
                   F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    spans = F.aggregate("found", F.array().cast("array<struct<start:int,end:int>>"), _add_span)
    return (merged.withColumn("spans", spans).drop("found")
            .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])))


def _add_span(spans: Column, span: Column) -> Column:
    """Append ``span`` to sorted ``spans``, joined with the last one where they touch."""
    last = F.element_at(spans, -1)
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    touches = (F.size(spans) > 0) & (F.try_element_at(spans, F.lit(-1))["end"] >= span["start"])
    return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(joined))).otherwise(
        F.concat(spans, F.array(span)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids, spans and ``contaminated``.

    A document is contaminated when at least one in ``share`` of its words is hit.
    The new columns replace those of the same names.
    """
    docs = docs.drop("n_hit", "item_ids", "spans")
    hits = stored(benchmark_hits(docs, benchmark, window)).withColumnRenamed("doc_id", "_doc")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    judged = (docs.withColumns({"n_words": size, "_hash": F.xxhash64("text")})
              .join(broadcast_if_small(hits), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_hash") == F.col("text_hash")), "left")
              .drop("_doc", "_hash", "text_hash"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return judged.withColumns({"n_hit": n_hit, "contaminated": (n_hit > 0) & (n_hit * share >= F.col("n_words"))})


def without_spans(judged: DataFrame) -> DataFrame:
    """Cut the hit words, with what separates each from the next, out of ``text`` of a :func:`contamination` result."""
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    kept = F.filter(pieces, lambda piece, i: ~F.exists("spans", lambda s: (i + 1 >= s["start"]) & (i + 1 < s["end"])))
    return judged.withColumn("text", F.when(F.col("n_hit") > 0, F.array_join(kept, "")).otherwise(F.col("text")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs`` without the contaminated documents."""
    found = stored(contamination(docs.select("doc_id", "text"), benchmark, window, share).where("contaminated")
                   .select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_hash")).distinct())
    return docs.join(broadcast_if_small(found), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")
