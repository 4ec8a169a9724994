"""Corpus jobs over the stored tables: one function per job, taking the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from postpulse.session import new_run_folder
from postpulse.llm.frames import stored
from postpulse.llm import clustering, decontaminate, filter_audit, language, mixing, neardup, pages, pii, quality, sharding, tokens, toxicity, urls


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", "text")
    items = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    listed = F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ",")
    return decontaminate.contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), "contaminated")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return mixing.mix_plan(docs).select("doc_id", "source", "size", "source_size", "target", "taken")


#: Sites with a fixed verdict; the longest fitting rule counts.
SITE_RULES = (
    urls.site_rule("org", "/", "allow"),
    urls.site_rule("example.org", "/es/", "block"),
    urls.site_rule("example.org", "/en/1", "block"),
    urls.site_rule("com", "/fr/", "allow"),
    urls.site_rule("com", "/de/", "block"),
)


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, with the site rule that says so; word rules judge the other URLs."""
    addresses = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    judged = urls.judge_urls(addresses, SITE_RULES + urls.WORD_RULES)
    is_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return judged.select("page_id", "host", "path", F.when(is_site, F.col("rule")).alias("rule"), "verdict")


def judged_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts that describe each document's quality, and whether it is worth keeping."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return quality.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 per cent of their four-word shingles."""
    return neardup.near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those with a known language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.identify(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def tokenized_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document lies in a token file of the whole table, read back from that file."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_run_folder(spark, "tokens")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokens.write_tokens(docs, path, os.path.join(folder, "word_bpe_49k.json"))
    return tokens.read_tokens(spark, path, with_ids=False)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = pages.main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    labelled = toxicity.labelled_texts(docs, labels)
    lexicon = toxicity.learn_lexicon(labelled)
    scored = toxicity.matched(docs, lexicon, toxicity.fit_score(labelled, lexicon))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pii.personal_data(docs, pii.learn_cues(docs))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five common filters remove from each source, in every order of the filters."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return filter_audit.interactions(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """The shard of each document and its place there; all shards hold nearly the same number of bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sizes = stored(sharding.slot_sizes(docs))
    maps = new_run_folder(spark, "slot_maps")
    sharding.publish_map(sharding.balanced_map(sizes, shards), maps)
    placed = sharding.shard_positions(docs, sizes, sharding.read_map(spark, maps),
                                      size=sharding.stored_bytes(), text_crc32=F.crc32(F.coalesce("text", F.lit(""))))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 40 centroids for each embedding, after five rounds of moving the centroids."""
    return clustering.clustered(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
