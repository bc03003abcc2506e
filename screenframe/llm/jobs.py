"""The corpus operators applied to the tables of a data folder; every job takes ``(spark, data_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    inner_products,
    mixing,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    token_files,
    toxicity,
    url_reputation,
)
from screenframe.llm.storage import shared_folder, stored

SHARDS = 8
TOP_PHRASES = 2000
TOXIC_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the base rules' spans, and all spans."""
    base = [r.kind for r in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    of_base = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *map(count, base), F.sha2(secret_scan.span_text(of_base), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, its place there, and its shard after one more is added."""
    now, grown = sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), now).alias("shard"),
        sharding.shard_of(F.col("doc_id"), grown).alias("grown_shard"),
    )
    placed = sharding.numbered(stored(rows), "shard", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_dedup.exact_groups(_table(spark, data_dir, "documents"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's url; a page is good if its labels say quality 1 and toxic 0."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    outcomes = _table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return url_reputation.judge_urls(_table(spark, data_dir, "pages"), outcomes)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = _table(spark, data_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest inner products of every 20th vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", inner_products.whole_numbers(F.col("embedding")).alias("vector"))
    return inner_products.top_k(vectors, F.col("id") % 20 == 0)


def write_and_read_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the token files and a checksum of the ids read back from them."""
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, end_id=2)
    read = token_files.read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.rank_bytes()
    both = byte_bpe.encode_and_decode(F.col("text"), ranks).alias("both")
    return _table(spark, data_dir, "documents").select("doc_id", both).select("doc_id", "both.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, whether it keeps the fixed limits, and whether it breaks a rule learned from the labels.

    Documents over the limits teach no rules, as they go anyway.
    """
    described = _table(spark, data_dir, "documents").select("doc_id", quality_rules.statistics(F.col("text")).alias("found"))
    rows = stored(described.select("doc_id", "found.*"))
    labels = _table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    rules = quality_rules.train(rows.where(~quality_rules.breaks_limits()).join(labels, "doc_id"))
    judged = rows.withColumn("base_failed", quality_rules.breaks_limits()).withColumn("broken_rule", quality_rules.broken_rule(rules))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("broken_rule").isNull()).alias("kept"), "broken_rule",
    )


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every language's phrases whose words occur together most often for how often they occur."""
    return collocations.collocations(_table(spark, data_dir, "documents"), TOP_PHRASES)


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.Model:
    """Learned from the labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").where(~_held_out())
    return toxicity.train(toxicity.sample_labelled(docs, labels))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the labels, by a checksum of the id, is held out for evaluation."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
