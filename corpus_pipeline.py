"""From raw documents to training tokens: five stages, each of which works on what the one before it kept.

``run`` writes every stage's result as Parquet to the shared folder and reads
it back, so a stage that fails can be repeated without the ones before it.

Every stage takes documents with ``doc_id``, ``text``, ``source`` and any other
columns, whatever their names, and all but the last return the same columns.
Null texts count as empty.  Null and repeated ids are fine: decisions are made
on rows.  Texts are never cut, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.llm import byte_bpe, exact_dedup, jobs, mixing, simhash, toxicity
from screenframe.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity model, trained on the folder's labels, does not reject."""
    model = jobs.toxicity_model(spark, docs, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < jobs.TOXIC_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; texts without words are near copies of each other."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct("*").alias("document"))
    return mixing.mix(sized).select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document")).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers, and whether they decode to its text."""
    ranks = byte_bpe.rank_bytes()
    encoded = docs.select("doc_id", "text", byte_bpe.encode_and_decode(F.col("text"), ranks).alias("both"))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "both.ids", (F.col("both.decoded") == text).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages applied to the documents of ``sf_dir`` in order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
