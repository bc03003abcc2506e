"""Exact deduplication of documents, with very frequent texts split off first.

Texts are equal when they are identical without white space.  Only digests
move between executors, never texts.  Misra-Gries counters find the digests
that may hold a large share of all rows; their exact counts and winners are a
table of at most ``1 / min_share`` rows, which is broadcast, so their copies
are resolved where they lie.  All other digests meet in an ordinary shuffle,
where no group can be large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.storage import free_name, stored

WHITE_SPACE = " \t\n\x0b\f\r"

# Digests held by at least this share of all rows are resolved by broadcast.
MIN_SHARE = 0.01


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest its size and the row that stays: most characters, then smallest id, then first stored."""
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("id").isNull().alias("none"), "id", "row"))
    return rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("size"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest
    id; null ids come last.  Null, empty and all-blank texts are equal to each
    other.  Of repeated rows exactly one is kept.  An empty table gives an
    empty result; other columns are ignored.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.coalesce(F.char_length(text_col), F.lit(0)).alias("chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    # freqItems keeps 1 / min_share Misra-Gries counters per task and merges them:
    # it can name too many digests, never too few.
    frequent = rows.freqItems(["digest"], min_share).select(F.explode("digest_freqItems").alias("digest"))
    heavy = stored(_winners(rows.join(F.broadcast(frequent), "digest", "left_semi")))
    light = rows.join(F.broadcast(heavy.select("digest")), "digest", "left_anti")
    judged = rows.join(F.broadcast(heavy), "digest").unionByName(light.join(_winners(light), "digest"))
    return judged.select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_groups`` keeps, with all their columns."""
    key, kept_key = free_name(docs, "copy_key"), free_name(docs, "kept_key")
    kept = exact_groups(docs, id_col, text_col).where("kept").select(F.concat_ws(":", "text_sha256", id_col).alias(kept_key))
    rows = docs.withColumn(key, F.concat_ws(":", text_digest(F.col(text_col)), F.col(id_col)))
    # One row per key: repeated rows share id and text, and the join has already brought them together.
    return rows.join(kept, rows[key] == kept[kept_key], "left_semi").dropDuplicates([key]).drop(key)


EXACT_GROUPS_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256,
           coalesce(length(text), 0) AS chars
    FROM documents
), w AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM w
"""
