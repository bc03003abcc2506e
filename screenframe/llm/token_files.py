"""Files of token ids in byte-aligned variable-length coding.

Ids are replaced by their frequency rank over the whole corpus, so that common
ones are small.  A document's ranks are stored in two streams: control bytes,
which hold the byte lengths of four ranks each, and the ranks' bytes, low byte
first.  A table over all control bytes says where every byte belongs, so numpy
decodes a document without a loop.

A folder of token files holds two Parquet tables: ``ids`` lists the token ids
by rank, and ``documents`` has one row per document, in ascending id order
within and between files.  Parquet is the container because Spark writes it to
any store, and commits it only as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.llm.storage import stored
from screenframe.llm.word_ids import word_ids

TOKENIZER_FILE = "word_bpe_49k.json"

# Documents whose ids are counted at once: a count takes as long as the vocabulary is large.
COUNTED_TOGETHER = 100

# For each control byte, which of the 4 x 4 possible bytes of its ranks are present.
PRESENT = np.arange(4) <= (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3)[:, :, None]


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ``ranks``."""
    ranks = ranks.astype("<u4")
    lengths = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        lengths[: len(ranks)] += ranks > limit
    # Four lengths at a time as one number, whose bytes are moved together.
    four = lengths.view("<u4")
    control = (four | four >> 6 | four >> 12 | four >> 18).astype(np.uint8)
    present = PRESENT[control].reshape(-1)[: 4 * len(ranks)]
    return control.tobytes(), ranks.view(np.uint8)[present].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``pack`` coded."""
    ranks = np.zeros((count, 4), np.uint8)
    ranks[PRESENT[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:count]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's contents, read where the job is planned and sent with it; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _pack_all(ids: Iterable[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame([(len(i), *pack(i)) for i in ids], columns=["n_tokens", "control", "data"])


def ids_by_frequency(coded: DataFrame) -> DataFrame:
    """``id`` and ``rank`` (from 0) of all ids that occur in packed documents, the most frequent first, ties to the smaller id.

    Each task counts its own tokens; no more rows leave it than the vocabulary has.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), COUNTED_TOGETHER):
                some = batch.iloc[first : first + COUNTED_TOGETHER]
                ids = [unpack(*row) for row in zip(some["control"], some["data"], some["n_tokens"])]
                new = np.bincount(np.concatenate(ids), minlength=len(counts))
                new[: len(counts)] += counts
                counts = new
        found = np.flatnonzero(counts)
        yield pd.DataFrame({"id": found, "n": counts[found]})

    totals = coded.select("control", "data", "n_tokens").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return totals.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encodes every text, appends ``end_id`` and writes the folder ``path``, which must not exist.

    Null and empty texts have the end id alone.  Repeated rows are written
    each.  An empty table gives empty files.  The ids are first stored as they
    are, since their ranks are known only after the last document.
    """
    tokenizer = tokenizer or tokenizer_text()

    @F.pandas_udf("n_tokens long, control binary, data binary")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        encoder = word_ids(tokenizer)
        return _pack_all(np.append(encoder.ids(text or ""), end_id) for text in texts)

    coded = docs.select(F.col(id_col).alias("doc_id"), encoded(F.col(text_col)).alias("coded")).select("doc_id", "coded.*")
    coded = stored(coded, "zstd")
    ids_by_frequency(coded).write.parquet(f"{path}/ids")
    ids = _ids(docs.sparkSession, path)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))

    @F.pandas_udf("n_tokens long, control binary, data binary")
    def ranked(control: pd.Series, data: pd.Series, n_tokens: pd.Series) -> pd.DataFrame:
        return _pack_all(rank_of[unpack(*row)] for row in zip(control, data, n_tokens))

    ordered = coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.select("doc_id", ranked("control", "data", "n_tokens").alias("coded")).select("doc_id", "coded.*")
    files.write.option("compression", "zstd").parquet(f"{path}/documents")


def _ids(spark: SparkSession, path: str) -> np.ndarray:
    """Token ids by rank: at most one per vocabulary entry."""
    return spark.read.parquet(f"{path}/ids").orderBy("rank").toPandas()["id"].to_numpy(np.int64)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    ``file`` and ``row`` say where it stands, for ``with_starts``.
    """
    id_at = _ids(spark, path).astype("<u4")

    @F.pandas_udf("binary")
    def ids(control: pd.Series, data: pd.Series, n_tokens: pd.Series) -> pd.Series:
        return pd.Series([id_at[unpack(*row)].tobytes() for row in zip(control, data, n_tokens)], dtype=object)

    return spark.read.parquet(f"{path}/documents").select(
        "doc_id",
        "n_tokens",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        ids("control", "data", "n_tokens").alias("ids"),
    )


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` of ``read_token_files`` with ``start``, the number of ids of all documents before each.

    Running sums stay within a file; the files' totals, one row each, give the
    rest.  Drop ``ids`` first where it isn't needed, as the rows are shuffled.
    """
    before = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    return rows.join(offsets, "file").withColumn("start", F.col("offset") + within).drop("offset")
