"""Exact top-k search by inner product over norm-sorted vectors.

Vectors are processed in blocks from the longest to the shortest.  By the
Cauchy-Schwarz inequality a product is at most the product of the lengths, so
a query skips every block too short to beat its k-th best score so far.  In
the others, vectors are rotated onto their principal axes, which gathers most
of their length in the first components.  A partial sum over these, plus the
product of the remaining lengths, bounds each score.  Sums grow by a few
components at a time until few vectors can still reach the k-th best; only
these are multiplied out, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.llm.storage import stored

# Every query first meets this many of the longest vectors, which gives it a k-th best score to beat.
LONGEST = 2048
VECTORS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
QUERIES_AT_ONCE = 256

# Stands for a missing id, which comes last among equal scores.
NO_ID = 2**63 - 1

# Steps in which partial sums take in the rotated components, and the share of vectors that is few enough to stop.
STEPS = 4
FEW = 0.002

# Rounding of rotated components can't move a bound by more than this share of the product of lengths.
SLACK = 1e-9


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component x as a double; null if the vector or a component is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Principal axes, the longest first, from the sum of outer products, which has width x width entries."""

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    entries = vectors.select("vector").mapInPandas(outer, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    gram = np.zeros((width, width))
    gram[entries["i"], entries["j"]] = entries["v"]
    return np.linalg.eigh(gram)[1][:, ::-1]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of ``width`` whole numbers; shorter vectors end in zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise inner products in 64-bit whole numbers."""
    return np.einsum("ij,ij->i", a, b)


def _blocks(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Rows of (key, id, vector, length, least) packed in order into blocks of at most ``size``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.iloc[start : start + size]
                reach = part["least"] / part["length"].clip(lower=1e-300)
                yield pd.DataFrame(
                    {
                        "block": [number],
                        "longest": [part["length"].max()],
                        # The shortest vector that could still reach the k-th best score of one of the block's queries.
                        "reach": [float(reach.min())],
                        "keys": [part["key"].to_numpy(np.int64).tobytes()],
                        "ids": [part["id"].to_numpy(np.int64).tobytes()],
                        "least": [part["least"].to_numpy(float).tobytes()],
                        "vectors": [_matrix(part["vector"], width).tobytes()],
                    }
                )
                number += 1

    return stored(rows.mapInPandas(pack, "block long, longest double, reach double, keys binary, ids binary, least binary, vectors binary"))


def _tails(rows: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length of what each row has left after each of ``ends`` components."""
    return np.array([np.linalg.norm(rows[:, end:], axis=1) for end in ends])


def _within_reach(q: np.ndarray, v: np.ndarray, least: np.ndarray, ends: np.ndarray, v_tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, vector) of all rotated pairs whose product may be at least ``least``, and few others."""
    partial = np.zeros((len(q), len(v)))
    near, begin = np.ones(partial.shape, bool), 0
    slack = SLACK * np.linalg.norm(q, axis=1) * np.linalg.norm(v, axis=1).max(initial=0) + SLACK
    for end, q_tail, v_tail in zip(ends, _tails(q, ends), v_tails):
        partial += q[:, begin:end] @ v[:, begin:end].T
        near = partial + np.outer(q_tail, v_tail) >= (least - slack)[:, None]
        if np.count_nonzero(near) <= FEW * near.size:
            break
        begin = end
    return np.nonzero(near)


def best_in_block(
    query_keys: np.ndarray, queries: np.ndarray, least: np.ndarray, keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions of queries and of each one's k best vectors in a block (ties to the smaller id), and scores, which are at least ``least``."""
    ends = np.unique(np.linspace(0, len(axes), STEPS + 1).astype(int))[1:]
    v = vectors @ axes
    v_tails = _tails(v, ends)
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        row, column = _within_reach(queries[part] @ axes, v, least[part], ends, v_tails)
        row += start
        other = query_keys[row] != keys[column]
        row, column = row[other], column[other]
        score = np.concatenate(
            [np.zeros(0, np.int64), *(_products(queries[row[i : i + 65536]], vectors[column[i : i + 65536]]) for i in range(0, len(row), 65536))]
        )
        high = score >= least[row]
        row, column, score = row[high], column[high], score[high]
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield row[keep], column[keep], score[keep]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for each query the ``k`` largest inner products.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers;
    ``is_query`` picks queries by their ``id``.  A query is not compared with
    itself, but with all other rows, those of the same id included; several
    queries of one id have their results side by side.  Rows without an id are
    found like others and come last among equals.  Null vectors take no part,
    and shorter ones end in zeros.  Products must fit 64 bits.  With fewer than
    ``k`` other vectors all are returned, and an empty table has no results.
    """
    # Keys tell rows apart; those of rows without an id are negative.
    rows = vectors.where(F.col("vector").isNotNull()).select(F.monotonically_increasing_id().alias("key"), F.col("vec_id").alias("id"), "vector")
    rows = rows.select(F.expr("if(id is null, -1 - key, key)").alias("key"), F.coalesce("id", F.lit(NO_ID)).alias("id"), "vector")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = stored(rows.withColumn("length", F.sqrt(squares)))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    axes = _axes(rows, width)

    longest = rows.orderBy(F.desc("length"), "key").limit(LONGEST).toPandas()
    first_keys, first_vectors = longest["key"].to_numpy(np.int64), _matrix(longest["vector"], width)

    @F.pandas_udf("double")
    def to_beat(keys: pd.Series, queries: pd.Series) -> pd.Series:
        scores = (_matrix(queries, width) @ first_vectors.T).astype(float)
        scores[keys.to_numpy()[:, None] == first_keys] = -np.inf
        few = len(first_keys) <= k
        return pd.Series(np.full(len(keys), -np.inf) if few else np.partition(scores, -k, axis=1)[:, -k])

    by_length = rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
    blocks = _blocks(by_length.withColumn("least", F.lit(0.0)), VECTORS_PER_BLOCK, width)
    asked = rows.where("key >= 0").where(is_query).withColumn("least", to_beat("key", "vector"))
    queries = _blocks(asked, QUERIES_PER_BLOCK, width).select(*(F.col(c).alias(f"q_{c}") for c in ("block", "reach", "keys", "ids", "least", "vectors")))

    # Which blocks of queries meet which blocks of vectors is settled on their outlines alone.
    outlines = queries.select("q_block", "q_reach").join(
        F.broadcast(blocks.select("block", "longest")), F.col("longest") * (1 + SLACK) + SLACK >= F.col("q_reach")
    )
    pairs = outlines.select("q_block", "block").join(queries, "q_block").join(blocks, "block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = lambda data: np.frombuffer(data, np.int64)
        for batch in batches:
            for p in batch.itertuples():
                keys, ids, query_keys, query_ids = map(whole, (p.keys, p.ids, p.q_keys, p.q_ids))
                queries, others = (whole(v).reshape(-1, width) for v in (p.q_vectors, p.vectors))
                for row, column, score in best_in_block(query_keys, queries, np.frombuffer(p.q_least), keys, ids, others, axes, k):
                    yield pd.DataFrame(
                        {"query": query_keys[row], "query_id": query_ids[row], "key": keys[column], "vec_id": ids[column], "score": score}
                    )

    found = pairs.select("q_keys", "q_ids", "q_least", "q_vectors", "keys", "ids", "vectors").mapInPandas(
        search, "query long, query_id long, key long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.when(F.col("key") >= 0, F.col("vec_id")).alias("vec_id"), "score"
    )
