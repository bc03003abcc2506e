"""Answering gene searches as they arrive in the search-log stream.

The effect rows as they stand at the start of a run are indexed: the 10
lowest-scoring rows of every gene (a per-gene top-k, stored, and reused until
the current score files change).  The request stream is
de-duplicated by query_id (state in the checkpoint), normalized, and joined
to that static index, a stream-static join; answers go to a Parquet file
sink whose commit log makes every request answered exactly once across
restarts, late requests included.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.functions.terms import normalize_term, term_runs
from screenframe.operators.joins import measured_scope
from screenframe.operators.search import RESULT_COLUMNS
from screenframe.plans.rankings import top_dependencies_of_all
from screenframe.plans.screen import Screen
from screenframe.plans.searches import SEARCH_GENE_SQL
from screenframe.sources.store import TableStore
from screenframe.streaming.sources import run_available, table_stream

ANSWER_SCHEMA = (
    "query_id BIGINT, result_rank INT, model_id STRING, entrez_id STRING, dependency_score DOUBLE, is_essential BOOLEAN"
)


def build_answer_index(screen: Screen, root: str) -> DataFrame:
    """The stored per-gene top-10 answers, built anew when the lines of the current score files are not those indexed."""
    store = TableStore(screen.spark, f"{root}/answer_index/{screen.lines_id()}")
    if not store.exists():
        top = top_dependencies_of_all(screen).select(
            F.col("gene_symbol").alias("term"), "result_rank", "model_id", "entrez_id", "dependency_score", "is_essential"
        )
        store.write(top)
    return store.read()


def stream_search_answers_into(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    with measured_scope():  # a later run in this session has to see new files
        index = build_answer_index(Screen(spark, data_dir), root)
    requests = (
        table_stream(spark, data_dir, "search_log")
        .dropDuplicates(["query_id"])
        .select("query_id", normalize_term(F.col("term")).alias("term"))
        .where(term_runs(F.col("term")))
    )
    answers = requests.join(index, "term").select(*RESULT_COLUMNS)
    out = f"{root}/answers"
    run_available(answers.writeStream.format("parquet").option("path", out), f"{root}/_checkpoints/answers")
    return spark.read.schema(ANSWER_SCHEMA).parquet(out)


def stream_search_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged search once as the log streams in; return the stored answers."""
    root = f"{Screen(spark, data_dir).output_root}/stream_search_answers-{uuid.uuid4().hex[:12]}"
    return stream_search_answers_into(spark, data_dir, root)


# -- reference SQL (DuckDB) ----------------------------------------------------

STREAM_SEARCH_ANSWERS_SQL = SEARCH_GENE_SQL
