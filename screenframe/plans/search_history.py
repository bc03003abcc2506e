"""Past searches answered from the files that were current when they were asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT, TOP_K
from screenframe.functions.cells import flag_essential
from screenframe.operators import search as ops
from screenframe.operators.ranking import lowest_per_group
from screenframe.operators.timeline import blocks_of, covering_blocks, with_position
from screenframe.plans.screen import ALL_VERSIONS_TABLES_SQL, Screen
from screenframe.sources import matrix


def search_as_of_of(search_log: DataFrame, files: DataFrame, lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k lowest scores of each request's gene in the versions that were current at ``asked_at``.

    A version is current from its listing to the next one of its path.  Its
    lowest scores are kept once for each block of time it covers, and a request
    looks into the blocks that hold its moment.
    """
    order = [F.asc(c) for c in ("dependency_score", "model_id", "file_id", "entrez_id")]
    versions = files.where(F.col("kind") == GENE_EFFECT).groupBy("path", "listed_at").agg(F.max("file_id").alias("file_id"))
    moments = versions.select(F.col("listed_at").alias("moment")).distinct()
    levels = moments.count().bit_length()
    next_listing = F.lead("position").over(Window.partitionBy("path").orderBy("position"))
    current = with_position(versions, "listed_at", moments).withColumn("until", F.coalesce(next_listing, F.lit(2**levels)))
    blocks = current.select("file_id", F.inline(covering_blocks(F.col("position"), F.col("until"), levels)))

    headers = matrix.measured_headers(matrix.file_headers(lines, versions))
    catalog = matrix.header_catalog(headers).withColumn("term", F.col("gene_symbol"))
    genes = catalog.join(ops.distinct_terms(search_log), "term", "left_semi")
    scores = matrix.effects_of_genes(lines, headers, genes).where("dependency_score is not null")
    lowest = lowest_per_group(scores, ["gene_symbol", "file_id"], order, k)
    in_block = lowest_per_group(lowest.join(blocks, "file_id"), ["gene_symbol", "level", "block"], order, k)

    asked = with_position(ops.normalized_requests(search_log).where("runs"), "asked_at", moments)
    asked = asked.select("query_id", F.col("normalized").alias("gene_symbol"), "position")
    looked_up = asked.select("gene_symbol", "position").distinct().select("*", F.inline(blocks_of(F.col("position"), levels)))
    found = looked_up.join(in_block, ["gene_symbol", "level", "block"])
    answers = lowest_per_group(found, ["gene_symbol", "position"], order, k)
    return asked.join(answers, ["gene_symbol", "position"]).select(
        "query_id", "result_rank", "file_id", "model_id", "entrez_id", "dependency_score",
        flag_essential(F.col("dependency_score")).alias("is_essential"),
    )


def search_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each logged search would have found when it was asked."""
    s = Screen(spark, data_dir)
    return search_as_of_of(s.searches, s.files, s.lines)


SEARCH_AS_OF_SQL = ALL_VERSIONS_TABLES_SQL + """
, live AS (
  SELECT r.query_id, r.normalized, v.file_id FROM requests r JOIN cur v ON v.listed_at <= r.asked_at WHERE r.normalized <> ''
  QUALIFY row_number() OVER (PARTITION BY r.query_id, v.path ORDER BY v.listed_at DESC, v.file_id DESC) = 1
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY dependency_score, model_id, file_id, entrez_id) AS INTEGER) AS result_rank,
       file_id, model_id, entrez_id, dependency_score, NOT isnan(dependency_score) AND dependency_score <= -1.0 AS is_essential
FROM live JOIN effects USING (file_id) WHERE gene_symbol = normalized AND dependency_score IS NOT NULL
QUALIFY result_rank <= 10
"""
