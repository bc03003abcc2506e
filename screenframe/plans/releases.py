"""Genome-wide releases: which matrices may be published, and how releases differ.

A release is all current score files that carry its label, from the delivered
files and from the release archive alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.config import CONTROL_GENES, ESSENTIAL_THRESHOLD, MAX_BROADCAST_ROWS
from screenframe.functions.cells import parse_cell
from screenframe.operators.joins import broadcast_if_within
from screenframe.plans.screen import Screen, both_listings_sql
from screenframe.sources import matrix
from screenframe.sources.store import TableStore


def released_files(screen: Screen) -> DataFrame:
    """Current score files with a release label: file_id, path, release."""
    return screen.effect_files.where(F.col("release").isNotNull()).select("file_id", "path", "release")


def _headers(screen: Screen, files: DataFrame) -> DataFrame:
    return matrix.measured_headers(matrix.file_headers(screen.lines, files))


def checked_files(screen: Screen, controls: Sequence[str] = CONTROL_GENES, threshold: float = ESSENTIAL_THRESHOLD) -> DataFrame:
    """One row per released file: its effect rows, the control genes it fails and whether it may be published.

    A control fails when its mean score in the file is above ``threshold``,
    NaN or missing.  Only the controls' cells are taken out of the lines.
    """
    files, controls = released_files(screen), sorted(controls)
    headers = _headers(screen, files)
    columns = F.filter(
        F.transform("symbols", lambda symbol, pos: F.struct(symbol.alias("gene"), pos.alias("pos"))),
        lambda column: column["gene"].isin(controls),
    )
    control_columns = broadcast_if_within(headers.select("file_id", columns.alias("control_columns")), MAX_BROADCAST_ROWS)
    lines = matrix.parsed_lines(screen.lines, headers).select("file_id", matrix.kept_values().alias("cells"))

    whole_line = F.struct(F.lit(None).cast("string").alias("gene"), F.size("cells").alias("n"), F.lit(None).cast("double").alias("score"))
    of_control = F.transform(
        "control_columns",
        lambda c: F.struct(c["gene"].alias("gene"), F.lit(0).alias("n"), parse_cell(F.get("cells", c["pos"])).alias("score")),
    )
    counted = lines.join(control_columns, "file_id").select("file_id", F.inline(F.concat(F.array(whole_line), of_control)))
    means = [F.avg(F.when(F.col("gene") == c, F.col("score"))).alias(f"mean_{i}") for i, c in enumerate(controls)]
    per_file = counted.groupBy("file_id").agg(F.sum("n").alias("n_rows"), *means)

    passes = [F.coalesce(F.col(f"mean_{i}") <= threshold, F.lit(False)) for i in range(len(controls))]
    failed = F.array_compact(F.array(*(F.when(~ok, F.lit(c)) for c, ok in zip(controls, passes))))
    return files.join(per_file, "file_id", "left").select(
        "file_id", "path", "release", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), failed.alias("failed_controls")
    ).withColumn("published", F.size("failed_controls") == 0)


def publish(screens: dict[str, Screen], root: str) -> DataFrame:
    """Check all released files and replace the published table with the effect rows of those that pass.

    The checks are stored as ``release_checks`` and returned.  A published
    table whose columns or types would change is left as it was, and the job fails.
    """
    checks = TableStore(next(iter(screens.values())).spark, f"{root}/release_checks")
    checks.write(reduce(DataFrame.unionByName, (
        checked_files(screen).select(F.lit(listing).alias("listing"), "*") for listing, screen in screens.items()
    )))
    report = checks.read()

    def passed(listing: str, screen: Screen) -> DataFrame:
        headers = _headers(screen, report.where((F.col("listing") == listing) & F.col("published")))
        return matrix.effect_rows(matrix.long_cells(matrix.parsed_lines(screen.lines, headers)))

    effects = reduce(DataFrame.unionByName, (passed(listing, screen) for listing, screen in screens.items()))
    TableStore(effects.sparkSession, f"{root}/published_effects").write(effects)
    return report


def overlap(screens: dict[str, Screen]) -> DataFrame:
    """One row per pair of releases: shared genes and models, and the genes that entered or left.

    A release's genes are at most the gene columns in use, so they fit an
    array.  Its models may be far more: they are counted by the set of
    releases that each is in, and never brought together.
    """
    files = [released_files(screen) for screen in screens.values()]
    headers = [_headers(screen, own) for screen, own in zip(screens.values(), files)]
    labelled = [own.select("file_id", "release") for own in files]

    genes = reduce(DataFrame.unionByName, (
        h.select("file_id", F.explode("symbols").alias("gene")).join(own, "file_id").select("release", "gene")
        for h, own in zip(headers, labelled)
    )).distinct().groupBy("release").agg(F.array_sort(F.collect_list("gene")).alias("genes"))
    none = F.array().cast("array<string>")
    releases = reduce(DataFrame.unionByName, labelled).select("release").distinct().join(genes, "release", "left").select(
        "release", F.coalesce("genes", none).alias("genes")
    )

    models = reduce(DataFrame.unionByName, (
        matrix.parsed_lines(screen.lines, h).where(F.size(matrix.kept_values()) > 0).select("file_id", "model_id")
        .join(own, "file_id").select("release", "model_id")
        for screen, h, own in zip(screens.values(), headers, labelled)
    )).distinct()
    same_releases = models.groupBy("model_id").agg(F.array_sort(F.collect_list("release")).alias("releases")).groupBy("releases").count()
    earlier = same_releases.select("releases", "count", F.explode("releases").alias("earlier_release"))
    shared = (
        earlier.select("earlier_release", "count", F.explode("releases").alias("later_release"))
        .where("earlier_release < later_release")
        .groupBy("earlier_release", "later_release")
        .agg(F.sum("count").alias("shared_models"))
    )

    before = releases.select(F.col("release").alias("earlier_release"), F.col("genes").alias("before"))
    after = releases.select(F.col("release").alias("later_release"), F.col("genes").alias("after"))
    pairs = before.join(after, F.col("earlier_release") < F.col("later_release"))
    return pairs.join(shared, ["earlier_release", "later_release"], "left").select(
        "earlier_release",
        "later_release",
        F.size(F.array_intersect("before", "after")).cast("long").alias("shared_genes"),
        F.coalesce("shared_models", F.lit(0)).cast("long").alias("shared_models"),
        F.array_except("after", "before").alias("genes_entered"),
        F.array_except("before", "after").alias("genes_left"),
    )


# -- jobs over a data folder ---------------------------------------------------


def publish_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the genome-wide matrices whose known essential genes score as essential; returns all checks."""
    screens = Screen.with_archive(spark, data_dir)
    return publish(screens, screens["screen"].output_root)


def release_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes and models that each two genome-wide releases share, and the genes that changed between them."""
    return overlap(Screen.with_archive(spark, data_dir))


# -- reference SQL (DuckDB) ----------------------------------------------------

PUBLISH_RELEASES_SQL = "WITH " + both_listings_sql("checks", """
SELECT c.file_id, c.path, c.release, count(e.file_id) AS n_rows,
       coalesce(avg(e.dependency_score) FILTER (WHERE e.gene_symbol = 'RPL15') <= -1.0, false) AS rpl15,
       coalesce(avg(e.dependency_score) FILTER (WHERE e.gene_symbol = 'SNRPD3') <= -1.0, false) AS snrpd3
FROM cur c LEFT JOIN effects e USING (file_id) WHERE c.release IS NOT NULL GROUP BY ALL
""") + """
SELECT listing, file_id, path, release, n_rows,
       list_filter([CASE WHEN NOT rpl15 THEN 'RPL15' END, CASE WHEN NOT snrpd3 THEN 'SNRPD3' END], lambda c: c IS NOT NULL) AS failed_controls,
       rpl15 AND snrpd3 AS published
FROM checks
"""

RELEASE_OVERLAP_SQL = "WITH " + ", ".join((
    both_listings_sql("files", "SELECT release FROM cur WHERE release IS NOT NULL"),
    both_listings_sql("genes", "SELECT DISTINCT release, gene_symbol FROM catalog JOIN cur USING (file_id) WHERE release IS NOT NULL"),
    both_listings_sql("models", "SELECT DISTINCT release, model_id FROM effects JOIN cur USING (file_id) WHERE release IS NOT NULL"),
)) + """,
releases AS (SELECT DISTINCT release FROM files),
g AS (SELECT DISTINCT release, gene_symbol FROM genes),
m AS (SELECT DISTINCT release, model_id FROM models)
SELECT a.release AS earlier_release, b.release AS later_release,
       (SELECT count(*) FROM g x JOIN g y USING (gene_symbol) WHERE x.release = a.release AND y.release = b.release) AS shared_genes,
       (SELECT count(*) FROM m x JOIN m y USING (model_id) WHERE x.release = a.release AND y.release = b.release) AS shared_models,
       coalesce((SELECT list(gene_symbol ORDER BY gene_symbol) FROM g WHERE release = b.release
         AND gene_symbol NOT IN (SELECT gene_symbol FROM g WHERE release = a.release)), []) AS genes_entered,
       coalesce((SELECT list(gene_symbol ORDER BY gene_symbol) FROM g WHERE release = a.release
         AND gene_symbol NOT IN (SELECT gene_symbol FROM g WHERE release = b.release)), []) AS genes_left
FROM releases a JOIN releases b ON a.release < b.release
"""
