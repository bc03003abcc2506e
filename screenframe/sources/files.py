"""Plain CSV files on a file system, in the shapes the jobs read.

:func:`file_lines` reads text files into ``(file_id, line_no, line)`` rows
with exact 0-based line numbers, and :func:`file_listing` lists files like
the ``screen_files`` table, so every job runs on a folder of delivered CSV
files as well as on the stored line tables.

Line numbers come without a window over a whole file: each split's rows are
counted (one small row per split), the counts are summed over the earlier
splits of the same file, and a row's number is that offset plus its index
within the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT

_ROW_INDEX_BITS = 33


def file_id_of(path, mtime) -> F.Column:
    """A stable id for one version of a file: a hash of its path and modification time."""
    return F.xxhash64(path, mtime)


def file_lines(spark: SparkSession, paths, **options) -> DataFrame:
    """(file_id, line_no, line) for every line of the text files at ``paths``."""
    raw = spark.read.options(**options).text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("_metadata.file_block_start").alias("block"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_INDEX_BITS) - 1)).alias("rix"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("path", "block", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("rix").alias("start")
    )
    earlier = Window.partitionBy("path").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per split: adaptive execution broadcasts it once its measured size is known to be small.
    numbered = raw.join(offsets.select("path", "block", "part", "offset", "start"), ["path", "block", "part"])
    return numbered.select(
        file_id_of(F.col("path"), F.col("mtime")).alias("file_id"),
        (F.col("offset") + F.col("rix") - F.col("start")).cast("int").alias("line_no"),
        "line",
    )


def file_listing(spark: SparkSession, paths, kind: str = GENE_EFFECT, glob: str = "*.csv") -> DataFrame:
    """One listing row per file (contents not read): the ``screen_files`` columns.

    ``listed_at`` is the listing time; ``release`` is NULL.
    """
    found = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "modificationTime", "length")
    )
    return found.select(
        file_id_of(F.col("path"), F.col("modificationTime")).alias("file_id"),
        "path",
        F.lit(kind).alias("kind"),
        F.lit(None).cast("string").alias("release"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        F.current_timestamp().alias("listed_at"),
    )
