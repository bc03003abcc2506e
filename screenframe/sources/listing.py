"""The file listing: which file versions exist and which one each path holds now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LISTING_COLUMNS = ("file_id", "path", "kind", "release", "modification_time", "length", "listed_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_versions(files: DataFrame) -> DataFrame:
    """One row per file_id (a version listed twice is the same version)."""
    return files.dropDuplicates(["file_id"])


def current_versions(files: DataFrame, kind: str | None = None) -> DataFrame:
    """The version each path holds now: the latest ``listed_at``, ties to the larger file_id.

    Written as an aggregate of ``max(struct(listed_at, file_id, ...))`` so the
    choice is combined map-side; a path with very many versions cannot pin
    one task the way a window over the path would.
    """
    if kind is not None:
        files = files.where(F.col("kind") == kind)
    latest = F.max(
        F.struct("listed_at", "file_id", "kind", "release", "modification_time", "length")
    ).alias("v")
    return files.groupBy("path").agg(latest).select(
        F.col("v.file_id").alias("file_id"),
        "path",
        F.col("v.kind").alias("kind"),
        F.col("v.release").alias("release"),
        F.col("v.modification_time").alias("modification_time"),
        F.col("v.length").alias("length"),
        F.col("v.listed_at").alias("listed_at"),
    )


def previous_versions(files: DataFrame, kind: str | None = None) -> DataFrame:
    """For each path with two or more versions: its current and the one listed just before.

    Columns: path, new_file_id, old_file_id.
    """
    versions = version_history(files)
    if kind is not None:
        versions = versions.where(F.col("kind") == kind)
    new = versions.where("is_current AND n_versions >= 2").select(
        "path", F.col("file_id").alias("new_file_id"), F.col("version").alias("new_version")
    )
    old = versions.select("path", F.col("file_id").alias("old_file_id"), F.col("version").alias("old_version"))
    return new.join(old, "path").where(F.col("old_version") == F.col("new_version") - 1).select(
        "path", "new_file_id", "old_file_id"
    )


def version_history(files: DataFrame) -> DataFrame:
    """Every distinct version with its 1-based place in its path's history.

    ``version`` orders by listed_at then file_id; ``is_current`` marks the
    last one; ``restored`` marks a version whose modification time is earlier
    than that of the version just before it.
    """
    versions = distinct_versions(files)
    by_path = Window.partitionBy("path").orderBy("listed_at", "file_id")
    return (
        versions.withColumn("version", F.row_number().over(by_path))
        .withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy("path")).cast("int"))
        .withColumn("previous_mtime", F.lag("modification_time").over(by_path))
        .select(
            "file_id",
            "path",
            "kind",
            "modification_time",
            "length",
            F.col("version").cast("int").alias("version"),
            "n_versions",
            (F.col("version") == F.col("n_versions")).alias("is_current"),
            F.coalesce(
                (F.col("version") > 1) & (F.col("modification_time") < F.col("previous_mtime")),
                F.lit(False),
            ).alias("restored"),
        )
    )
