"""How promptly sites deliver: the time from a file's modification to its listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenframe.plans.screen import Screen
from screenframe.sources.listing import distinct_versions

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def delivery_delay(versions: DataFrame) -> DataFrame:
    """Per site and UTC month of modification: versions, mean and largest delay in hours, and the path of the largest."""
    modified = F.unix_micros("modification_time")
    delays = versions.select(
        F.substring_index("path", "/", 1).alias("site"),
        F.trunc(F.date_from_unix_date(F.floor(modified / F.lit(DAY_MICROS)).cast("int")), "month").alias("month"),
        "path",
        ((F.unix_micros("listed_at") - modified) / F.lit(HOUR_MICROS)).alias("delay"),
    )
    longest = F.max("delay").alias("max_delay")
    by_path = delays.groupBy("site", "month", "path").agg(F.count("delay").alias("n"), F.sum("delay").alias("total"), longest)
    slowest = F.min(F.struct((-F.col("max_delay")).alias("order"), "path")).alias("slowest")
    return by_path.groupBy("site", "month").agg(F.sum("n").alias("n_files"), F.sum("total").alias("total"), F.max("max_delay").alias("max_delay"), slowest).select(
        "site", "month", "n_files", (F.col("total") / F.col("n_files")).alias("mean_delay"), "max_delay", F.col("slowest.path").alias("slowest_path")
    )


def site_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each site's files take to be listed, over every delivered and archived version."""
    delivered, archived = (distinct_versions(s.files) for s in Screen.with_archive(spark, data_dir).values())
    return delivery_delay(delivered.unionByName(archived))


SITE_DELIVERY_DELAY_SQL = """
SELECT split_part(path, '/', 1) AS site, CAST(date_trunc('month', timezone('UTC', modification_time)) AS DATE) AS month, count(*) AS n_files,
       avg(delay) AS mean_delay, max(delay) AS max_delay, arg_max(path, delay ORDER BY path) AS slowest_path
FROM (
  SELECT *, (epoch_us(listed_at) - epoch_us(modification_time)) / 3600000000 AS delay
  FROM (SELECT DISTINCT ON (file_id) * FROM screen_files UNION ALL SELECT DISTINCT ON (file_id) * FROM archive_files)
)
GROUP BY ALL
"""
