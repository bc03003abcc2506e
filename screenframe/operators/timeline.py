"""Looking up what was valid at a moment, by equality joins only.

Moments are numbered in order, so a validity interval becomes a range of
numbers.  A range is cut into the few aligned blocks (1, 2, 4, ... numbers
long) that cover it exactly, and a number lies in one block of each length.
An interval covers a number exactly if they share a block, so no join has to
compare every request with every interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE = 60_000_000


def with_position(rows: DataFrame, at: str, moments: DataFrame, name: str = "position") -> DataFrame:
    """Adds how many of the distinct ``moments`` (their column ``moment``) lie at or before the time ``at``.

    Counted within each minute, plus the count of all earlier minutes: the only
    window over everything has one row a minute.  Rows without a time are dropped.
    """
    asked = rows.select(F.unix_micros(at).alias("us"), F.lit(0).alias("n"), F.struct("*").alias("row"))
    given = moments.select(F.unix_micros("moment").alias("us")).distinct().withColumn("n", F.lit(1))
    events = asked.unionByName(given, allowMissingColumns=True).withColumn("minute", F.floor(F.col("us") / MINUTE))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = events.groupBy("minute").agg(F.sum("n").alias("n_minute"))
    before = minutes.select("minute", F.coalesce(F.sum("n_minute").over(earlier), F.lit(0)).alias("n_before"))
    # The default frame takes in all events of the same time.
    within = F.sum("n").over(Window.partitionBy("minute").orderBy("us"))
    counted = events.withColumn("n_within", within).where(F.col("row").isNotNull()).join(before, "minute")
    return counted.select("row.*", (F.col("n_before") + F.col("n_within")).cast("long").alias(name))


def _block(level: Column, block: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), block.cast("long").alias("block"))


def covering_blocks(start: Column, end: Column, levels: int) -> Column:
    """The aligned blocks that together hold the numbers from ``start`` up to, not including, ``end``: at most two a level."""

    def at_level(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        first, last = F.ceil(start / size), F.floor(end / size)
        left = F.when((first < last) & (first % 2 == 1), _block(level, first))
        right = F.when((first < last) & (last % 2 == 1), _block(level, last - 1))
        return F.array(left, right)

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level)))


def blocks_of(number: Column, levels: int) -> Column:
    """The block of each level that holds ``number``."""
    return F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda level: _block(level, F.floor(number / F.pow(F.lit(2), level))))
