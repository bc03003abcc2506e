"""Connected components of links too many for one machine.

Two steps alternate until nothing changes.  The large-star step ties all
neighbours of a node that are larger than it to the smallest node among them
and itself; the small-star step does so with the smaller ones.  Links never
grow in number, and the number of rounds grows with the logarithm of the
longest chain.  Smallest neighbours are found by partial aggregation, and the
join that spreads them splits a node with very many links over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.llm.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step on links (a, b), a < b."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    back = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    around = both.unionByName(back) if large else back
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    if large:
        moved = both.join(least, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = back.join(least, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))
        moved = moved.unionByName(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.where("a < b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for all nodes of ``links`` (a, b), a < b, but the roots."""
    links, before = stored(links), None
    while True:
        links = stored(_star(_star(links, large=True), large=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        before = now
