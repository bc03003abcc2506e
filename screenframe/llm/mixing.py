"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the total size in proportion to its weight, but
at most ``max_epochs`` times its own size.  What a clamped source cannot take
is shared among the others by weight until no target is above its limit.  A
source's target is then met by whole passes over its rows plus one seeded
partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.llm.storage import free_name

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
SEED = 42

# The partial pass orders a source's rows by hash and cuts them into this many
# even slices, so that a source with a third of all rows is spread over many tasks.
SLICES = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size and any other columns; one row per source) with each ``target``, in closed form.

    Weights repeat over the sources in code-point order, null last.  Sources
    fill up in the order of limit over weight.  One is clamped if its limit is
    at most its share of what the sources clamped before it leave over; this
    is where repeated clamping and resharing ends.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    clamped = F.sum(F.when(F.col("clamped"), F.col("limit")).otherwise(0)).over(everything)
    open_weight = F.sum(F.when(F.col("clamped"), 0).otherwise(F.col("weight"))).over(everything)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * max_epochs)
        .withColumn("fill", F.col("limit") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("clamped", F.col("fill") * F.col("open") <= F.col("left"))
        .withColumn("level", F.try_divide(F.col("total") - clamped, open_weight))
        .select(*sizes.columns, F.when(F.col("clamped"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target"))
    )


def mix(
    rows: DataFrame,
    source_col: str = "source",
    size_col: str = "size",
    id_col: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """``rows`` with ``source_size``, ``target`` and ``copies``, the number of times the mix takes each row.

    The partial pass takes a source's rows in hash order until the target is
    met, to the nearest row.  Null sources are one source.  Rows of size 0
    count nothing towards a target but are taken like any other; a source
    whose rows are all empty has target 0 and no copies.  Repeated rows are
    drawn side by side.  ``rows`` must not have the three new columns; any
    other names are free.
    """
    names = {c: free_name(rows, c) for c in ("draw", "slice", "at_slice", "key", "at_key", "before", "ahead", "passes")}
    draw, slice_, at_slice, key, at_key, before, ahead, passes = names.values()
    drawn = (
        rows.withColumn(draw, F.xxhash64(F.lit(seed), F.col(id_col)))
        .withColumn(slice_, F.pmod(F.col(draw), F.lit(SLICES)))
        .withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")))  # never null: joins and windows share it
    )

    slices = drawn.groupBy(F.col(key).alias("key"), F.col(slice_).alias("slice")).agg(F.first(source_col).alias("source"), F.sum(size_col).alias("size"))
    targets = source_targets(slices.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size")), weights, max_epochs)
    running = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.drop("source").withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    plan = starts.join(targets, "key").select(
        F.col("key").alias(at_key), F.col("slice").alias(at_slice), F.col("before").alias(before), "source_size", "target"
    )

    found = drawn.join(plan, (drawn[key] == plan[at_key]) & (drawn[slice_] == plan[at_slice]))
    in_slice = Window.partitionBy(key, slice_).orderBy(draw, size_col).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size")) + F.lit(1e-12)), F.lit(0))
    rest = F.col("target") - F.col(passes) * F.col("source_size")
    middle = F.col(before) + F.col(ahead) + F.col(size_col) / 2
    return (
        found.withColumn(ahead, F.coalesce(F.sum(size_col).over(in_slice), F.lit(0)))
        .withColumn(passes, whole)
        .withColumn("copies", (F.col(passes) + F.when(middle < rest, 1).otherwise(0)).cast("int"))
        .drop(*names.values())
    )
