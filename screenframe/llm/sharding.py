"""Assigning rows to shards by a hierarchical weighted hash tree.

Shards hang in racks and racks in regions.  A row descends the tree: on each
level every child draws a hash of the row's key, scaled by the child's weight
(the sum of the shard weights below it), and the best draw wins.  Draws depend
only on the key and the child's own name, so a changed weight moves rows into
or out of the subtrees it belongs to and nowhere else.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.llm.storage import free_name

# Rows per numbering group, so that no task numbers a whole shard.
ROWS_PER_GROUP = 8192


@dataclass(frozen=True)
class Leaf:
    """One shard and its place in the tree."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def even_tree(shards: int, first: int = 8, racks: int = 2, shards_per_rack: int = 2) -> list[Leaf]:
    """``shards`` equal shards.

    The ``first`` ones stand ``racks * shards_per_rack`` to a region, and each
    later one in a region of its own.  So the tree of one more shard changes no
    weight but the new one's, and rows move into the new shard only.  This
    holds from ``first`` shards on: fewer share regions, whose weights change.
    """
    per_region = racks * shards_per_rack
    tree = [Leaf(f"region{s // per_region}", f"rack{s % per_region // shards_per_rack}", s) for s in range(min(shards, first))]
    while len(tree) < shards:
        tree = with_region(tree)
    return tree


def with_region(tree: list[Leaf], weight: float = 1.0) -> list[Leaf]:
    """``tree`` and one more shard in a region of its own: no other weight changes, so rows move only into it."""
    new = max((leaf.shard for leaf in tree), default=-1) + 1
    return [*tree, Leaf(f"region+{new}", "rack0", new, weight)]


def _draw(key: Column, nodes: dict[str, float]) -> Column:
    """Name of the node with the best weighted draw: the smallest of -ln(u) / weight, u even in (0, 1)."""

    def scaled(name: str, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.log(u) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name"))

    return F.array_min(F.array(*(scaled(n, w) for n, w in sorted(nodes.items()) if w > 0)))["name"]


def shard_of(key: Column, tree: list[Leaf]) -> Column:
    """The shard that ``key`` descends to.  A null key is a key like any other.  Shards of weight 0 get nothing."""
    if not any(leaf.weight > 0 for leaf in tree):
        raise ValueError("the tree needs a shard with a weight above 0")

    def descend(leaves: list[Leaf], path: str, levels: tuple[str, ...]) -> Column:
        groups: dict[str, list[Leaf]] = defaultdict(list)
        for leaf in leaves:
            if leaf.weight > 0:
                groups[f"{path}/{getattr(leaf, levels[0])}"].append(leaf)
        below = {n: descend(g, n, levels[1:]) if levels[1:] else F.lit(g[0].shard) for n, g in sorted(groups.items())}
        if len(below) == 1:
            return next(iter(below.values()))
        drawn = _draw(key, {n: sum(leaf.weight for leaf in g) for n, g in groups.items()})
        return _choose(drawn, below)

    return descend(tree, "", ("region", "rack", "shard")).cast("int")


def _choose(drawn: Column, below: dict[str, Column]) -> Column:
    chosen = F.lit(None)
    for name, column in below.items():
        chosen = F.when(drawn == name, column).otherwise(chosen)
    return chosen


def numbered(rows: DataFrame, group: str, order: str, slot: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each value of ``group``, which is never null.

    Rows are numbered within small hashed parts of each group; the parts'
    sizes give the offsets.  ``rows`` should be a stored table, as it is read
    three times.  Repeated rows get numbers of their own.
    """
    part, of_group, at_part, offset = (free_name(rows, c) for c in ("part", "of_group", "at_part", "offset"))
    parts = max(1, rows.count() // ROWS_PER_GROUP)
    cut = rows.withColumn(part, F.pmod(F.xxhash64(order), F.lit(parts)))
    before = Window.partitionBy(of_group).orderBy(at_part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(F.col(group).alias(of_group), F.col(part).alias(at_part)).count()
    offsets = sizes.select(of_group, at_part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(offset))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(order)) - 1
    placed = cut.join(offsets, (cut[group] == offsets[of_group]) & (cut[part] == offsets[at_part]))
    return placed.withColumn(slot, F.col(offset) + within).drop(part, of_group, at_part, offset)
