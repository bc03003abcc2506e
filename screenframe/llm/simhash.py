"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in at most ``max_bits`` bits are linked; linked
documents form components.

Equal fingerprints are merged first.  Then every fingerprint is sent to a few
places, such that two that may be linked meet in at least one of them: the 64
bits are cut into ``max_bits + SHARED`` blocks, and there is a place for the
values of every choice of ``SHARED`` blocks.  Each task sorts the fingerprints
of its places by Gray rank, which puts those with common bits side by side,
and builds a tree over them.  A node holds the bits that all fingerprints below
it share and that no node above holds.  A search goes down the tree, adds up
the differences in those bits, and drops a whole group once they exceed the
maximum.  Members of a place that are linked, directly or through others, are
reported by one link each to the first of them, however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.components import connected
from screenframe.llm.storage import free_name, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Blocks of bits that fingerprints in one place share.  More blocks make
# smaller places and more copies of each fingerprint.
SHARED = 2

FAN_OUT = 8
SHINGLES_AT_ONCE = 1 << 16
COMPARISONS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; 0 for texts without words.

    ``bytes.lower`` changes A-Z only and ``bytes.split`` cuts at space, tab,
    line feed, vertical tab, form feed and carriage return.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else iter([words])
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(SHINGLES_AT_ONCE, count - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` as a signed 64-bit column."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return hashed(text)


def _masks(max_bits: int) -> list[int]:
    """For every choice of ``SHARED`` blocks, the mask of their bits."""
    edges = np.linspace(0, 64, max_bits + SHARED + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SHARED)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Trees over sorted fingerprints, one for each run of equal ``places``.

    ``levels`` go from the roots to the fingerprints.  Each has the first
    fingerprint of every node, the node's first child on the next level, the
    bits it holds and their values.
    """

    def __init__(self, places: np.ndarray, codes: np.ndarray):
        self.codes = codes
        new = np.append(True, places[1:] != places[:-1])
        self.root_of = np.cumsum(new) - 1
        firsts, roots = np.arange(len(codes)), np.flatnonzero(new)
        all_ones, any_one = codes, codes
        sizes = [(firsts, all_ones, any_one, None)]
        while len(firsts) > len(roots):
            place = self.root_of[firsts]
            begin = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            within = np.arange(len(firsts)) - np.repeat(begin, np.diff(np.append(begin, len(firsts))))
            children = np.flatnonzero(within % FAN_OUT == 0)
            all_ones, any_one = np.bitwise_and.reduceat(all_ones, children), np.bitwise_or.reduceat(any_one, children)
            firsts = firsts[children]
            sizes.append((firsts, all_ones, any_one, children))
        self.levels = []
        above = None
        for firsts, all_ones, any_one, children in reversed(sizes):
            shared = ~(all_ones ^ any_one)
            held = shared
            if above is not None:
                parent_children, parent_shared = above
                held = shared & ~np.repeat(parent_shared, np.diff(np.append(parent_children, len(firsts))))
            self.levels.append((firsts, children, held, all_ones))
            above = (children, shared)

    def search(self, queries: np.ndarray, max_bits: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, found) of positions within one place that differ in at most ``max_bits`` bits.

        ``group`` numbers the fingerprints' known groups.  Nodes whose members
        all belong to the query's own group have nothing to add and are dropped.
        """
        nodes, differences = self.root_of[queries], np.zeros(len(queries), np.int64)
        for depth, (firsts, children, held, values) in enumerate(self.levels):
            if depth:
                begin = self.levels[depth - 1][1]
                counts = np.diff(np.append(begin, len(firsts)))[nodes]
                offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                queries, differences = np.repeat(queries, counts), np.repeat(differences, counts)
                nodes = np.repeat(begin[nodes], counts) + offsets
            differences = differences + np.bitwise_count((self.codes[queries] ^ values[nodes]) & held[nodes])
            lowest, highest = np.minimum.reduceat(group, firsts), np.maximum.reduceat(group, firsts)
            own = group[queries]
            near = (differences <= max_bits) & ((lowest[nodes] != own) | (highest[nodes] != own))
            queries, nodes, differences = queries[near], nodes[near], differences[near]
        return queries, nodes


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after the groups of ``a`` and ``b`` become one, each named by its smallest member."""
    while len(a):
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]
    return group


def linked(places: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one in its place that it is linked to, through others too.

    Both arrays are sorted by place, then Gray rank.  Searches start with few
    fingerprints of each place and double, so that in a place full of near
    copies most are in one group before most are searched for.
    """
    group = np.arange(len(codes))
    if not len(codes):
        return group
    index = GrayIndex(places, codes)
    firsts = index.levels[0][0]
    within = group - firsts[index.root_of]
    rounds = np.frexp(within + 1.0)[1]
    members = np.diff(np.append(firsts, len(codes)))[index.root_of]
    for turn in range(1, int(rounds.max()) + 1):
        queries = np.flatnonzero((rounds == turn) & (members > 1))
        work = np.cumsum(members[queries]) // COMPARISONS_AT_ONCE
        for part in np.split(queries, np.flatnonzero(np.diff(work)) + 1):
            group = _merge(group, *index.search(part, max_bits, group))
    return group


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b), a < b, that connect all ``codes`` (code, distinct) within ``max_bits`` bits of each other."""
    masks = _masks(max_bits)
    place = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(m - (m >> 63 << 64)).alias("bits")) for i, m in enumerate(masks))))
    placed = codes.select("code", place.alias("place")).select("code", F.xxhash64("place.table", "place.bits").alias("place"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for places, values in _whole_places(batches):
            order = np.lexsort((gray_rank(values), places))
            places, values = places[order], values[order]
            group = linked(places, values, max_bits)
            others = np.flatnonzero(group != np.arange(len(group)))
            ends = values[others].view(np.int64), values[group[others]].view(np.int64)
            yield pd.DataFrame({"a": np.minimum(*ends), "b": np.maximum(*ends)})

    return placed.repartition("place").sortWithinPartitions("place").mapInPandas(search, "a long, b long").distinct()


def _whole_places(batches: Iterator[pd.DataFrame], rows: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stretches of the sorted rows with at least ``rows`` rows that don't cut a place."""
    places, codes = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        places = np.append(places, batch["place"].to_numpy(np.int64))
        codes = np.append(codes, batch["code"].to_numpy(np.int64).view(np.uint64))
        if len(places) >= rows and places[0] != places[-1]:
            cut = int(np.searchsorted(places, places[-1]))
            yield places[:cut], codes[:cut]
            places, codes = places[cut:], codes[cut:]
    yield places, codes


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable over links, for every row.

    Null, empty and blank texts have fingerprint 0, which is linked like any
    other.  Null ids take part but name a component only if it has no other
    id.  Repeated rows each get their row.  Other columns are ignored.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("code")))
    codes = stored(rows.groupBy("code").agg(F.min("id").alias("first")))
    members = connected(fingerprint_links(codes.select("code"), max_bits))
    of_code = codes.join(members, codes["code"] == members["node"], "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    named = of_code.groupBy("root").agg(F.min("first").alias("component_id"))
    components = of_code.join(named, "root").select("code", "component_id")
    return rows.join(components, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: the one with the smallest id, null ids last.

    Rows are told apart by a number of their own, so repeated ids and repeated rows are near copies like any other.
    """
    key = free_name(docs, "row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()))
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(key).alias("row"))
    found = near_duplicates(rows.select(order.alias("place"), F.col(text_col).alias("text")), "place", "text", shingle_words, max_bits)
    kept = found.where("place.row = component_id.row").select(F.col("place.row").alias(key))
    return rows.join(kept, key, "left_semi").select(*docs.columns)
