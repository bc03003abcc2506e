"""Phrases whose words occur together more often than chance, mined with FM-indexes over word numbers.

Texts are cut into pieces at punctuation and packed into shards.  A shard's
words become numbers, pieces stand apart by a number of their own, and two
Burrows-Wheeler transforms are built: one lists the word before each place,
with places sorted by the words that follow, the other the word after each
place, sorted by the words that precede.  All places of a phrase form one
interval in either list.  The words found in it are the phrase's extensions to
that side, and counting them gives the intervals of the longer phrases, in
both lists at once.  So phrases grow from single words, to the left and to the
right in turn, up to the wanted length.

Each shard reports its phrases with their counts, packed into buckets by a hash
of their words, and buckets are added up over all shards.  Counts, and all that
is derived from them, are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from screenframe.llm.storage import stored

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase is left out if a longer one around it has at least this share of its count.
ABSORBED_PERCENT = 50
SCALE = 1_000_000

# Numbers in one shard, at most, but for the last text added; they bound the memory of a task.
SHARD_SIZE = 1 << 20
# Text whose phrases are added up in one group: about a million and a half.
BUCKET_BYTES = 8 << 20
# Bytes of a text that are cut into words at once; a stretch ends with a piece.
STRETCH = 1 << 20

# A-Z in lower case; punctuation and line ends become line feeds, tabs become spaces.
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
GAP = 0


class Vocabulary(dict):
    """Numbers of words in the order of their first use; ``GAP`` stands between pieces."""

    def __init__(self):
        super().__init__({b"\n": GAP, b"": -1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number

    def numbers(self, text: str) -> Iterator[np.ndarray]:
        """The text's words and gaps as numbers, stretch by stretch."""
        data, start = text.encode().translate(CLEAN), 0
        while start < len(data):
            end = data.find(b"\n", start + STRETCH) + 1 or len(data)
            words = data[start:end].replace(b"\n", b" \n ").split(b" ")
            found = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
            yield found[found >= 0]
            start = end
        yield np.array([GAP], np.int32)

    def words(self) -> pa.Array:
        return pa.array([b"\n", *list(self)[2:]], pa.binary()).cast(pa.string())


def transform(text: np.ndarray, context: int, step: int) -> np.ndarray:
    """The word ``step`` away from each place, with places sorted by ``context`` words: the one there and those on its other side."""
    places = np.lexsort([np.roll(text, step * i) for i in range(context - 1, -1, -1)])
    return text[(places + step) % len(text)]


class Phrases:
    """All phrases of one length: their words, counts, and where their intervals start in either transform."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, starts: tuple[np.ndarray, np.ndarray]):
        self.words, self.counts, self.starts = words, counts, starts

    def extended(self, side: int, transformed: np.ndarray) -> Phrases:
        """The phrases one word longer to the left (``side`` 0) or right (1), without those that would cross a gap.

        Places of the transform sorted by word are grouped by new phrase, and
        the groups' positions are the starts of the new intervals on this side.
        On the other side an interval is cut in the order of the new words.
        """
        phrase = np.full(len(transformed) + 1, -1, np.int32)
        begin = np.repeat(self.starts[side] - np.cumsum(self.counts) + self.counts, self.counts)
        phrase[begin + np.arange(len(begin))] = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        order = np.argsort(transformed, kind="stable")
        word, of = transformed[order], phrase[order]
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (of[1:] != of[:-1])))
        counts = np.diff(np.append(first, len(word)))
        known = of[first] >= 0
        first, counts = first[known], counts[known]
        word, of = word[first], of[first]
        by_phrase = np.argsort(of, kind="stable")
        before = np.cumsum(counts[by_phrase]) - counts[by_phrase]
        heads = np.append(True, np.diff(of[by_phrase]) > 0)[: len(of)]
        within = np.empty_like(before)
        within[by_phrase] = before - np.repeat(before[heads], np.diff(np.append(np.flatnonzero(heads), len(of))))
        other = self.starts[1 - side][of] + within
        kept = word != GAP
        new = word[kept, None], self.words[of[kept]]
        starts = first[kept], other[kept]
        return Phrases(np.hstack(new if side == 0 else new[::-1]), counts[kept], starts if side == 0 else starts[::-1])


def phrases(text: np.ndarray, max_words: int = MAX_WORDS) -> Iterator[Phrases]:
    """The phrases of 1 to ``max_words`` words of a shard's numbers, which end with a gap."""
    count = np.bincount(text)
    starts = np.cumsum(count) - count
    found = Phrases(np.arange(1, len(count))[:, None], count[1:], (starts[1:], starts[1:]))
    yield found
    context = max(max_words - 1, 1)
    sides = transform(text, context, -1), transform(text, context, 1)
    for length in range(2, max_words + 1):
        found = found.extended(length % 2, sides[length % 2])
        yield found


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def shard_counts(lang: str, vocabulary: Vocabulary, text: np.ndarray, max_words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """(bucket, counts) rows that hold all phrases of one shard as packed tables (lang, phrase, count).

    A phrase's bucket depends on its words alone.  An empty phrase counts the shard's words.
    """
    words = vocabulary.words()
    hashes = np.fromiter(map(crc32, vocabulary), np.uint64, len(vocabulary))[1:]  # gap first, then words by number
    texts, counts, hashed = [pa.array([""])], [np.array([np.count_nonzero(text)])], [np.zeros(1, np.uint64)]
    for found in phrases(text, max_words):
        columns = [words.take(pa.array(column)) for column in found.words.T]
        texts.append(pc.binary_join_element_wise(*columns, " ") if len(columns) > 1 else columns[0])
        counts.append(found.counts)
        mixed = np.zeros(len(found.counts), np.uint64)
        for column in found.words.T:
            mixed = (mixed ^ hashes[column]) * np.uint64(0x9E3779B97F4A7C15)
        hashed.append(mixed >> np.uint64(32))
    bucket = (np.concatenate(hashed) % np.uint64(buckets)).astype(np.uint32)
    order = np.argsort(bucket, kind="stable")
    phrase, count = pa.chunked_array(texts).combine_chunks().take(pa.array(order)), np.concatenate(counts)[order]
    table = pa.table({"lang": pa.repeat(lang, len(phrase)).dictionary_encode(), "phrase": phrase, "count": pa.array(count, pa.int64())})
    present, first = np.unique(bucket[order], return_index=True)
    for number, start, end in zip(present.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]):
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([_packed(table.slice(start, end - start))])], ["bucket", "counts"])


def packed_counts(batches: Iterator[pa.RecordBatch], max_words: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """``shard_counts`` of the shards that rows (lang, text) are packed into, one language to a shard."""
    shards: dict[str, tuple[Vocabulary, list[np.ndarray]]] = {}
    sizes: dict[str, int] = {}

    def emptied(lang: str) -> Iterator[pa.RecordBatch]:
        vocabulary, parts = shards.pop(lang)
        del sizes[lang]
        yield from shard_counts(lang, vocabulary, np.concatenate(parts), max_words, buckets)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            lang = lang.as_py()
            for numbers in shards.setdefault(lang, (Vocabulary(), []))[0].numbers(text.as_py()):
                shards[lang][1].append(numbers)
                sizes[lang] = sizes.get(lang, 0) + len(numbers)
            if sum(sizes.values()) >= SHARD_SIZE:
                yield from emptied(max(sizes, key=sizes.get))
    for lang in list(shards):
        yield from emptied(lang)


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    A language's empty phrase counts all its words.  A shard counts a phrase
    once however often it occurs, so buckets are even, and their number grows
    with the texts.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    packed = texts.mapInArrow(lambda batches: packed_counts(batches, max_words, buckets), "bucket long, counts binary")

    def added_up(group: pa.Table) -> pa.Table:
        tables = [pa.ipc.open_stream(data.as_py()).read_all() for data in group["counts"]]
        table = pa.concat_tables([t.set_column(0, "lang", t["lang"].cast(pa.string())) for t in tables])
        total = table.group_by(["lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
        return total.rename_columns(["lang", "phrase", "count"]).filter(pc.field("count") >= min_count)

    return packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(added_up, "lang string, phrase string, count long")


def collocations(docs: DataFrame, top: int, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``top`` best phrases of 2 to ``max_words`` words of every language.

    ``docs`` has ``text`` and ``lang``; null texts are empty, null languages
    are ``und``.  A phrase of count ``a`` whose parts, for some cut, have
    counts ``l`` and ``r`` scores ``floor(a * a * SCALE / (l * r))``; its
    weakest cut counts, ties to the earliest.  Phrases that mostly occur
    inside one longer phrase are left out.  Ties in score go to the more
    frequent phrase, then the first in byte order.  ``n`` is the number of
    words in the language.
    """
    counts = stored(phrase_counts(docs, max_words, min_count))
    words = F.split("phrase", " ")
    of_phrases = counts.where("phrase like '% %'").withColumn("words", words)
    piece = lambda start, length: F.array_join(F.slice("words", start, length), " ")

    # Only phrases one word longer matter: any still longer one makes one of these at least as frequent as itself.
    size = F.size("words")
    inner = F.explode(F.array(piece(F.lit(1), size - 1), piece(F.lit(2), size - 1)))
    around = of_phrases.where(size > 2).select("lang", inner.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    alone = of_phrases.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_PERCENT * F.col("count"))
    )

    cuts = alone.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", piece(F.lit(1), F.col("cut")).alias("left"), piece(F.col("cut") + 1, F.size("words")).alias("right"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    weighed = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    weighed = weighed.withColumn("square", wide("a") * wide("a") * F.lit(SCALE)).withColumn("product", wide("l") * wide("r"))
    scored = weighed.withColumn("score", F.expr("square div product"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    best = weakest.withColumn("rank", rank).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return best.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
