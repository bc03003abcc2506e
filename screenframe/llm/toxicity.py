"""Toxicity scores by a support vector machine on a subsequence string kernel.

Two words are alike in this kernel as far as they share subsequences of four
characters, gaps allowed at a discount.  So an insult keeps most of its
likeness when characters are put in between, and inflected forms resemble
each other.

Training starts from labelled sentences.  Word stems found almost only in
toxic sentences point out the insults among their words.  These and words of
clean sentences are the examples.  Nyström landmarks, a few hundred of the
examples, span the space in which a linear machine is fitted.  As the kernel's
features are explicit, machine and landmarks then fold into one table with a
weight for every (hashed) subsequence, which scores a word by lookups.  A text
is as toxic as its worst word.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.storage import stored

# Training reads at most this many labelled texts and examples of each class.
MAX_TEXTS = 20_000
MAX_INSULTS = 1_000
MAX_EXAMPLES = 6_000
LANDMARKS = 600
# Different letters put in at each place of an insult, to show it disguised.
LETTERS = 4
# Times that the clean words which look most like insults join the examples.
ROUNDS = 2

# Evidence (log-likelihood ratio) and purity that make a stem an insult's.
MIN_EVIDENCE = 25.0
MIN_PURITY = 0.95
STEM_LENGTHS = (4, 5, 6)
# In scripts without spaces, all parts of these lengths are taken for words.
PART_LENGTHS = (2, 3, 4)
UNSPACED_SCRIPTS = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))

TABLE_BITS = 20
GAP_DISCOUNT = 0.6
MAX_SPAN = 6
# Offsets of the second to fourth character of a subsequence from its first.
OFFSETS = [o for o in combinations(range(1, MAX_SPAN), 3)]
MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint64)

# Digits and signs written for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
WORD = re.compile(r"[^\W\d_]+")
# What a word is cut at: punctuation that can't stand for a letter, and everything but letters.
CUTS = re.compile(r"(?:[^\w$@]|_)+"), re.compile(r"[\W\d_]+")
# What a part of a word scores less than the same letters as a word of their own:
# longer words hold letters like an insult's by chance, but rarely the insult itself.
PART_DISCOUNT = 0.5
# Letters of long runs that are searched at once.
STRETCH = 1 << 16
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)")

# Scored words remembered by one Python process; beyond it the memory starts anew.
MEMORY = 200_000
TEXTS_AT_ONCE = 64
WORDS_AT_ONCE = 2048
# While training, rows of the machine and words of the kernel worked on at once.
ROWS_AT_ONCE = 4096
KERNELS_AT_ONCE = 64
# Longer units are not remembered.
REMEMBERED = 64


def letters(word: str) -> str:
    """The letters of a lower-case word, with look-alike signs between letters read as such."""
    if word.isalpha() and word.isascii():
        return word
    word = unicodedata.normalize("NFKC", word)
    if any(map(str.isalpha, word)):
        word = word.strip("0123456789$@").translate(LOOKALIKES)
    return "".join(filter(str.isalpha, word))


def units(text: str) -> set[str]:
    """The distinct words of a text in lower case, and runs of single characters joined to words."""
    text = text.lower()
    return {*text.split(), *("".join(run.split()) for run in SPACED.findall(text))}


def forms(unit: str) -> set[str]:
    """What a unit may stand for: all its letters as one word, and each run of letters between its other signs."""
    if unit.isalpha():
        return {letters(unit)}
    unit = unicodedata.normalize("NFKC", unit)
    return {letters(unit), *(letters(part) for cut in CUTS for part in cut.split(unit) if part)}


def hashed(characters: list[np.ndarray]) -> np.ndarray:
    """The place in the table of each subsequence of four characters."""
    first, *others = characters
    mixed = first * MULTIPLIERS[0]
    for character, multiplier in zip(others, MULTIPLIERS[1:]):
        mixed = (mixed ^ mixed >> np.uint64(15)) * np.uint64(31) + character * multiplier
    return ((mixed ^ mixed >> np.uint64(29)) & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, hashed subsequence, discount) of every subsequence of ``words``, each scaled to length 1."""
    marked = [f"\n{w}\n" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in marked])
    found = []
    for offsets in OFFSETS:
        end = len(codes) - offsets[-1]
        start = np.flatnonzero(word[: max(end, 0)] == word[offsets[-1] :][: max(end, 0)])
        found.append((word[start], hashed([codes[start + offset] for offset in (0, *offsets)]), np.full(len(start), GAP_DISCOUNT ** (offsets[-1] - 3))))
    number, feature, value = (np.concatenate(x) for x in zip(*found))
    length = np.sqrt(np.bincount(number, value**2, len(words)))
    return number, feature, value / np.maximum(length, 1e-9)[number]


@dataclass(frozen=True)
class Model:
    """Weights of hashed subsequences, and the steps from a text's highest word score to a probability.

    ``sizes`` are the lengths of the insults, as they are and with a letter put
    in.  ``harmless`` are words of clean training texts that look like insults.
    """

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0
    sizes: tuple[int, ...] = ()
    harmless: frozenset[str] = frozenset()

    def words(self, words: list[str]) -> np.ndarray:
        number, feature, value = subsequences(words)
        return np.bincount(number, value * self.weights[feature], len(words)) + self.bias

    def within(self, runs: list[str]) -> np.ndarray:
        """For each run the highest score of all its parts that are as long as an insult, each taken for a word.

        A part's score is a difference of running sums, so the work doesn't grow with the length of the parts.
        """
        highest, overlap = np.full(len(runs), -np.inf), max(self.sizes, default=1) - 1
        pieces = [(k, run[b : b + STRETCH + overlap]) for k, run in enumerate(runs) for b in range(0, max(len(run) - overlap, 1), STRETCH)]
        ends = np.cumsum([len(piece) for _, piece in pieces]) // STRETCH
        for at in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(ends)) + 1):
            lengths = [len(pieces[k][1]) for k in at]
            piece, run = np.repeat(at, lengths), np.repeat([pieces[k][0] for k in at], lengths)
            part = np.frombuffer("".join(pieces[k][1] for k in at).encode("utf-32-le"), "<u4").astype(np.uint64)
            codes, edge = np.pad(part, (1, MAX_SPAN + 1)), np.full(len(part) + 1, ord("\n"), np.uint64)
            sums = {size: np.zeros(len(part) - size + 1) for size in self.sizes if size <= len(part)}
            for offsets in OFFSETS:
                span, discount = offsets[-1], GAP_DISCOUNT ** (offsets[-1] - 3)
                first, second, third, last = (codes[o : o + len(edge)] for o in (0, *offsets))
                inner, head, tail, both = (
                    discount * self.weights[hashed([a, second, third, b])] for a, b in ((first, last), (edge, last), (first, edge), (edge, edge))
                )
                running = np.append(0.0, np.cumsum(inner, dtype=float))
                # A part that starts at i has its edges at i and i + size + 1 in ``codes``.
                for size, total in sums.items():
                    n = len(total)
                    if span < size:
                        total += running[size + 1 - span :][:n] - running[1 : n + 1]
                    if span <= size:
                        total += head[:n] + tail[size + 1 - span :][:n]
                    elif span == size + 1:
                        total += both[:n]
            for size, total in sums.items():
                length = np.sqrt(sum(GAP_DISCOUNT ** (2 * o[-1] - 6) * max(size + 2 - o[-1], 0) for o in OFFSETS))
                whole = piece[: len(total)] == piece[size - 1 :]
                np.maximum.at(highest, run[: len(total)][whole], total[whole] / max(length, 1e-9) + self.bias)
        return highest

    def units(self, units: list[str]) -> list[float]:
        """The highest score of each unit's forms and their parts; harmless ones score as an empty word."""
        found = [forms(unit) - self.harmless or {""} for unit in units]
        words = list(set().union(*found))
        scores = dict(zip(words, self.words(words).tolist()))
        runs = [word for word in words if len(word) > min(self.sizes, default=len(word))]
        for run, score in zip(runs, self.within(runs).tolist() if runs else []):
            scores[run] = max(scores[run], score - PART_DISCOUNT)
        return [max(map(scores.__getitem__, f)) for f in found]

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.shift, -30, 30)))


def _fit(x: np.ndarray, positive: np.ndarray, ridge: float, hinge: bool, count: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of a linear machine on ``x``, whose last column is 1: squared hinge loss (classes count alike) or logistic loss.

    Each row stands for ``count`` examples.
    """
    sign = np.where(positive, 1.0, -1.0)
    share = np.ones(len(x)) * count
    if hinge:
        share *= np.where(positive, 0.5 / max(share[positive].sum(), 1), 0.5 / max(share[~positive].sum(), 1))
    else:
        share /= share.sum()
    penalty = np.diag([*[ridge] * (x.shape[1] - 1), ridge * 1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        if hinge:
            open_ = np.flatnonzero(sign * (x @ w) < 1)
            curve, target = penalty.copy(), np.zeros(len(w))
            for rows in np.split(open_, range(ROWS_AT_ONCE, len(open_), ROWS_AT_ONCE)):
                part = x[rows].astype(float)
                curve += (part.T * share[rows]) @ part
                target += part.T @ (share[rows] * sign[rows])
            new = np.linalg.solve(curve, target)
        else:
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            step = np.linalg.solve((x.T * (share * np.maximum(p * (1 - p), 1e-6))) @ x + penalty, x.T @ (share * (p - positive)) + penalty @ w)
            new = w - step
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def with_letter(word: str, random: np.random.Generator, place: int | None = None) -> str:
    """``word`` with a random letter put in at ``place``, or anywhere inside."""
    place = random.integers(1, len(word)) if place is None else place
    return word[:place] + "abcdefghijklmnopqrstuvwxyz"[random.integers(26)] + word[place:]


def disguised(text: str, insults: frozenset[str]) -> str:
    """``text`` in lower case with a letter put in at a random place in each of the ``insults``."""
    random = np.random.default_rng(len(text))
    return WORD.sub(lambda w: with_letter(w[0], random) if w[0] in insults and len(w[0]) > 1 else w[0], text.lower())


def fit_words(insults: dict[str, int], clean: list[str], landmarks: int = LANDMARKS, seed: int = 42) -> Model:
    """The support vector machine that tells ``insults``, given with their counts, from ``clean`` words.

    Every insult is also shown with letters put in at each place, so that
    such forms are learned and the plain ones stand well clear of the rest.
    """
    random = np.random.default_rng(seed)
    places = [(w, i, k / (len(w) - 1)) for w, k in insults.items() for i in range(1, len(w))]
    changed = [(with_letter(w, random, i), k / LETTERS) for w, i, k in places for _ in range(LETTERS)]
    harmless = set(clean)
    changed = [(w, k) for w, k in changed if w not in harmless]
    words = [*insults, *(w for w, _ in changed), *clean]
    count = np.array([*insults.values(), *(k for _, k in changed), *[1] * len(clean)], float)
    positive = np.arange(len(words)) < len(insults) + len(changed)
    half = landmarks // 2
    chosen = np.concatenate([random.permutation(len(insults))[:half], positive.sum() + random.permutation(len(clean))[:half]])

    # Kernel values with all landmarks, over the subsequences that landmarks have.
    number, feature, value = subsequences([words[i] for i in chosen])
    features, column = np.unique(feature, return_inverse=True)
    of_landmark = np.zeros((len(features), len(chosen)), np.float32)
    np.add.at(of_landmark, (column, number), value)
    values, vectors = np.linalg.eigh((of_landmark.T @ of_landmark).astype(float))
    strong = values > 1e-5 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    mapped = np.ones((len(words), whiten.shape[1] + 1), np.float32)
    for start in range(0, len(words), KERNELS_AT_ONCE):
        part = words[start : start + KERNELS_AT_ONCE]
        number, feature, value = subsequences(part)
        at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
        order = np.argsort(number, kind="stable")
        order = order[features[at[order]] == feature[order]]
        found, begin = np.unique(number[order], return_index=True)
        kernel = np.zeros((len(part), len(chosen)), np.float32)
        if len(found):
            kernel[found] = np.add.reduceat(of_landmark[at[order]] * value[order, None].astype(np.float32), begin)
        mapped[start : start + len(part), :-1] = kernel @ whiten
    *w, bias = _fit(mapped, positive, 1e-5, hinge=True, count=count)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[features] = of_landmark @ (whiten @ w)
    sizes = {len(w) + more for w in insults for more in (0, 1)}
    return Model(weights, float(bias), sizes=tuple(sorted(sizes)))


_scores: dict[int, dict[str, float]] = {}


def highest_word(texts: pa.Array | pd.Series, model: Model) -> np.ndarray:
    """The highest word score of each text; texts without letters score as an empty word."""
    key = hash((model.bias, model.weights[:: 1 << 10].tobytes(), float(model.weights.sum())))
    if key not in _scores or len(_scores[key]) > MEMORY:
        _scores.clear()
        _scores[key] = {"": float(model.words([""])[0])}
    known = _scores[key]
    found = []
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        words = [units(text or "") for text in texts[first : first + TEXTS_AT_ONCE].tolist()]
        new = list(set().union(*words).difference(known))
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start : start + WORDS_AT_ONCE]
            known.update(zip(part, model.units(part)))
        found += [max(map(known.__getitem__, w), default=known[""]) for w in words]
        for long in filter(lambda w: len(w) > REMEMBERED, new):
            del known[long]
    return np.array(found)


def _first(words: DataFrame, limit: int, *order: Column) -> list[str]:
    return [r["word"] for r in words.orderBy(*order, "word").limit(limit).select("word").collect()]


def _examples(texts: DataFrame) -> tuple[dict[str, int], DataFrame]:
    """The insults, with their counts, of labelled ``texts`` (text, toxic), and all words of clean sentences with their counts.

    A sentence found in a toxic and in a clean text is clean, and counts once
    however often it is copied.  What counts for a stem are the different toxic
    texts that have it, as one text may repeat its words or their stem.
    """
    # Every text has one of 64 bits; the bits set for a stem are at most as many as its texts, and enough to tell a few from one.
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(text), 64) as int))")
    sentences = texts.select(F.explode(F.split(F.lower("text"), r"[.!?\n]+\s*")).alias("sentence"), "toxic", bit.alias("bit"))
    sentences = sentences.groupBy("sentence").agg(F.min("toxic").alias("toxic"), F.min("bit").alias("bit"))
    joined, apart = (F.split(F.regexp_replace("sentence", r"[^\p{L}\s]", sign), r"\s+") for sign in ("", " "))
    parts = (F.regexp_extract_all("sentence", F.lit(f"(?=([{UNSPACED_SCRIPTS}]{{{n}}}))"), F.lit(1)) for n in PART_LENGTHS)
    word = F.explode(F.array_distinct(F.concat(joined, apart, *parts)))
    counts = F.sum("toxic").alias("k"), F.count("toxic").alias("n"), F.bit_or(F.col("bit") * F.col("toxic")).alias("bits")
    words = stored(sentences.select(word.alias("word"), "toxic", "bit").where("word != ''").groupBy("word").agg(*counts))
    total = sentences.agg(F.avg("toxic")).first()[0]
    clean = words.where("k < n")
    if not total or total == 1:
        return {}, clean
    stems = F.explode(F.array_distinct(F.array("word", *(F.substring("word", 1, n) for n in STEM_LENGTHS))))
    rate = F.col("k") / F.col("n")
    other = F.when(F.col("k") < F.col("n"), (F.col("n") - F.col("k")) * F.log((1 - rate) / (1 - total))).otherwise(0)
    evidence = 2 * (F.least("k", F.bit_count("bits")) * F.log(rate / total) + other)
    telling = (
        words.where(F.length("word") > 1)  # a single character has no subsequence to weigh
        .select(stems.alias("stem"), "k", "n", "bits")
        .groupBy("stem").agg(F.sum("k").alias("k"), F.sum("n").alias("n"), F.bit_or("bits").alias("bits"))
        .where((F.col("k") > 0) & (rate >= MIN_PURITY)).where(evidence >= MIN_EVIDENCE)
    )
    insults = words.select("word", "k", stems.alias("stem")).join(telling.select("stem"), "stem", "left_semi").groupBy("word").agg(F.max("k").alias("k"))
    return {r["word"]: r["k"] for r in insults.orderBy(F.desc("k"), "word").limit(MAX_INSULTS).collect()}, clean


def train(labelled: DataFrame) -> Model:
    """The model of ``labelled`` (text, toxic 0 or 1), which should hold at most ``MAX_TEXTS`` rows.

    The steps to a probability are fitted on the texts as they stand and on the
    toxic ones with a letter put into their insults, so that these are found too.
    A text counts once, however often it is copied.
    Null texts and labels are left out.  If the labels point out no insults,
    every text scores close to 0.
    """
    texts = stored(labelled.where("text is not null and toxic is not null"))
    insults, clean = _examples(texts)
    chosen = {*_first(clean, MAX_EXAMPLES, F.desc("n")), *_first(clean, MAX_EXAMPLES, F.xxhash64("word"))}
    if not insults or not chosen:
        return Model(np.zeros(1 << TABLE_BITS, np.float32), 0.0, 1.0, -5.0)
    model = fit_words(insults, sorted(chosen))
    for _ in range(ROUNDS):
        chosen.update(_first(clean, MAX_EXAMPLES, _word_score(F.col("word"), model).desc()))
        model = fit_words(insults, sorted(chosen.difference(insults)))
    known = frozenset(insults)
    disguise = F.arrow_udf(lambda part: pa.array([text if text is None else disguised(text, known) for text in part.tolist()], pa.string()), "string")
    changed = disguise(F.when(F.col("toxic") == 1, F.col("text")))
    seen = texts.groupBy("text").agg(F.min("toxic").alias("toxic")).select("toxic", _highest(F.col("text"), model).alias("plain"), _highest(changed, model).alias("changed")).toPandas()
    # Toxic texts without a word on the insults' side can't be told from clean ones and would only flatten the steps.
    toxic = seen[(seen["toxic"] == 1) & (seen["plain"] > 0)]
    highest = np.concatenate([seen.loc[seen["toxic"] == 0, "plain"], toxic["plain"], toxic["changed"]])
    slope, shift = _fit(np.column_stack([highest, np.ones(len(highest))]), np.arange(len(highest)) >= (seen["toxic"] == 0).sum(), 1e-4, hinge=False)
    harmless = frozenset(_first(clean, MAX_EXAMPLES, _word_score(F.col("word"), model).desc())).difference(insults)
    return Model(model.weights, model.bias, float(slope), float(shift), model.sizes, harmless)


def _word_score(word: Column, model: Model) -> Column:
    @F.arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        parts = (words[start : start + WORDS_AT_ONCE].tolist() for start in range(0, len(words), WORDS_AT_ONCE))
        return pa.array(np.concatenate([np.zeros(0), *(model.words(part) for part in parts)]))

    return score(word)


def _highest(text: Column, model: Model) -> Column:
    return F.arrow_udf(lambda texts: pa.array(highest_word(texts, model)), "double")(text)


def toxicity(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; null and empty texts score as texts without insults."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(highest_word(texts, model)))

    return score(text)


def sample_labelled(docs: DataFrame, labels: DataFrame, limit: int = MAX_TEXTS) -> DataFrame:
    """Text and label of at most ``limit`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
