"""Quality rules for texts: fixed limits, and a learned list of readable rules.

Every text is reduced to a few whole-number statistics.  Shares derived from
them (symbols a word, repeated lines, and so on) are what rules speak about.

A decision list is learned from labelled texts by sequential covering.  A rule
grows by adding the threshold condition that best separates bad texts from
good ones, until it covers no good ones.  It is then pruned on texts that it
has not seen, and taken if it is pure enough there, too.  The texts that it
covers are set aside, and the next rule is learned from the rest.  The list
becomes one conditional expression of Spark, which names the first rule that a
text breaks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenframe.llm.words import joined, numbered, words_of

# Fixed limits.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5

# Labelled texts that rules are learned from, at most.
MAX_LABELLED = 20_000
# Bad texts that a rule has to cover, and the share of bad ones among all that it covers, while growing and on unseen texts.
LEAST_COVERED = 10
LEAST_PURITY = 0.98
MAX_CONDITIONS = 4
# Every third labelled text is kept for pruning.
PRUNE_EVERY = 3

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words"]
SYMBOLS = b"#*$%&|<>"


def repeated_words(numbers: np.ndarray, window: int = WINDOW) -> int:
    """How many words lie in a stretch of ``window`` words that the text has twice or more, its first use included."""
    if len(numbers) <= window:
        return 0
    names, count = numbers, len(numbers) - window + 1
    for offset in range(1, window):
        names = joined(names[:-1], numbers[offset:])
    twice = np.bincount(names)[names] > 1
    if not twice.any():
        return 0
    change = np.zeros(len(numbers) + 1, np.int64)
    change[:count] += twice
    change[window:] -= twice
    return int(np.count_nonzero(np.cumsum(change[:-1])))


def describe(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of one text."""
    data = (text or "").encode()
    words = data.split()
    numbers = numbered(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(len(word.decode()) for word in words) if not data.isascii() else sum(map(len, words)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(numbers),
        int(numbers.max(initial=-1)) + 1,
    )


def statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS``, all long; null, empty and blank texts have zeros.

    Words are cut at ASCII white space.  Lines end at line feeds and count if
    they have a word; ``n_dup_lines`` are those equal to an earlier one.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>")
    def described(texts: pa.Array) -> pa.Array:
        rows = np.array([describe(value.as_py()) for value in texts], np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], STATISTICS)

    return described(text)


def breaks_limits() -> Column:
    """Whether a row of ``STATISTICS`` has too few words, or too many of them in repeated stretches."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def features() -> dict[str, Column]:
    """What learned rules speak about, by name."""
    return {
        "characters per word": _share("word_chars", "n_words"),
        "symbols per word": _share("n_symbols", "n_words"),
        "share of repeated lines": _share("n_dup_lines", "n_lines"),
        "share of words in repeated stretches": _share("n_repeat_words", "n_words"),
        "share of distinct words": _share("n_distinct_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([condition.covers(rows) for condition in rule]) if rule else np.ones(len(rows), bool)


def _purity(bad: np.ndarray) -> float:
    return bad.mean() if len(bad) else 0.0


def _best_condition(rows: pd.DataFrame, bad: np.ndarray, names: list[str]) -> tuple[float, Condition | None]:
    """The condition with the highest gain: bad rows it keeps, times what it adds to the logarithm of their share.

    A threshold lies half-way between two neighbouring values.  Ties go to the first feature and the lowest threshold.
    """
    best, base = (0.0, None), np.log2(max(bad.mean(), 1e-12))
    for name in names:
        values = rows[name].to_numpy()
        order = np.argsort(values, kind="stable")
        values, below = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (True, False):
            kept = below[-1] - below[cuts] if above else below[cuts]
            size = len(values) - cuts - 1 if above else cuts + 1
            gain = kept * (np.log2(np.maximum(kept, 1e-12) / size) - base)
            if len(cuts) and gain.max() > best[0] + 1e-9:
                at = cuts[int(np.argmax(gain))]
                best = float(gain.max()), Condition(name, above, float((values[at] + values[at + 1]) / 2))
    return best


def grow(rows: pd.DataFrame, bad: np.ndarray, names: list[str]) -> Rule:
    """Conditions added one by one until no good row is covered, or none helps."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and bad.any() and not bad.all():
        _, condition = _best_condition(rows, bad, names)
        if condition is None:
            break
        rule = (*rule, condition)
        kept = condition.covers(rows)
        rows, bad = rows[kept], bad[kept]
    return rule


def prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The shortest beginning of ``rule`` that does best on unseen rows, by bad rows covered less good ones, as a share."""

    def worth(part: Rule) -> float:
        found = bad[covers(part, rows)]
        return (2 * found.sum() - len(found)) / max(len(found), 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn(rows: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """The decision list that tells ``bad`` rows (columns: features) from the others, in the order learned."""
    names, bad = list(rows.columns), np.asarray(bad, bool)
    unseen = np.arange(len(rows)) % PRUNE_EVERY == PRUNE_EVERY - 1
    left, rules = np.ones(len(rows), bool), []
    while True:
        seen, held = left & ~unseen, left & unseen
        rule = prune(grow(rows[seen], bad[seen], names), rows[held], bad[held])
        found = left & covers(rule, rows)
        pure = min(_purity(bad[found & ~unseen]), _purity(bad[found & unseen]) if (found & unseen).any() else 1.0)
        if not rule or bad[found].sum() < LEAST_COVERED or pure < LEAST_PURITY:
            return rules
        rules.append(rule)
        left &= ~found


def broken_rule(rules: list[Rule]) -> Column:
    """The text of the first of ``rules`` that covers a row of ``STATISTICS``, or null."""
    columns, found = features(), F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = F.lit(True)
        for c in rule:
            holds &= columns[c.feature] > c.threshold if c.above else columns[c.feature] < c.threshold
        found = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(found)
    return found


def train(labelled: DataFrame, limit: int = MAX_LABELLED) -> list[Rule]:
    """Rules learned from ``labelled`` rows: ``doc_id``, ``good`` and the ``STATISTICS``.

    At most ``limit`` rows take part, chosen by a hash of their id.  Rows with
    a null label are left out.  Without good or without bad rows there is
    nothing to tell apart and the list is empty.
    """
    chosen = labelled.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id", *STATISTICS, "good").limit(limit)
    named = {f"f{i}": column for i, column in enumerate(features().values())}
    rows = chosen.select((~F.col("good")).alias("bad"), *(column.alias(name) for name, column in named.items())).toPandas()
    bad = rows.pop("bad").to_numpy(bool)
    return learn(rows.set_axis(list(features()), axis=1), bad)
