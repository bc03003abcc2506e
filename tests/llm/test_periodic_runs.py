"""Periodic runs against a search that compares all words at all distances.  Texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from screenframe.llm.periodic_runs import collapse, periodic_runs, runs_of, segments
from screenframe.llm.words import numbered
from tests.conftest import spark


def all_runs(words, least):
    """(start, length, period) of every run, lag by lag."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("kinds", [1, 2, 3, 8, 30])
def test_all_runs_are_found(kinds):
    choose = random.Random(kinds)
    for _ in range(300):
        words = [b"w%d" % choose.randrange(kinds) for _ in range(choose.randrange(90))]
        if words and choose.random() < 0.5:  # let the end repeat
            start, period = choose.randrange(len(words)), choose.randrange(1, 20)
            words = [words[i if i < start else min(start + (i - start) % period, len(words) - 1)] for i in range(len(words))]
        for least in (2, 12):
            runs = [tuple(map(int, run)) for run in runs_of(words, least)]
            assert runs == all_runs(words, least)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert collapse(words, runs_of(words, least)) == [word for i, word in enumerate(words) if i not in dropped]


def test_rare_words_split_segments():
    words = "a b c a b c a b c a b c x d e d e d e d e d e d e y f g h i j k l m n o p q".split()
    assert sorted(segments(numbered(words))) == [(0, 12), (13, 25)]


def test_whole_texts_of_any_kind(spark):
    phrase = "say it again and "
    texts = [None, "", " \n", "one two", phrase * 3, phrase * 3, phrase * 100_000, "la " * 500_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", periodic_runs(F.col("text")).alias("found")).select("id", "found.*")
    got = {r.id: ([tuple(run) for run in r.runs], r.collapsed) for r in rows.collect()}
    once = phrase.strip()
    assert got == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one two"), 4: ([(0, 12, 4)], once), 5: ([(0, 12, 4)], once),
        6: ([(0, 400_000, 4)], once), 7: ([(0, 500_000, 1)], "la"),
    }
    assert rows.limit(0).count() == 0
