"""Phrase scores against plain counting.  Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from screenframe.llm import collocations
from tests.conftest import spark


def counted(text):
    """Counts of all phrases of one to three words within pieces."""
    found = Counter()
    for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
        words = re.findall(r"[^ \t]+", piece)
        found.update(" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return found


def expected(docs, top):
    of_lang = {}
    for lang, text in docs:
        of_lang.setdefault(lang or "und", Counter()).update(counted(text))
    rows = []
    for lang, count in of_lang.items():
        total = sum(a for phrase, a in count.items() if " " not in phrase)
        often = {tuple(phrase.split(" ")): a for phrase, a in count.items() if " " in phrase and a >= 10}
        scored = []
        for words, a in often.items():
            if any(100 * b >= 50 * a for longer, b in often.items() if len(longer) > len(words) and words in (longer[:2], longer[1:])):
                continue
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(words).encode(), l, r))
        rows += [(lang, rank, phrase.decode(), -a, l, r, total, -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("size", [collocations.SHARD_SIZE, 50])
def test_same_as_counting(spark, monkeypatch, size):
    choose = random.Random(size)
    ends = [" ", " ", " ", "\t", "  ", ". ", "\n", " , ", "\r\n"]
    docs = [(choose.choice(["en", "de", None]), "".join(choose.choice(["Aa", "b", "c", "É", "d d"]) + choose.choice(ends) for _ in range(choose.randrange(60)))) for _ in range(300)]
    docs += [(None, None), ("x", ""), ("y", "one two"), docs[0], ("en", "b c " * 50_000)]
    monkeypatch.setattr(collocations, "SHARD_SIZE", size)
    table = spark.createDataFrame([(*doc, "n") for doc in docs], "lang string, text string, phrase string")
    assert sorted(map(tuple, collocations.collocations(table, 25).collect())) == expected(docs, 25)
    assert collocations.collocations(table.limit(0), 25).count() == 0


def test_intervals_hold_all_places_of_a_phrase():
    random_ = np.random.default_rng(3)
    text = np.append(random_.integers(0, 5, 400), 0).astype(np.int32)
    for length, found in enumerate(collocations.phrases(text, 4), 1):
        places = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
        want = Counter(p for p in places if 0 not in p)
        assert dict(zip(map(tuple, found.words.tolist()), found.counts.tolist())) == {tuple(map(int, p)): n for p, n in want.items()}
        # Intervals of phrases of one length never overlap, on either side.
        for starts in found.starts:
            order = np.argsort(starts)
            assert (starts[order][1:] >= (starts + found.counts)[order][:-1]).all()
