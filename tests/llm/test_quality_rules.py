"""Text statistics against plain counting, and learned rules on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from screenframe.llm import quality_rules
from tests.conftest import spark


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(repeated), len(set(words)))


def test_statistics(spark):
    choose = random.Random(5)
    texts = [None, "", " \n", "é | 東京 x #1\n\n é\r\né"]
    texts += ["".join(choose.choice(["a", "b", "ç", "<d>"]) + choose.choice([" ", " ", "\n", "\t"]) for _ in range(choose.randrange(40))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", quality_rules.statistics(F.col("text")).alias("s")).collect()
    assert {r.id: tuple(r.s) for r in rows} == {i: plain(text) for i, text in enumerate(texts)}
    long = spark.createDataFrame([("a b c d e f " * 100_000,)], "text string").select(quality_rules.statistics(F.col("text")).alias("s"))
    assert long.first().s.n_repeat_words == 600_000
    assert long.limit(0).count() == 0


def test_learned_rules_find_bad_rows_and_leave_good_ones():
    random_ = np.random.default_rng(4)
    names = list(quality_rules.features())
    # Steps of a twentieth, so that good and bad rows lie apart.
    rows = pd.DataFrame(random_.integers(0, 20, (3000, len(names))) / 20, columns=names)
    bad = ((rows[names[0]] > 0.8) & (rows[names[1]] < 0.3)) | (rows[names[2]] > 0.9)
    rules = quality_rules.learn(rows[:2000], bad[:2000].to_numpy())
    found = np.logical_or.reduce([quality_rules.covers(rule, rows[2000:]) for rule in rules])
    assert found[bad[2000:]].mean() > 0.9 and found[~bad[2000:]].mean() < 0.01 and len(rules) == 2
    noise = random_.random(3000) < 0.2
    assert quality_rules.learn(rows, noise) == []
    assert quality_rules.learn(rows, np.zeros(3000, bool)) == [] == quality_rules.learn(rows[:0], np.zeros(0, bool))


def test_rules_become_expressions(spark):
    table = ["doc_id long", "good boolean", *(f"{name} long" for name in quality_rules.STATISTICS)]
    # 40 texts full of symbols are bad, 60 plain ones good, and one has no label.
    rows = [(i, i >= 40, 100, 500, 90 if i < 40 else i % 3, 5, 0, 0, 80) for i in range(100)] + [(None, None, *[0] * 7)]
    labelled = spark.createDataFrame(rows, ", ".join(table))
    rules = quality_rules.train(labelled)
    assert [str(c) for rule in rules for c in rule] == ["symbols per word > 0.46"]
    broken = labelled.select("doc_id", quality_rules.broken_rule(rules).alias("rule")).where("rule is not null").collect()
    assert {r.doc_id for r in broken} == set(range(40)) and {r.rule for r in broken} == {"symbols per word > 0.46"}
    assert quality_rules.train(labelled.limit(0)) == []
