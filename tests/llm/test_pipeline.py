"""Each stage of the corpus pipeline on odd documents.  All texts and ids are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from screenframe.llm import byte_bpe
from tests.conftest import spark

STAGES = dict(corpus_pipeline.STAGES)
LONG = "a quick brown fox and a lazy dog meet again at the river " * 2000
# Columns named like those that the stages work with.
SCHEMA = "doc_id long, text string, source string, size long, target string, source_size int, copies int, row int, place int, code int"
TEXTS = [
    (1, LONG, "a"), (1, LONG + " once", "a"), (1, "one two three", "a"), (2, "one  two\tthree", "b"), (2, "one  two\tthree", "b"),
    (3, None, None), (None, "", "b"), (4, " " * 200_000, "b"), (None, "something else altogether", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, 7, "t", 8, 9, 1, 2, 3) for row in TEXTS], SCHEMA)


def texts(rows):
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_columns_survive_and_empty_tables_stay_empty(spark, data_root, docs, name):
    folder = os.path.join(data_root, "sf0.01")
    done = STAGES[name](spark, docs, folder)
    assert done.schema.names == docs.schema.names
    assert {tuple(r)[3:] for r in done.collect()} == {(7, "t", 8, 9, 1, 2, 3)}
    assert STAGES[name](spark, docs.limit(0), folder).count() == 0


def test_clean_documents_stay(spark, data_root, docs):
    assert texts(STAGES["toxicity"](spark, docs, os.path.join(data_root, "sf0.01")).collect()) == texts(docs.collect())


def test_one_of_each_group_of_copies_stays(spark, docs):
    exact = STAGES["exact_dedup"](spark, docs, "").collect()
    kept = [(1, LONG), (1, LONG + " once"), (2, "one  two\tthree"), (4, " " * 200_000), (None, "something else altogether")]
    assert texts(exact) == sorted(kept, key=str)
    near = STAGES["near_dedup"](spark, docs, "").collect()
    # The second long text is a near copy, though another row of its id stays; blank texts are one group.
    assert len(near) == 4 and {r.doc_id for r in near} == {1, 3, None}


def test_mix_repeats_whole_documents(spark, docs):
    mixed = texts(STAGES["mixing"](spark, docs, "").collect())
    assert set(mixed) <= set(texts(docs.collect())) and max(map(mixed.count, mixed)) <= 6  # two equal rows, three times each


def test_ids_decode_to_the_text(spark, docs):
    rows = STAGES["encoding"](spark, docs, "").collect()
    tokenizer = byte_bpe.encoding(byte_bpe.rank_bytes())
    assert len(rows) == len(TEXTS) and all(r.intact for r in rows)
    assert sorted(tokenizer.decode(np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == sorted(t or "" for _, t, _ in TEXTS)
    assert STAGES["encoding"](spark, docs.limit(0), "").count() == 0
