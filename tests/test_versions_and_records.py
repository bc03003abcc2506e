"""Validity over time, records over several lines, and corrections of single files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenframe.functions.cells import flag_essential
from screenframe.operators.timeline import blocks_of, covering_blocks, with_position
from screenframe.plans import records
from tests.conftest import assert_same_rows


def test_a_range_shares_one_block_with_each_number_it_holds(spark):
    ends = spark.range(17).select(F.col("id").alias("end"))
    ranges = spark.range(17).crossJoin(ends).select("id", "end", F.inline(covering_blocks(F.col("id"), F.col("end"), 4)))
    numbers = spark.range(16).select(F.col("id").alias("number"), F.inline(blocks_of(F.col("id"), 4)))
    got = sorted(tuple(r) for r in ranges.join(numbers, ["level", "block"]).select("id", "end", "number").collect())
    assert got == [(a, b, n) for a in range(17) for b in range(17) for n in range(a, b)]


def test_positions_count_moments_up_to_a_time(spark):
    seconds = [0, 30, 30, 59, 60, 3600, 100_000]
    times = spark.createDataFrame([(s,) for s in (-1, *seconds, 61, 200_000)], "s long").withColumn("at", F.timestamp_seconds("s"))
    moments = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("moment"))
    for row in with_position(times, "at", moments).collect():
        assert row.position == len({s for s in seconds if s <= row.s})
    assert with_position(times, "at", moments.limit(0)).agg(F.max("position")).first()[0] == 0


def test_broken_records(spark):
    # Made up for the test: cells broken inside their quotes, a blank line inside one, a broken header, quotes left open.
    texts = {
        1: [",A (1),B (2)", 'm1,"-0.', '25",1', "m2,1,2", 'm3,"', "", '-2.5","NA"', 'm4,"1', '",2,3', 'm5,"x', '",1', 'm6,"1', "m7,1,2"],
        2: ["", '﻿,"A ', '(7)"\r', 'm1,"3\r', '.5"\r', "m2,4"],
        3: [",A (1)", "m1,1"],
        4: ['"open', "m1,1"],
    }
    lines = spark.createDataFrame([(f, i, line) for f, file in texts.items() for i, line in enumerate(file)], "file_id long, line_no int, line string")
    files = lines.select("file_id").distinct()
    for block in (2, 65_536):
        scores, rejected = records.recover(lines, files, block)
        assert_same_rows([tuple(r) for r in scores.collect()], [
            (1, 1, 1, "m1", "A", "1", -0.25), (1, 1, 2, "m1", "B", "2", 1.0),
            (1, 4, 1, "m3", "A", "1", -2.5), (1, 4, 2, "m3", "B", "2", None),
            (2, 3, 1, "m1", "A", "7", 3.5),
        ])
        assert sorted((r.file_id, r.line_no, r.reason) for r in rejected.collect()) == [
            (1, 7, "too_many_fields"), (1, 9, "bad_cell"), (1, 11, "open_quote"), (4, 0, "open_quote")
        ]
    assert all(df.count() == 0 for df in records.recover(lines.limit(0), files, 2))


def test_minus_infinity_is_essential(spark):
    scores = spark.createDataFrame([(float("-inf"),), (-1.0,), (-0.5,), (float("nan"),), (None,)], "s double")
    assert [r[0] for r in scores.select(flag_essential(F.col("s"))).collect()] == [True, True, False, False, False]
