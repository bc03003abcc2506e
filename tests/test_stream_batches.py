"""A listing or search log of many part files is taken in one batch, not file by file with all lines read each time."""

from __future__ import annotations

import datetime as dt

import pytest

from screenframe.streaming import discovery
from screenframe.streaming.sources import run_available, table_stream

N_PARTS = 3


@pytest.fixture
def folder(spark, tmp_path):
    """A made-up data folder: three small score files, each listed in a part file of its own."""
    at = dt.datetime(2026, 1, 1)
    listed = [(i, f"site/{i}.csv", "gene_effect", 20, at, at) for i in range(N_PARTS)]
    schema = "file_id LONG, path STRING, kind STRING, length LONG, modification_time TIMESTAMP, listed_at TIMESTAMP"
    for row in listed:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/screen_files.parquet")
    lines = [(i, n, line) for i in range(N_PARTS) for n, line in enumerate([",A (1)", f"M{i},{i}.5"])]
    spark.createDataFrame(lines, "file_id LONG, line_no INT, line STRING").write.parquet(f"{tmp_path}/file_lines.parquet")
    return str(tmp_path)


def test_all_files_are_one_batch(spark, folder):
    batches = []
    stream = table_stream(spark, folder, "screen_files").writeStream.foreachBatch(lambda rows, _: batches.append(rows.count()))
    run_available(stream, f"{folder}/checkpoint")
    assert batches == [N_PARTS]


STREAMS = {
    "stream_file_quality": (discovery.stream_file_quality_into, N_PARTS),
    "stream_effects_append": (discovery.stream_effects_append_into, N_PARTS),
    "stream_gene_means": (discovery.stream_gene_means_into, 1),
}


@pytest.mark.parametrize("name", STREAMS)
def test_lines_are_parsed_once(spark, folder, name, monkeypatch):
    built, file_headers = [], discovery.matrix.file_headers
    monkeypatch.setattr(discovery.matrix, "file_headers", lambda *args: built.append(1) or file_headers(*args))
    run, n_rows = STREAMS[name]
    assert run(spark, folder, f"{folder}/out").count() == n_rows
    assert len(built) == 1
