"""Lines are parsed by many tasks, also when one Parquet row group holds nearly all of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from screenframe.sources import matrix

N_LINES = 400


@pytest.fixture
def lines(spark, tmp_path):
    """A made-up score file stored in one row group, and small files beside it that give the scan many tasks."""
    rows = [(1, 0, ",A (1),B (2)")] + [(1, n, f"M{n},{n}.5,x" if n % 100 == 0 else f"M{n},{n}.5,1") for n in range(1, N_LINES + 1)]
    schema = "file_id LONG, line_no INT, line STRING"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/lines")
    others = spark.createDataFrame([(i, 0, ",A (1)") for i in range(2, 34)], schema)
    others.repartition(8, "file_id").write.mode("append").parquet(f"{tmp_path}/lines")
    return spark.read.parquet(f"{tmp_path}/lines")


def test_no_task_parses_most_lines(spark, lines):
    # These few lines would fit one task, so tasks must not be merged.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = matrix.spread(matrix.data_lines(lines)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == N_LINES
    assert max(t["count"] for t in tasks) < N_LINES / 2


def test_rejected_lines_check_the_cells_once(lines):
    headers = matrix.measured_headers(matrix.file_headers(lines, lines.select("file_id").distinct()))
    rejected = matrix.rejected_lines(matrix.parsed_lines(lines, headers))
    assert sorted(rejected.collect()) == [(1, n, f"M{n}", "bad_cell") for n in range(100, N_LINES + 1, 100)]
    assert rejected._jdf.queryExecution().optimizedPlan().toString().count("RLIKE(") == 1
