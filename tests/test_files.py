"""Reading delivered CSV files directly gives the same lines and effect rows as the line tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from screenframe.sources import files, matrix
from tests.fixtures import MATRIX


def test_file_lines_numbers_and_effects(spark):
    folder = tempfile.mkdtemp(prefix="screenframe-csv-")
    # Made-up screen file: the golden matrix, then 3000 extra model lines so the file spans several splits.
    extra = [f"ACH-{i:06d},-1.0,0.5,,0.25,NA,NaN,1e-2," for i in range(10, 3010)]
    content = "\n".join(MATRIX + extra) + "\n"
    with open(os.path.join(folder, "screen.csv"), "w") as fh:
        fh.write(content)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = files.file_lines(spark, folder, lineSep="\n")
        assert lines.rdd.getNumPartitions() > 1
        rows = sorted((r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == list(enumerate(MATRIX + extra))
    listing = files.file_listing(spark, folder)
    assert listing.count() == 1
    headers = matrix.file_headers(lines, listing)
    effects = matrix.effect_rows(matrix.long_cells(matrix.parsed_lines(lines, headers)))
    assert effects.count() == 8 * (4 + 3000)
    assert effects.where(F.isnan("dependency_score")).count() == 3000
