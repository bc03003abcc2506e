"""Streaming readers of the listing and the search log.

A table that is a folder of part files is streamed from that folder.  A
table that is a single file is streamed from the data folder, restricted to
files of its name.  The batch table's schema is used, so nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenframe.sources.listing import read_table


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stream of the rows of ``data_dir``/``name``.parquet (and of later files of that name).

    A batch takes all files that are there, so what is done per batch is not repeated for each file.
    """
    table = read_table(spark, data_dir, name)
    stream = spark.readStream.schema(table.schema)
    if any(f"/{name}.parquet/" in path for path in table.inputFiles()):
        return stream.parquet(f"{data_dir}/{name}.parquet")
    return stream.option("pathGlobFilter", f"{name}*.parquet").parquet(data_dir)


def run_available(query_builder, checkpoint: str):
    """Start a query over everything available now, wait for it, and return it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
