"""Stored tables as folders that Spark's own writers and readers handle.

A table that is replaced as a whole gets a new version folder for each write,
and readers take the newest one that Spark marked as complete.  So a failed
write leaves the previous contents in place, and a job may read the table it
is about to replace.

A table that grows has a new part folder for each step.  Once a step has
written its rows, it records which file versions they are of; rows without
such a record were left by a failed step, and readers pass over them.

Nothing is overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Written:
    path: str
    rows: int


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, in name order."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def folder_exists(spark: SparkSession, path: str) -> bool:
    return bool(_matches(spark, path))


class TableStore:
    """A table at ``root`` that every write replaces as a whole."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _current(self) -> str | None:
        complete = _matches(self.spark, f"{self.root}/version-*/_SUCCESS")
        return complete[-1].rsplit("/", 1)[0] if complete else None

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """The current contents."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no complete table at {self.root}")
        return self.spark.read.format(self.fmt).load(current)

    def write(self, df: DataFrame, **options) -> Written:
        """Replace the contents; returns the row count observed during the write.

        Other columns or types than the current ones are refused.  ``options``
        go to the writer (for example ``maxRecordsPerFile``).
        """
        if self.exists():
            current = self.read().schema
            if [(f.name, f.dataType) for f in current] != [(f.name, f.dataType) for f in df.schema]:
                raise ValueError(f"schema {df.schema.simpleString()} does not match {current.simpleString()}")
        path = f"{self.root}/version-{time.time_ns():020d}"
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).mode("errorifexists")
        writer.options(**{k: str(v) for k, v in options.items()}).save(path)
        return Written(path, int(seen.get["rows"]))


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder in the session's shared one, and read back."""
    spark = df.sparkSession
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored tables")
    path = f"{base.rstrip('/')}/screenframe-table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_part() -> int:
    """A number for the next step's parts, higher than those of earlier steps."""
    return time.time_ns()


def write_part(df: DataFrame, root: str, part: int) -> None:
    """Add one step's rows to the growing table at ``root``."""
    df.write.mode("errorifexists").parquet(f"{root}/part={part}")


def read_parts(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of a growing table, with the number of their ``part``; no rows before its first part."""
    typed = f"{schema}, part BIGINT"
    if not _matches(spark, f"{root}/part=*"):
        return spark.createDataFrame([], typed)
    return spark.read.schema(typed).parquet(root)


def recorded_rows(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The ``rows`` of a growing table that belong to the recorded ``versions`` (file_id, part)."""
    return rows.join(versions.select("file_id", "part"), ["file_id", "part"], "left_semi").drop("part")
