"""Inputs that are easily lost or misread: odd column names, empty columns, folder tables and earlier ledgers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from screenframe.config import GENE_EFFECT
from screenframe.operators.reshape import unpivot
from screenframe.plans.quality import lineage_model_counts_of
from screenframe.plans.refresh import refresh, stored_effects
from screenframe.plans.screen import Screen
from screenframe.sources.listing import current_versions
from screenframe.sources.sheets import infer_types
from screenframe.streaming.sources import run_available, table_stream
from tests.conftest import data_root, sf0001, spark


def test_unpivot_takes_any_column_name(spark):
    wide = spark.createDataFrame([("m", 1.0, None)], "id string, `A.B (1)` double, `C``D (2)` double")
    assert {r.gene_symbol_raw for r in unpivot(wide).collect()} == {"A.B (1)", "C`D (2)"}
    assert unpivot(wide, keep_nulls=False).count() == 1


def test_column_without_values_is_text(spark):
    rows = spark.createDataFrame([("1", None), ("2", None)], "a string, b string")
    assert dict(infer_types(rows, ["a", "b"]).dtypes) == {"a": "int", "b": "string"}


def test_dates_and_timestamps_are_inferred(spark):
    rows = spark.createDataFrame([("2025-01-31", "2025-01-31", "2025-01-31"), (None, "2025-02-01 10:30:00", "2025-02-30")], "a string, b string, c string")
    assert dict(infer_types(rows, ["a", "b", "c"]).dtypes) == {"a": "date", "b": "timestamp", "c": "string"}


def test_lineage_without_model_ids_is_listed(spark):
    metadata = spark.createDataFrame([("Lung", "m1"), ("Lung", "m2"), ("Skin", None)], "OncotreeLineage string, ModelID string")
    effects = spark.createDataFrame([("m1",)], "model_id string")
    assert sorted(map(tuple, lineage_model_counts_of(metadata, effects).collect())) == [("Lung", 2, 1), ("Skin", 0, 0)]


def test_folder_tables_are_streamed(spark, sf0001):
    folder = os.path.join(spark.sparkContext.getCheckpointDir(), f"folder-{uuid.uuid4().hex}")
    listed = spark.read.parquet(f"{sf0001}/screen_files.parquet")
    listed.repartition(3).write.parquet(f"{folder}/screen_files.parquet")
    name = f"streamed_{uuid.uuid4().hex[:8]}"
    run_available(table_stream(spark, folder, "screen_files").writeStream.format("memory").queryName(name), f"{folder}/state")
    assert spark.table(name).count() == listed.count()


def test_refresh_builds_versions_that_the_ledger_knows(spark, sf0001):
    screen = Screen(spark, sf0001)
    current = current_versions(screen.files, GENE_EFFECT).where("length > 0")
    known = current.orderBy("file_id").limit(current.count() - 1)
    ledger = known.select("path", "modification_time", "length", F.current_timestamp().alias("recorded_at"))
    root = os.path.join(spark.sparkContext.getCheckpointDir(), f"refresh-{uuid.uuid4().hex}")
    assert refresh(screen, root, given_ledger=ledger).count() == 1
    built = stored_effects(spark, f"{root}/gene_effects").select("file_id").distinct()
    assert built.exceptAll(screen.effects.select("file_id").distinct()).count() == 0
    assert built.count() == screen.effects.select("file_id").distinct().count()
