"""Stored tables, refresh runs, stream restarts, JDBC loads and plan shapes."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from screenframe.plans import refresh
from screenframe.plans.refresh import stored_effects
from screenframe.plans.screen import Screen
from screenframe.sources.store import TableStore, read_parts, recorded_rows, write_part
from screenframe.streaming import discovery
from screenframe.streaming import searches as stream_searches
from tests.fixtures import MATRIX, MODELS, listing_row, ts, write_folder


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"screenframe-{prefix}-")


def test_store_replaces_and_checks_columns(spark):
    store = TableStore(spark, _fresh("store"))
    assert not store.exists()
    assert store.write(spark.range(3).toDF("x")).rows == 3
    store.write(spark.range(5).toDF("x"))
    assert store.read().count() == 5
    with pytest.raises(ValueError):
        store.write(spark.range(1).toDF("y"))
    assert store.read().count() == 5


def test_repeated_step_adds_nothing(spark):
    root = _fresh("parts")
    assert read_parts(spark, root, "file_id BIGINT").count() == 0
    for part in (1, 2, 3):  # step 2 failed before it recorded its versions, and step 3 repeats it
        write_part(spark.range(part // 2 * 5, part // 2 * 5 + 5).toDF("file_id"), root, part)
    recorded = spark.range(5).selectExpr("id AS file_id", "1L AS part").union(spark.range(5, 10).selectExpr("id", "3L"))
    assert recorded_rows(read_parts(spark, root, "file_id BIGINT"), recorded).count() == 10


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, _fresh("store"))
    store.write(spark.range(4).toDF("x"))
    boom = spark.range(3).toDF("x").select(F.raise_error(F.lit("rebuild failed")).cast("bigint").alias("x"))
    with pytest.raises(Exception):
        store.write(boom)
    assert store.read().count() == 4


def _refresh_folder(mtime_a, ledger=(), mtime_b=None):
    lines_b = MATRIX[:3]
    return write_folder(
        [
            (listing_row(1, "s/a.csv", "gene_effect", MATRIX, mtime_a, ts(2)), MATRIX),
            (listing_row(2, "s/b.csv", "gene_effect", lines_b, mtime_b or ts(1), ts(2)), lines_b),
            (listing_row(3, "s/empty.csv", "gene_effect", [], ts(1), ts(2)), []),
            (listing_row(9, "m/Model.csv", "model_sheet", MODELS, ts(1), ts(2)), MODELS),
        ],
        ledger=ledger,
    )


def test_refresh_rebuilds_once_then_nothing(spark):
    screen = Screen(spark, _refresh_folder(ts(1)))
    root = _fresh("refresh")
    first = {r.path for r in refresh.refresh(screen, root, screen.ledger).collect()}
    assert first == {"s/a.csv", "s/b.csv"}
    assert stored_effects(spark, f"{root}/gene_effects").count() == 32 + 16
    assert stored_effects(spark, f"{root}/enriched_gene_effects").count() == 48
    assert refresh.refresh(screen, root, screen.ledger).count() == 0


def test_refresh_sees_rewrite_with_older_time_and_ignores_legacy_seconds(spark):
    ledger = [("s/a.csv", ts(5), 10, ts(6)), ("s/b.csv", ts(1).replace(microsecond=0), None, ts(6)),
              ("gone.csv", ts(1), 1, ts(2))]
    screen = Screen(spark, _refresh_folder(ts(1, 7), ledger=ledger, mtime_b=ts(1, 250_000)))
    changed = {r.path for r in refresh.refresh(screen, _fresh("refresh"), screen.ledger).collect()}
    assert changed == {"s/a.csv", "s/b.csv"}


def test_refresh_failure_leaves_ledger_for_retry(spark, monkeypatch):
    screen = Screen(spark, _refresh_folder(ts(1)))
    root = _fresh("refresh")

    def broken(*args, **kwargs):
        raise RuntimeError("enrichment failed")

    monkeypatch.setattr(refresh, "left_join_metadata", broken)
    with pytest.raises(RuntimeError):
        refresh.refresh(screen, root, screen.ledger)
    monkeypatch.undo()
    assert read_parts(spark, f"{root}/refresh_ledger", refresh.LEDGER_SCHEMA).count() == 0
    assert refresh.refresh(screen, root, screen.ledger).count() == 2
    assert stored_effects(spark, f"{root}/enriched_gene_effects").count() == 48


def test_refresh_rewrites_only_the_changed_file(spark):
    newer = [MATRIX[0], "ACH-000001,-9.5,-2.0,0.125,0.5,-0.25,0.0,0.25,"]
    files = [
        (listing_row(1, "s/a.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX),
        (listing_row(2, "s/b.csv", "gene_effect", MATRIX[:3], ts(1), ts(2)), MATRIX[:3]),
        (listing_row(9, "m/Model.csv", "model_sheet", MODELS, ts(1), ts(2)), MODELS),
    ]
    folder, root = write_folder(files), _fresh("refresh")
    refresh.refresh(Screen(spark, folder), root)
    tables = [f"{root}/{name}" for name in ("gene_effects", "enriched_gene_effects")]

    def written_files(table):
        return {r[0] for r in spark.read.parquet(f"{table}/rows").where("file_id = 2").select(F.input_file_name()).distinct().collect()}

    before = [written_files(t) for t in tables]
    write_folder([*files, (listing_row(3, "s/a.csv", "gene_effect", newer, ts(3), ts(4)), newer)], root=folder)
    assert [r.file_id for r in refresh.refresh(Screen(spark, folder), root).collect()] == [3]
    assert [written_files(t) for t in tables] == before
    lineages = stored_effects(spark, tables[1], ", OncotreeLineage STRING").where("gene_symbol = 'RPL15'")
    assert sorted((r.file_id, r.dependency_score, r.OncotreeLineage) for r in lineages.collect()) == [
        (2, -2.5, "Lung"), (2, -2.0, "Skin"), (3, -9.5, "Lung")]

    # A new model sheet reaches the rows of every file once a score file changes.
    moved = [line.replace("Lung,", "Pleura,") for line in MODELS]
    again = (listing_row(4, "s/a.csv", "gene_effect", newer, ts(5), ts(6)), newer)
    write_folder([*files, again, (listing_row(10, "m/Model.csv", "model_sheet", moved, ts(5), ts(6)), moved)], root=folder)
    refresh.refresh(Screen(spark, folder), root)
    found = stored_effects(spark, tables[1], ", OncotreeLineage STRING").where("model_id = 'ACH-000001'")
    assert {(r.file_id, r.OncotreeLineage) for r in found.collect()} == {(2, "Pleura"), (4, "Pleura")}


def test_stream_restart_adds_nothing(spark):
    folder = _refresh_folder(ts(1))
    root = _fresh("stream")
    first = discovery.stream_effects_append_into(spark, folder, root).count()
    again = discovery.stream_effects_append_into(spark, folder, root).count()
    assert first == again == 48
    releases = discovery.stream_releases_into(spark, folder, _fresh("releases"))
    assert sorted(r.file_id for r in releases.collect()) == [1, 2]


def test_streams_take_up_lines_that_come_late(spark):
    early = (listing_row(1, "s/a.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX)
    listed = listing_row(2, "s/b.csv", "gene_effect", MATRIX[:3], ts(3), ts(4))
    folder, root = write_folder([early, (listed, [])]), _fresh("late")
    jobs = {name: getattr(discovery, f"stream_{name}_into") for name in ("effects_append", "file_quality", "gene_means", "releases")}

    def run():
        return {name: job(spark, folder, f"{root}/{name}").collect() for name, job in jobs.items()}

    first = run()
    assert len(first["effects_append"]) == 32 and [r.file_id for r in first["file_quality"]] == [1]
    assert {r.file_id for r in TableStore(spark, f"{root}/releases/gene_effects").read().collect()} == {1}
    write_folder([early, (listed, MATRIX[:3])], root=folder)
    for _ in range(2):
        later = run()
        assert len(later["effects_append"]) == 48
        assert sorted(r.file_id for r in later["file_quality"]) == [1, 2]
        assert {r.gene_symbol: r.n_nonnull for r in later["gene_means"]}["RPL15"] == 6
        assert sorted(r.file_id for r in later["releases"]) == [1, 2]
        assert {r.file_id for r in TableStore(spark, f"{root}/releases/gene_effects").read().collect()} == {2}


def test_stream_gene_means_prefers_latest_listing(spark):
    newer = [MATRIX[0], MATRIX[1].replace("-2.5", "-4.5")]
    folder = write_folder([
        (listing_row(1, "s/a.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX),
        (listing_row(5, "s/a.csv", "gene_effect", newer, ts(0), ts(3)), newer),
    ])
    means = {r.gene_symbol: (r.n_nonnull, r.avg_score)
             for r in discovery.stream_gene_means_into(spark, folder, _fresh("means")).collect()}
    assert means["RPL15"] == (1, -4.5)


def test_stream_search_answers_once(spark):
    searches = [(1, "rpl15", ts(3)), (1, "rpl15", ts(3)), (2, "TP53", ts(1))]
    folder = write_folder([(listing_row(1, "s/a.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX)], searches=searches)
    root = _fresh("answers")
    got = stream_searches.stream_search_answers_into(spark, folder, root)
    assert got.where("query_id = 1").count() == 4
    assert got.where("query_id = 2").count() == 3
    assert stream_searches.stream_search_answers_into(spark, folder, root).count() == 7


def test_new_screen_changes_later_answers(spark):
    first = (listing_row(1, "s/a.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX)
    stronger = [",RPL15 (101)", "ACH-000005,-9.5"]
    second = (listing_row(2, "s/b.csv", "gene_effect", stronger, ts(3), ts(4)), stronger)
    folder, root = write_folder([first], searches=[(1, "RPL15", ts(1))]), _fresh("answers")
    stream_searches.stream_search_answers_into(spark, folder, root)
    write_folder([first, second], searches=[(1, "RPL15", ts(1))], root=folder)
    later = write_folder([first], searches=[(2, "rpl15", ts(5))])
    shutil.copy(f"{later}/search_log.parquet", f"{folder}/search_log_2.parquet")
    answers = stream_searches.stream_search_answers_into(spark, folder, root).where("result_rank = 1").collect()
    assert {r.query_id: r.model_id for r in answers} == {1: "ACH-000001", 2: "ACH-000005"}


def test_header_join_is_broadcast_and_no_python_in_effects(spark):
    screen = Screen(spark, _refresh_folder(ts(1)))
    plan = screen.effects._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
