"""Tests for table storage and the shared working directory."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from millwright.sources import day_table, keyed_table, workspace
from millwright.sources.day_table import DayTable
from millwright.sources.filesystem import TemporaryFolder
from millwright.sources.keyed_table import KeyedTable
from millwright.sources.sinks import export_csv, replace_table
from tests.comparison import assert_same_rows, get_data_file_mtimes
from tests.plant import make_dataframe
from tests.stops import Stopped, inject_failure

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
WEDNESDAY = date(2025, 2, 5)
KEYED_SCHEMA = "k string, v bigint, deleted boolean"
DAILY_SCHEMA = "v int, reading_day date"


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    change_batches = [
        [("a", 1, False), (None, 2, False)],
        [("a", None, False), ("b", 3, False)],
        [(None, None, True)],
        [],
        [(None, 5, False), ("b", None, True), ("never there", None, True)],
    ]
    expected = {}
    for version, changes in enumerate(change_batches):
        table = KeyedTable(spark, str(tmp_path), ["k"], snapshot_every=2)
        assert table.commit(version, make_dataframe(spark, changes, KEYED_SCHEMA))
        expected |= {key: value for key, value, _ in changes}
        expected = {
            key: value
            for key, value in expected.items()
            if (key, None, True) not in changes
        }
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["k"]).read(), list(expected.items())
        )
    assert not any("/changes/0/" in file for file in table.read().inputFiles())
    assert_same_rows(table.read(as_of=2), [("a", None), ("b", 3)])


def test_keyed_table_ignores_uncommitted_and_duplicate_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    table.commit(3, make_dataframe(spark, [("a", 1, False)], KEYED_SCHEMA))
    with pytest.raises(Stopped), inject_failure(keyed_table, "mark_committed"):
        table.commit(
            5,
            make_dataframe(
                spark, [("a", 2, False), ("half written", 2, False)], KEYED_SCHEMA
            ),
        )
    assert_same_rows(table.read(), [("a", 1)])
    assert table.commit(5, make_dataframe(spark, [("a", 3, False)], KEYED_SCHEMA))
    assert not table.commit(5, make_dataframe(spark, [("a", 4, False)], KEYED_SCHEMA))
    assert_same_rows(table.read(), [("a", 3)])
    with pytest.raises(ValueError, match="ascend"):
        table.commit(4, make_dataframe(spark, [], KEYED_SCHEMA))


def test_keyed_table_accepts_commits_after_pre_snapshot_versions_expire(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["k"], snapshot_every=2)
    for key in "abc":
        table.commit(
            table.next_version(), make_dataframe(spark, [(key, 1, False)], KEYED_SCHEMA)
        )
    for expired_version in (0, 1):
        shutil.rmtree(tmp_path / f"changes/{expired_version}")
        (tmp_path / f"changes/_committed/{expired_version}").unlink()
    assert table.commit(
        table.next_version(), make_dataframe(spark, [("a", 2, False)], KEYED_SCHEMA)
    )
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 1)])


@pytest.fixture
def days(spark, tmp_path):
    table = DayTable(spark, str(tmp_path / "table"), DAILY_SCHEMA)
    table.replace(
        make_dataframe(
            spark,
            [(1, MONDAY), (2, TUESDAY), (3, TUESDAY), (4, WEDNESDAY), (5, None)],
            DAILY_SCHEMA,
        )
    )
    return table


def test_day_table_reads_selected_partitions(days):
    assert_same_rows(days.read([MONDAY, None]), [(1, MONDAY), (5, None)])
    assert_same_rows(days.read([]), [])


def test_restate_rewrites_or_empties_only_selected_partitions(days):
    mtimes_before = get_data_file_mtimes(days.path)
    days.restate([MONDAY, TUESDAY], lambda df: df.filter("v = 3"))
    assert_same_rows(days.read(), [(3, TUESDAY), (4, WEDNESDAY), (5, None)])
    mtimes_after = get_data_file_mtimes(Path(days.path).parent)
    assert mtimes_before.items() <= mtimes_after.items()
    assert [
        file.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    ] == [f"reading_day={TUESDAY}"]


def test_uncommitted_restatement_is_not_visible(days):
    with pytest.raises(Stopped), inject_failure(day_table, "mark_committed"):
        days.restate(
            [MONDAY, TUESDAY], lambda df: df.selectExpr("-v AS v", "reading_day")
        )
    assert_same_rows(
        days.read([MONDAY, TUESDAY]), [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)]
    )
    days.restate([TUESDAY], lambda df: df.filter("v = 3"))
    assert_same_rows(
        days.read(), [(1, MONDAY), (3, TUESDAY), (4, WEDNESDAY), (5, None)]
    )


def test_small_loads_are_compacted_despite_failures_and_retries(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), DAILY_SCHEMA, fold_every=3)
    rows = [(i, MONDAY) for i in range(8)] + [(8, None), (9, MONDAY)]
    for load_id, row in enumerate(rows):
        if load_id == 8:
            with pytest.raises(Stopped), inject_failure(day_table, "mark_committed"):
                table.add_load(make_dataframe(spark, [row], DAILY_SCHEMA), load_id)
        for _ in range(2):
            table.add_load(make_dataframe(spark, [row], DAILY_SCHEMA), load_id)
    assert_same_rows(table.read(), rows)
    assert len(table.read([MONDAY]).inputFiles()) == 2


def test_replace_table_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, settings, tmp_path
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for day in (TUESDAY, MONDAY):
        assert_same_rows(
            replace_table(
                make_dataframe(spark, [(9, day)], DAILY_SCHEMA),
                str(tmp_path),
                ["reading_day"],
            ),
            [(9, day)],
        )


def test_sinks_do_not_overwrite_unrelated_files(spark, tmp_path):
    notes_file = tmp_path / "notes.txt"
    notes_file.write_text("keep me")
    df = make_dataframe(spark, [(9, MONDAY)], DAILY_SCHEMA)
    for path in (str(tmp_path), str(notes_file)):
        with pytest.raises(FileExistsError):
            replace_table(df, path)
        with pytest.raises(FileExistsError):
            export_csv(df, path, ["v"])
    assert notes_file.read_text() == "keep me"


def test_scratch_folders_are_created_in_session_checkpoint_dir(
    spark, settings, tmp_path
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    settings(workspace.CHECKPOINT_SETTING, str(tmp_path))
    folders = {
        workspace.create_scratch_folder(spark),
        workspace.create_scratch_folder(spark),
    }
    assert folders == {str(folder) for folder in tmp_path.iterdir()}
    assert len(folders) == 2


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(cluster_session)


def test_temporary_folder_does_not_delete_preexisting_folder(spark, tmp_path):
    (tmp_path / "precious").write_text("kept")
    TemporaryFolder(spark, str(tmp_path)).remove()
    assert [entry.name for entry in tmp_path.iterdir()] == ["precious"]


def test_scratch_table_is_stored_in_shared_folder_until_dropped(spark):
    table = workspace.ScratchTable(spark.range(10).groupBy("id").count())
    files = [Path(urlsplit(uri).path) for uri in table.rows.inputFiles()]
    assert table.rows.count() == 10
    assert all(
        file.is_relative_to(urlsplit(workspace.get_shared_folder(spark)).path)
        for file in files
    )
    table.drop()
    assert files and not any(file.exists() for file in files)
