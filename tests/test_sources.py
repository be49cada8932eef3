"""Tests for reading tables from layered folders and for the constraints on writing them."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from daybook.operators.rows import conform_to_table
from daybook.schemas import DOCTORS
from daybook.sources.folders import FINISHED, Scratch, get_shared_folder
from daybook.sources.ledger import CommitLog
from daybook.sources.output import Changes, mark_finished, publish
from daybook.sources.tables import Tables
from tests.support import to_multiset, make_shuffled_df, to_tuples, write_tables


def doctors(spark, *rows):
    return {
        "doctors": make_shuffled_df(spark, rows, "doctor_id long, doctor_name string")
    }


def upserts(spark, *rows):
    return Changes(
        updated={DOCTORS: conform_to_table(DOCTORS, doctors(spark, *rows)["doctors"])}
    )


def test_later_folders_append_upsert_and_overwrite(spark, tmp_path):
    folders = [
        write_tables(tmp_path / "stored", doctors=[(1, "stored"), (2, "stored")])
    ]
    steps = [
        (Changes(added=doctors(spark, (3, "added"))), ["stored", "stored", "added"]),
        (upserts(spark, (1, "once"), (3, "once")), ["once", "stored", "once"]),
        (upserts(spark, (3, None), (4, "new")), ["once", "stored", None, "new"]),
        (Changes(whole=doctors(spark, (1, "alone"))), ["alone"]),
    ]
    for step, (changes, expected_names) in enumerate(steps):
        folders.append(publish(spark, str(tmp_path / str(step)), changes).folder)
        actual_rows = to_tuples(
            Tables(spark, folders)["doctors"], "doctor_id", "doctor_name"
        )
        assert sorted(actual_rows) == list(enumerate(expected_names, 1))


def test_column_missing_from_old_schema_is_read_as_null(spark, odd, tmp_path):
    legacy_table = pq.read_table(f"{odd}/appointments.parquet").drop_columns("slot_id")
    pq.write_table(legacy_table, tmp_path / "appointments.parquet")
    assert to_multiset(Tables(spark, tmp_path)["appointments"], "slot_id") == {
        (None,): len(legacy_table)
    }


def test_reads_partitioned_table(spark, small_sample, tmp_path):
    slots_df = Tables(spark, small_sample)["slots"]
    slots_df.write.parquet(str(tmp_path / "slots.parquet"), partitionBy="is_booked")
    assert to_multiset(Tables(spark, tmp_path)["slots"]) == to_multiset(slots_df)


def test_create_views_exposes_current_tables_to_spark_sql(spark, tmp_path, output):
    session = spark.newSession()
    source = write_tables(tmp_path / "stored", doctors=[(1, "stored")])
    publish(session, output, Changes(added=doctors(session, (2, "added"))))

    Tables(session, source, output).create_views()

    count_query = "SELECT (SELECT count(*) FROM doctors) AS a, (SELECT count(*) FROM billing) AS b"
    assert to_tuples(session.sql(count_query)) == [(2, 0)]


def test_nonexistent_source_folder_raises(spark, odd):
    with pytest.raises(FileNotFoundError, match="no tables"):
        Tables(spark, [odd, f"{odd}-mistyped"])


def test_missing_source_table_raises_and_missing_derived_table_is_empty(
    spark, odd, tmp_path
):
    shutil.copy(f"{odd}/patients.parquet", tmp_path)
    tables = Tables(spark, tmp_path)
    assert tables["billing"].count() == tables.last_id("billing") == 0
    with pytest.raises(FileNotFoundError):
        tables["doctors"]


def test_publish_rejects_non_empty_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        publish(spark, str(tmp_path), Changes(whole=doctors(spark, (1, "a"))))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_reading_uncommitted_output_raises(spark, output):
    Changes(whole=doctors(spark, (1, "a"))).write(spark, output)
    with pytest.raises(OSError, match="not finished"):
        Tables(spark, output)


def test_commit_log_periodically_snapshots_upserted_tables(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("daybook.sources.ledger.REWRITE_EVERY", 2)
    source = write_tables(tmp_path / "stored", doctors=[(0, "stored"), (1, "stored")])
    commit_log = CommitLog(spark, output)
    for step in (1, 2, 3):
        previous_tables = Tables(spark, source, *commit_log.folders())
        mark_finished(
            spark,
            commit_log.write_step(step, previous_tables, upserts(spark, (step, "new"))),
        )

    last_two_steps_df = Tables(spark, commit_log.folders())["doctors"].drop("specialty")
    assert dict(to_tuples(last_two_steps_df)) == {
        0: "stored",
        1: "new",
        2: "new",
        3: "new",
    }


def test_compaction_limits_folders_read_as_commit_log_grows(spark, output, monkeypatch):
    def write_marker_only(_, __, folder):
        Path(folder).mkdir(parents=True)
        Path(folder, FINISHED).touch()

    monkeypatch.setattr(Changes, "write", write_marker_only)
    commit_log = CommitLog(spark, output)
    folder_counts = {}
    for step in range(1, 301):
        commit_log.write_step(step, Tables(spark, []), Changes())
        if step in (30, 299, 300):
            folder_counts[step] = len(Tables(spark, output).folders)
    assert folder_counts == {30: 3, 299: 20, 300: 3}


def test_compaction_preserves_rows_from_earlier_overwrite(spark, output, monkeypatch):
    monkeypatch.setattr("daybook.sources.ledger.REWRITE_EVERY", 2)
    commit_log = CommitLog(spark, output)
    publish(spark, commit_log.attempt(1), Changes(whole=doctors(spark, (1, "a"))))
    changes = Changes(added=doctors(spark, (2, "b")))
    mark_finished(spark, commit_log.write_step(2, Tables(spark, output), changes))
    assert sorted(to_tuples(Tables(spark, output)["doctors"], "doctor_id")) == [
        (1,),
        (2,),
    ]


def test_scratch_deletes_staged_files_on_exception(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        staged_df = scratch.stage(spark.range(3))
        files = [Path(uri.removeprefix("file:")) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3 and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)


def test_commit_log_lists_one_committed_attempt_per_step(spark, output):
    commit_log = CommitLog(spark, output)
    changes = Changes(added=doctors(spark, (1, "a")))
    publish(spark, commit_log.attempt(), changes)
    publish(spark, commit_log.attempt(0), changes)
    changes.write(spark, commit_log.attempt())
    last_commit = publish(spark, commit_log.attempt(), changes)
    assert (
        list(commit_log.finished()) == [0, 1]
        and commit_log.folders()[-1] == last_commit.folder
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
