"""Tables are plain Parquet directories with crash recovery, idempotent batch writes and incremental rewrites."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from civicdesk.session import create_literal_df
from civicdesk.sources import tables
from civicdesk.sources.filesystem import Folder
from civicdesk.sources.tables import KeyedTable, WriterProgress, Table
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "it's a table"))


@pytest.fixture
def keyed(spark, table):
    return KeyedTable(spark, table.location, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA).coalesce(1)


def _list_parquet_files(table):
    return set(Path(table.location).rglob("*.parquet"))


def _read_with_pyarrow(table):
    return pq.read_table(table.location, columns=["key", "value"])


def test_reading_missing_table_raises_unless_fallback_schema_is_given(table):
    assert not table.exists()
    assert table.read(or_empty=SCHEMA).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_can_read_from_same_table_and_retains_previous_version(table, rows):
    rows(("a", 1)).write.parquet(table.location)
    table.replace(table.read().selectExpr("key", "value + 1 as value"))
    assert_same_rows(_read_with_pyarrow(table), [("a", 2)])
    (archived_file,) = Path(table.history()[0].removeprefix("file:")).rglob("*.parquet")
    assert_same_rows(pq.read_table(archived_file), [("a", 1)])


def test_failed_write_preserves_existing_rows(table, keyed, rows):
    table.replace(rows(("a", 1)))
    failing_df = rows(("a", 2)).withColumn("value", raise_error("lost").cast("int"))
    for write in (table.replace, table.append, keyed.upsert):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert_same_rows(_read_with_pyarrow(table), [("a", 1)])


@pytest.mark.parametrize("write", ["reset", "upsert"])
def test_crash_between_any_two_renames_loses_no_data(keyed, rows, monkeypatch, write):
    keyed.reset(rows(("a", 0), ("b", 0)))
    original_move = Folder.move
    for version in count(1):
        move_counter = count()

        def move_or_fail(
            folder, name, new_name, move_counter=move_counter, fail_after=version
        ):
            if next(move_counter) == fail_after:
                raise OSError("stopped for the test")
            original_move(folder, name, new_name)

        expected = [("a", version), ("b", version)]
        with monkeypatch.context() as patch:
            patch.setattr(Folder, "move", move_or_fail)
            try:
                getattr(keyed, write)(rows(*expected))
                break
            except OSError:
                assert_same_rows(keyed.read(), expected)
        assert_same_rows(keyed.lookup(rows(*expected), SCHEMA), expected)
        assert_same_rows(_read_with_pyarrow(keyed), expected)
    assert version > 3


def test_replace_rejects_directory_with_unrelated_files(table, rows):
    Path(table.location).mkdir()
    Path(table.location, "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        table.replace(rows(("a", 1)))
    assert Path(table.location, "notes.txt").read_text() == "keep me"


def test_append_is_idempotent_per_writer_position(table, rows):
    for writer, position in [
        ("feed", 0),
        ("feed", 0),
        ("feed", 1),
        ("feed", 0),
        ("other", 0),
    ]:
        table.append(
            rows((writer, position)), WriterProgress(writer, position), ["value"]
        )
    assert_same_rows(
        _read_with_pyarrow(table), [("feed", 0), ("feed", 1), ("other", 0)]
    )
    assert (table.position("feed"), table.position("unknown")) == (1, None)


def test_empty_partitioned_table_keeps_schema_and_supports_partition_overwrite(
    table, rows
):
    assert _read_with_pyarrow(table.replace(rows(), ["value"])).num_rows == 0
    table.replace_partitions(rows(("a", 1), ("b", 2)), ["value"]).replace_partitions(
        rows(("c", 2)), ["value"]
    )
    assert_same_rows(_read_with_pyarrow(table), [("a", 1), ("c", 2)])


@pytest.mark.parametrize("max_broadcast", [1 << 20, 0])
def test_upsert_replaces_and_deletes_rows_by_key(
    keyed, rows, monkeypatch, max_broadcast
):
    monkeypatch.setattr("civicdesk.operators.skew.MAX_BROADCAST_BYTES", max_broadcast)
    rows(("a", 1), ("a", 2), ("b", 1), ("c", 1)).write.parquet(keyed.location)
    for batch in (
        [("a", 3)],
        [("b", -1), ("d", -1)],
        [("d", 4), ("d", None)],
        [],
        [("a", 6)],
    ):
        keyed.upsert(rows(*batch), remove_if=col("value") < 0)
    assert_same_rows(
        _read_with_pyarrow(keyed), [("a", 6), ("c", 1), ("d", 4), ("d", None)]
    )
    assert_same_rows(
        keyed.lookup(rows(("a", 0), ("b", 0), ("c", 0), ("c", 0)), SCHEMA),
        [("a", 6), ("c", 1)],
    )
    assert not any(
        node in get_physical_plan(keyed.read())
        for node in ("Join", "Window", "Exchange")
    )


def test_single_key_batch_reads_and_rewrites_one_bucket(keyed, rows):
    files_before = _list_parquet_files(
        keyed.reset(rows(*((str(n), n) for n in range(200))))
    )
    assert (
        len(files_before) == tables.DEFAULT_BUCKETS
        and len(keyed.lookup(rows(("7", 0)), SCHEMA).inputFiles()) == 1
    )
    keyed.upsert(rows(("7", -7)))
    assert len({file.parent for file in files_before ^ _list_parquet_files(keyed)}) == 1
    assert_same_rows(keyed.read(), [(str(n), -7 if n == 7 else n) for n in range(200)])


def test_upsert_compacts_each_affected_bucket(keyed, rows):
    keyed.reset(rows(*((str(n), 0) for n in range(200))))
    keyed.upsert(rows(*((str(n), 1) for n in range(150, 250))))
    assert len(_list_parquet_files(keyed)) == tables.DEFAULT_BUCKETS
    assert_same_rows(
        _read_with_pyarrow(keyed), [(str(n), int(n >= 150)) for n in range(250)]
    )


def test_bucket_count_grows_with_table_size_without_accumulating_small_files(
    keyed, rows, monkeypatch
):
    keyed.reset(rows(("a", 0)), n_buckets=1)
    for key in "bcd":
        assert len(_list_parquet_files(keyed.upsert(rows((key, 0))))) == 1
    monkeypatch.setattr(tables, "MAX_BUCKET_BYTES", 400)
    keyed.upsert(rows(("e", 0)), progress=WriterProgress("feed", 3)).upsert(
        rows(("f", 0))
    )
    assert keyed.notes()["n_buckets"] >= 2 and keyed.position("feed") == 3
    assert_same_rows(
        keyed.lookup(rows(*((key, 0) for key in "abcdef")), SCHEMA),
        [(key, 0) for key in "abcdef"],
    )


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("first", "é")
    folder.create_text("second", "other")
    with pytest.raises(FileExistsError):
        folder.move("second", "first")
    assert folder.read_text("first") == "é"
