from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from recolake.operators.ordering import numbered
from recolake.session import get_broadcast_threshold
from recolake.sources import exports, scratch
from recolake.sources.folders import Folder
from recolake.sources.inputs import RatingSource, read_table
from recolake.sources.table import Table
from tests.support import get_file_mtimes, make_df, read_part_lines, rows, written


@pytest.fixture
def folder(spark, output) -> Folder:
    return Folder(spark, str(output))


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(spark, "key string, value int", values.items())


def test_upsert_overwrites_and_insert_absent_skips_existing_keys(
    spark, folder, output, pairs
):
    table = Table(folder, ["key"], initial=pairs(a=0, b=0, z=0))
    table.upsert(pairs(a=1, c=1))
    table.upsert(pairs(b=2, c=2))
    table.insert_absent(pairs(b=3, d=3))
    table.upsert(pairs(c=4, d=None))
    expected = [("a", 1), ("b", 2), ("c", 4), ("d", None), ("z", 0)]
    assert rows(table.read()) == rows(written(spark, output)) == expected


def test_upsert_writes_only_changed_rows(folder, pairs):
    table = Table(folder, ["key"])
    table.replace(pairs(a=0, b=0, c=0))
    table.upsert(pairs(b=1), "change")
    assert rows(table.written("change")) == [("b", 1)]


def test_upsert_with_duplicate_label_is_skipped(folder, pairs):
    table = Table(folder, ["key"])
    table.upsert(pairs(a=1), "first")
    table.upsert(pairs(a=2), "second")
    table.upsert(pairs(a=1), "first")
    assert rows(table.read()) == [("a", 2)]


def test_uncommitted_write_is_ignored_and_can_be_retried(folder, output, pairs):
    table = Table(folder, ["key"])
    table.replace(pairs(a=1))
    pairs(a=666).write.parquet(str(output / "table_version=000000002-changed-next"))
    assert rows(table.read()) == [("a", 1)] and not table.has("next")
    table.upsert(pairs(b=2), "next")
    assert rows(table.read()) == [("a", 1), ("b", 2)]


def test_replace_preserves_previous_version_files(folder, output, pairs):
    Table(folder).replace(pairs(a=1))
    mtimes_before = get_file_mtimes(output)
    Table(folder).replace(pairs(b=2))
    assert rows(Table(folder).read()) == [("b", 2)]
    assert mtimes_before.items() < get_file_mtimes(output).items()


def test_upsert_does_not_read_or_rewrite_existing_files(folder, output, pairs):
    table = Table(folder, ["key"], initial=pairs(a=9, z=9))
    table.upsert(pairs(a=0, b=0))
    for path in get_file_mtimes(output):
        path.write_text("corrupted on purpose: reading this file would fail")
    mtimes_before = get_file_mtimes(output)
    table.upsert(pairs(b=1), "change")
    assert rows(table.written("change")) == [("b", 1)]
    assert mtimes_before.items() < get_file_mtimes(output).items()


def test_empty_partitioned_table_preserves_columns(folder, pairs):
    assert Table(folder, partition_by=["key"]).replace(pairs()).columns == [
        "key",
        "value",
    ]


def test_missing_table_raises_file_not_found(spark, folder):
    with pytest.raises(FileNotFoundError):
        Table(folder).read()
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder.path, "ratings")


def test_previous_output_can_override_input_table(spark, tables, folder):
    data_dir = tables(stored_recs=[(1, 1, 1)], ratings=[(1, 1, 5)])
    Table(folder / "stored_recs").replace(make_df(spark, "stored_recs", [(2, 2, 2)]))
    assert rows(read_table(spark, f"{folder.path},{data_dir}", "stored_recs")) == [
        (2, 2, 2)
    ]
    assert read_table(spark, f"{folder.path},{data_dir}", "ratings").count() == 1


def test_rating_source_supports_custom_format_and_columns(spark, tmp_path):
    (tmp_path / "stars.csv").write_text("stars,who,what\n4,1,2\n")
    options = {"path": str(tmp_path / "stars.csv"), "header": "true"}
    source = RatingSource("", "who", "what", "stars", "csv", options)
    assert rows(source.read(spark, "")) == [(1, 2, 4)]


def test_folder_names_support_special_characters(spark, folder, output):
    names = ["plain", "a/b: 50% [x]*", "é+ü=ß", "_underscore"]
    exports.write_folders(
        make_df(spark, "folder string, line string", zip(names, "abcd")), folder
    )
    assert sorted(exports.list_committed_folders(folder)) == sorted(names)
    assert read_part_lines(output / exports.escape_folder_name(names[1])) == ["b"]


def test_stage_materializes_once_in_checkpoint_folder(spark):
    staged_df = scratch.stage(spark.range(5).select(expr("uuid()").alias("drawn")))
    assert rows(staged_df) == rows(staged_df)
    checkpoint_dir = scratch.get_checkpoint_folder(spark).path.removeprefix("file:")
    assert all(checkpoint_dir in path for path in staged_df.inputFiles())


def test_temporary_staging_deletes_files_on_exit(spark):
    with scratch.briefly_staged(spark, spark.range(5)) as staged_df:
        part_file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert part_file.exists()
    assert not part_file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_task_retries_do_not_drop_or_duplicate_rows(spark, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after its rows were handed on")

    flaky_df = spark.range(0, 900, 3, numPartitions=3).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    numbered_df = numbered(flaky_df, ["id"], "place", start=0)
    stored_df = Table(folder).replace(
        numbered_df.mapInArrow(fail_on_first_attempt, numbered_df.schema)
    )
    assert rows(stored_df) == [(3 * i, i) for i in range(300)]


@pytest.mark.parametrize(
    "text, size", [("-1", -1), ("77b", 77), ("2k", 2048), ("3MB", 3 << 20)]
)
def test_broadcast_threshold_parses_size_units(spark, settings, text, size):
    with settings({"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == size
