"""Tests that jobs skip completed work only if its output is still valid and inputs are unchanged."""

import os
import re
from pathlib import Path

import pyarrow.parquet as pq

from recolake.plans.ratings import flag_sparse_users, publish_tag_ratings
from recolake.plans.workspace import Slice, Workspace, dealt_out
from recolake.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_matches_sql_definition,
    get_file_mtimes,
    rows,
    written,
)


def test_reverting_settings_triggers_recomputation(spark, tables, output):
    data_dir = tables(ratings=[(1, 1, 5, True), (1, 2, 5, True)])
    for min_ratings, is_valid in [(2, True), (3, False), (2, True), (3, False)]:
        flagged_df = flag_sparse_users(spark, data_dir, output, min_ratings=min_ratings)
        assert rows(flagged_df, "is_valid") == [(is_valid,)] * 2

    mtimes_before = get_file_mtimes(output)
    flag_sparse_users(spark, data_dir, output, min_ratings=3)
    assert get_file_mtimes(output) == mtimes_before


def test_replaced_stage_is_rebuilt(spark, tables, output):
    workspace = Workspace(spark, tables(), output)
    for size in (1, 2, 1):
        workspace.build_once(
            "stage", f"size{size}", lambda size=size: spark.range(size)
        )
        assert written(spark, output / "stage").count() == size


def test_fingerprint_tracks_files_and_ignores_folder_mtime(spark, tables):
    data_dir = tables(ratings=[(1, 1, 5, True)])
    fingerprint_before = Workspace(spark, data_dir).fingerprint(["ratings"])
    os.utime(f"{data_dir}/ratings.parquet", (0, 0))
    assert Workspace(spark, data_dir).fingerprint(["ratings"]) == fingerprint_before
    tables(ratings=[(1, 2, 5, True)])
    assert Workspace(spark, data_dir).fingerprint(["ratings"]) != fingerprint_before


def test_same_size_change_in_last_part_file_is_detected(spark, tables, output):
    for user in range(40):
        data_dir = tables(ratings=[(user, 1, 1, True)])
    flag_sparse_users(spark, data_dir, output)
    last_file = Path(data_dir, "ratings.parquet", "part-39.parquet")
    size = last_file.stat().st_size
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS["ratings"], [(39, 1, 5, True)]), last_file
    )
    assert last_file.stat().st_size == size
    assert rows(flag_sparse_users(spark, data_dir, output))[-1][:3] == (39, 1, 5)


def test_slices_scan_input_once_and_use_partition_pruning(spark, capsys):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    slices = [Slice("id", index, 5) for index in range(5)]
    with dealt_out(
        spark.range(100).mapInArrow(count_rows, "id bigint"), slices
    ) as slice_dfs:
        assert [rows(slice_df) for slice_df in slice_dfs] == [
            rows(slice_spec.of(spark.range(100))) for slice_spec in slices
        ]
        slice_dfs[3].explain()
    assert rows_read.value == 100
    assert re.search(
        r"PartitionFilters: \[[^]]*slice#\d+L = 3", capsys.readouterr().out
    )


def test_partitioned_table_can_be_written_in_slices(spark, tiny_dir, output):
    publish_tag_ratings(spark, tiny_dir, output, slices=3)
    assert_matches_sql_definition(
        written(spark, output / "tag_ratings"), "publish_tag_ratings", tiny_dir
    )
