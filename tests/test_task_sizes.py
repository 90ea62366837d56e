"""Sorts and aggregations scale the task count with input size, keeping partition sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from recolake.operators import measures, partitioning, playtimes, ratings
from recolake.plans import evaluation, search
from tests.support import add_files, make_df, rows

ROWS_PER_TASK = 100


@pytest.fixture
def count(spark, monkeypatch) -> int:
    """Lower ROWS_PER_TASK and return a row count that requires more than one task per core."""
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)
    return 2 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism


@pytest.fixture
def plan_of(settings, capsys):
    """Disable auto-broadcast to simulate large tables; yield a helper to get a physical plan."""

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield get_physical_plan


def max_partition_rows(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_assign_positions_bounds_partition_size(spark, count):
    schema = "model_name string, fold int, user_id long, game_id long, list_rank int, score double"
    runs_df = make_df(
        spark, schema, [("m", 1, i // 2, i, i, 1.0) for i in range(count)]
    )
    ranked_df = measures.assign_positions(runs_df)
    assert rows(ranked_df, "game_id", "position") == [
        (i, i % 2 + 1) for i in range(count)
    ]
    assert max_partition_rows(ranked_df) < 2 * ROWS_PER_TASK


def test_played_games_and_estimated_ratings_bound_partition_size(spark, count):
    playtimes_df = make_df(
        spark, "playtimes", [(account, 1, 25) for account in range(count)]
    )
    played_df = playtimes.played_games(
        playtimes_df, make_df(spark, "app_listings", [(1, "old", "A", "game")])
    )
    schema = "app_id long, game_id long, p20 long, p40 long, p60 long, p80 long"
    percentiles_df = make_df(spark, schema, [(1, 7, 10, 20, 30, 40)])
    ratings_df = ratings.estimated_ratings(played_df, percentiles_df, min_games=1)
    assert rows(ratings_df) == [(account, 7, 3, True) for account in range(count)]
    assert (
        max(max_partition_rows(played_df), max_partition_rows(ratings_df))
        < 2 * ROWS_PER_TASK
    )


def test_refresh_search_index_avoids_sort_merge_join(spark, tables, tmp_path, plan_of):
    changed_dir = add_files(tmp_path / "changed", games=[(1, "War"), (2, "Wars")])
    data_dir = tables(games=[(1, "War"), (2, "Farm")])
    index_df = search.refresh_search_index(spark, data_dir, changed_dir=changed_dir)
    assert "SortMergeJoin" not in plan_of(index_df)
    assert rows(index_df) == [
        (game, "game_name", "war", 1, 1, 2, game == 2) for game in (1, 2)
    ]


def test_mean_self_information_avoids_sort_merge_join(spark, tables, plan_of):
    data_dir = tables(run_rows=[("m", 1, 1, 7, 0)], qrels=[(2, 7, 3, 2), (3, 8, 3, 2)])
    novelty_df = evaluation.mean_self_information(spark, data_dir)
    assert "SortMergeJoin" not in plan_of(novelty_df)
    assert rows(novelty_df) == [("m", 1, 10, 1.0), ("m", 1, 100, 1.0)]


def test_filter_by_min_ratings_scales_partitions_and_avoids_sort_merge_join(
    spark, count, plan_of
):
    ratings_df = spark.range(count).selectExpr(
        "greatest(id, 2) AS user_id", "id AS game_id"
    )
    filtered_df = ratings.filter_by_min_ratings(ratings_df, 3, count=count)
    plan = plan_of(filtered_df)
    assert "SortMergeJoin" not in plan
    assert f", {count // ROWS_PER_TASK}), REPARTITION_BY_NUM" in plan
    assert rows(filtered_df) == [(2, 0), (2, 1), (2, 2)]


def test_estimated_ratings_avoids_sort_merge_join(spark, plan_of):
    playtimes_df = make_df(
        spark, "playtimes", [(1, 1, 25), (1, 2, 5), (2, 1, 45), (2, 3, 5)]
    )
    listings_df = make_df(
        spark, "app_listings", [(app, "old", "A", "game") for app in (1, 2)]
    )
    schema = "app_id long, game_id long, p20 long, p40 long, p60 long, p80 long"
    percentiles_df = make_df(spark, schema, [(1, 7, 10, 20, 30, 40)])
    ratings_df = ratings.estimated_ratings(
        playtimes.played_games(playtimes_df, listings_df), percentiles_df, min_games=2
    )
    assert "SortMergeJoin" not in plan_of(ratings_df)
    assert rows(ratings_df) == [(1, 7, 3, True)]
