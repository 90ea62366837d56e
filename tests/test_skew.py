"""Tests that hot join keys are distributed across tasks when neither side can be broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from recolake.operators import playtimes
from recolake.operators.merge import semi_join
from recolake.operators.partitioning import salted_block_join
from recolake.sources.inputs import read_table
from tests.support import rows

FORCE_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    queries_df = spark.range(600).selectExpr(
        "if(id = 0, 'rare', 'war') AS stem", "id AS text"
    )
    postings_df = spark.range(5000).selectExpr(
        "if(id = 0, 'lone', 'war') AS stem", "id AS game_id"
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = salted_block_join(
            queries_df, postings_df, "stem", "text", "game_id"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 599 * 4999
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_game_app_ids_are_deduplicated_before_join(spark, settings, tables):
    listings = [(1, "old", str(i), "game") for i in range(500)] + [
        (2, "old", None, "tool")
    ]
    listings_df = read_table(spark, tables(app_listings=listings), "app_listings")
    with settings(FORCE_SKEW_SETTINGS):
        assert rows(playtimes.get_game_app_ids(listings_df)) == [(1,)]


def test_owned_games_uses_broadcast_join_when_listings_have_few_distinct_apps(
    spark, settings, tables, capsys
):
    listings = [(i % 3, "old", f"Title {i}", "game") for i in range(20_000)]
    data_dir = tables(
        app_listings=listings, playtimes=[(i, i % 5, i) for i in range(20_000)]
    )
    playtimes_df, listings_df = (
        read_table(spark, data_dir, name) for name in ("playtimes", "app_listings")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        playtimes.owned_games(playtimes_df, listings_df).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1
