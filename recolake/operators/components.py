"""Connected components, and clustering of linked apps and games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from recolake.operators.partitioning import join_summary
from recolake.sources.scratch import scratch_tables, stage


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, ignoring self-loops.

    Each iteration contracts every node into the node with the lowest hash within two hops, until
    no edges remain. The graph shrinks by a constant factor each time, so even a long chain needs
    only O(log n) iterations, and a star needs one (Łącki, Mirrokni and Włodarczyk, "Connected
    components at scale via local contractions", 2018). High-degree nodes are cheap because the
    minimum is aggregated without collecting an adjacency list.
    """
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    with scratch_tables(edges.sparkSession) as materialize:
        edges = materialize(canonical_edges.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            return edges.limit(0).toDF("node", "component")

        endpoints = explode(array("a", "b"))
        neighbours = edges.withColumn("node", endpoints).withColumn(
            "neighbour", endpoints
        )
        min_leader = min_by("leader", xxhash64(lit(seed), "leader")).alias("leader")
        one_hop = (
            neighbours.withColumn("leader", col("node"))
            .groupBy("neighbour")
            .agg(min_leader)
        )
        leaders = materialize(
            join_summary(neighbours, one_hop, ["neighbour"])
            .groupBy("node")
            .agg(min_leader)
        )
        contracted = (
            edges.join(leaders.toDF("a", "leader_a"), "a")
            .join(leaders.toDF("b", "leader_b"), "b")
            .select(col("leader_a").alias("a"), col("leader_b").alias("b"))
        )
        leader_components = connected_components(
            contracted, seed + 1
        ).withColumnRenamed("node", "leader")
        component = coalesce("component", "leader").alias("component")
        return stage(
            leaders.join(leader_components, "leader", "left").select("node", component)
        )


def cluster_links(links: DataFrame) -> DataFrame:
    """Add to each distinct link its cluster's id (lowest game id), app count and game count."""
    first_games = links.groupBy("app_id").agg(F.min("game_id").alias("first_game"))
    links = stage(join_summary(links, first_games, ["app_id"]))
    components = connected_components(
        links.select("first_game", "game_id").toDF("a", "b")
    )
    labelled = stage(
        links.join(
            components.withColumnRenamed("node", "game_id"), "game_id", "left"
        ).withColumn("component", coalesce("component", "game_id"))
    )
    clusters = labelled.groupBy("component").agg(
        F.min("game_id").alias("cluster_id"),
        count_if(col("game_id") == col("first_game")).alias("app_count"),
        count_distinct("game_id").alias("game_count"),
    )
    return join_summary(labelled, clusters, ["component"]).select(
        "app_id", "game_id", "cluster_id", "app_count", "game_count"
    )
