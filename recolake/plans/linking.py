"""Jobs that link store apps to catalog games."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from recolake.operators import linking
from recolake.operators.catalog import extract_aliases, app_links
from recolake.operators.components import cluster_links
from recolake.operators.merge import anti_join
from recolake.operators.playtimes import audience_counts, owned_games, store_games
from recolake.plans.catalog import insert_links
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.inputs import read_table, read_tables
from recolake.sources.scratch import stage


@job
def link_equal_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link store games to catalog games whose name or alias exactly matches their title.

    Case and accents are ignored. Returns the new links and writes the total number of linked apps.
    """
    work = Workspace(spark, data_dir, output_dir)
    apps, game_names, stored_links = _read_link_inputs(spark, data_dir)
    new_links = stage(
        anti_join(
            linking.equal_title_links(apps, game_names), stored_links, linking.LINK_KEY
        )
    )
    links = _insert_app_links(work, new_links)
    work.table("linked_app_count").replace(
        links.agg(count_distinct("app_id").alias("apps"))
    )
    return new_links


@job
def link_similar_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link apps left unmatched by exact title, using normalized title or substring matching.

    Returns the links found by those two methods. Also writes the ambiguous and unmatched apps for
    manual review.
    """
    work = Workspace(spark, data_dir, output_dir)
    apps, game_names, stored_links = _read_link_inputs(spark, data_dir)
    apps = stage(apps)
    links = stage(linking.all_links(apps, game_names, stored_links))
    status = linking.link_status(apps, links)
    unmatched_apps = status.filter(col("games") == 0).select(apps.columns)
    run_concurrently(
        spark,
        lambda: _insert_app_links(work, links),
        lambda: work.table("ambiguous_apps").replace(status.filter(col("games") > 1)),
        lambda: work.table("unmatched_apps").replace(unmatched_apps),
    )
    return links.filter(col("match_method").isin("normalized", "contained"))


@job
def link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count linked, ambiguous and unmatched store games by the first method that matches them.

    In descending order of confidence, the methods are stored, equal, normalized and contained.
    """
    apps, game_names, stored_links = _read_link_inputs(spark, data_dir)
    apps = stage(apps)
    return linking.method_counts(
        linking.link_status(apps, linking.all_links(apps, game_names, stored_links))
    )


@job
def doubtful_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched and ambiguous store games with their owner counts."""
    apps, game_names, stored_links = _read_link_inputs(spark, data_dir)
    apps = stage(apps)
    status = linking.link_status(
        apps, linking.all_links(apps, game_names, stored_links)
    )
    owned_df = owned_games(*read_tables(spark, data_dir, "playtimes", "app_listings"))
    unresolved_apps = status.filter(col("games") != 1).join(
        audience_counts(owned_df), "app_id"
    )
    return unresolved_apps.select("app_id", "title", "match_method", "games", "owners")


@job
def link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored app links into connected components. Large ones may indicate bad links."""
    return cluster_links(app_links(read_table(spark, data_dir, "game_links")))


def _read_link_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    listings, raw_playtimes, games, links = read_tables(
        spark, data_dir, "app_listings", "playtimes", "games", "game_links"
    )
    game_names = linking.game_names(games, extract_aliases(games))
    return store_games(listings, raw_playtimes), game_names, app_links(links)


def _insert_app_links(work: Workspace, matches: DataFrame) -> DataFrame:
    links = matches.select(*linking.LINK_KEY, lit("app").alias("link_role"))
    return app_links(insert_links(work, links))
