"""Job that rebuilds all ratings from raw input in resumable stages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from recolake.operators import catalog, identity, linking, playtimes, ratings, reviews
from recolake.plans.catalog import merge_aliases, merge_games
from recolake.plans.identity import with_registered_ids
from recolake.plans.ratings import DEFAULT_PUBLISHED_AT
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.scratch import stage

INPUTS = ["saved_files", "games", "game_links", "app_listings", "playtimes"]


@job
def rebuild_rating_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    published_at: datetime = DEFAULT_PUBLISHED_AT,
) -> DataFrame:
    """Rebuild all ratings from raw files and playtimes: ingest, link, rate, validate, publish.

    Each stage writes a table, so a rerun on the same inputs skips completed stages. User ids
    remain stable even when the inputs change. Returns the valid ratings.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    label = workspace.fingerprint(INPUTS, published_at)
    (games_df, links_df), (owned_df, profiles_df) = run_concurrently(
        spark,
        lambda: _run_catalog_stages(workspace, label),
        lambda: _run_store_stages(workspace, label),
    )
    staged_df = workspace.build_once(
        "staged_ratings",
        label,
        lambda: _build_ratings(workspace, games_df, links_df, owned_df, profiles_df),
    )
    workspace.build_once(
        "ratings", label, lambda: ratings.to_serving_rows(staged_df, published_at)
    )
    valid_df = staged_df.filter("is_valid")
    return valid_df.select(
        *identity.RATER_KEY, "game_id", "user_id", "rating", "estimated"
    )


def _run_catalog_stages(
    workspace: Workspace, label: str
) -> tuple[DataFrame, DataFrame]:
    """Merge saved records into the catalog and return the games and app-to-game links."""
    records_df = catalog.parse_game_records(workspace.read("saved_files"))
    games_df, aliases_df = run_concurrently(
        workspace.spark,
        lambda: merge_games(workspace, records_df, label),
        lambda: merge_aliases(workspace, records_df, label),
    )
    names_df = linking.game_names(games_df, aliases_df)
    return games_df, workspace.build_once(
        "app_links", label, lambda: _link_apps_to_games(workspace, names_df)
    )


def _run_store_stages(workspace: Workspace, label: str) -> tuple[DataFrame, DataFrame]:
    """Build and return the playtimes and app profiles of store games."""
    cleaned_df = playtimes.owned_games(
        workspace.read("playtimes"), workspace.read("app_listings")
    )
    owned_df = workspace.build_once("store_playtimes", label, lambda: cleaned_df)
    return owned_df, workspace.build_once(
        "app_profiles", label, lambda: playtimes.app_profiles(owned_df)
    )


def _link_apps_to_games(workspace: Workspace, names_df: DataFrame) -> DataFrame:
    apps_df = stage(
        playtimes.store_games(
            workspace.read("app_listings"), workspace.read("playtimes")
        )
    )
    return linking.all_links(
        apps_df, names_df, catalog.app_links(workspace.read("game_links"))
    )


def _build_ratings(
    workspace: Workspace,
    games_df: DataFrame,
    links_df: DataFrame,
    owned_df: DataFrame,
    profiles_df: DataFrame,
) -> DataFrame:
    """Union reviewer and account ratings, then add user ids and the validity flag."""
    explicit_df = reviews.review_ratings(
        reviews.parse_valid_reviews(workspace.read("saved_files")), games_df
    )
    scales_df = stage(ratings.rating_scales(profiles_df, links_df))
    estimated_df = ratings.estimated_ratings(
        owned_df.filter(playtimes.is_played()), scales_df
    )
    reviewer_ratings_df = identity.with_rater_key(
        explicit_df, identity.REVIEWER_KIND, "reviewer"
    ).drop("reviewer")
    account_ratings_df = identity.with_rater_key(
        estimated_df, identity.ACCOUNT_KIND, "account_id"
    ).drop("account_id")
    return ratings.with_validity(
        with_registered_ids(
            workspace, reviewer_ratings_df.unionByName(account_ratings_df)
        )
    )
