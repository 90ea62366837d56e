"""Jobs that build, validate and publish ratings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recolake.operators import catalog, identity, playtimes, ratings, reviews
from recolake.operators.ratings import RATING_KEY
from recolake.plans.identity import with_registered_ids
from recolake.plans.workspace import Workspace, load_in_slices, upsert_in_slices
from recolake.registry import job
from recolake.sources.table import Table

# Timestamps come from an argument rather than the system clock to keep reruns deterministic.
DEFAULT_PUBLISHED_AT = datetime(2024, 4, 1)


@job
def reviews_to_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage staff and user reviews as explicit ratings, assigning each reviewer a user id.

    Retired game ids are remapped and unknown games dropped. Reviews are deduplicated by reviewer
    and game, preferring staff reviews, then the earliest file, then the highest score.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    reviews_df = reviews.parse_valid_reviews(workspace.read("saved_files"))
    ratings_df = reviews.review_ratings(reviews_df, workspace.read("games"))
    staged_df = with_registered_ids(
        workspace,
        identity.with_rater_key(ratings_df, identity.REVIEWER_KIND, "reviewer"),
    )
    return workspace.table("staged_review_ratings").replace(
        staged_df.select("reviewer", "game_id", "user_id", "rating", "estimated")
    )


@job
def estimate_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Stage 1-5 ratings for games played by active accounts, using per-app playtime quintiles.

    Existing staged rows are not overwritten. Accounts are processed in ``slices``, and a restarted
    job skips completed slices.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    inputs = ["playtimes", "app_listings", "game_links"]
    playtimes_df, listings_df, links_df = map(workspace.read, inputs)
    label = workspace.fingerprint(inputs)
    played_df = workspace.build_once(
        "played_games", label, lambda: playtimes.played_games(playtimes_df, listings_df)
    )
    scales_df = workspace.build_once(
        "rating_scales",
        label,
        lambda: ratings.compute_scales_from_playtimes(
            played_df, catalog.app_links(links_df)
        ),
    )
    return load_in_slices(
        workspace.table("staged_estimates", ["account_id", "game_id"]),
        workspace.slices("account_id", inputs, slices),
        played_df,
        lambda slice_df: ratings.estimated_ratings(slice_df, scales_df),
        workspace.output / "staged_estimates_csv",
    )


@job
def flag_sparse_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_ratings: int = ratings.MIN_VALID_RATINGS,
    slices: int | None = None,
) -> DataFrame:
    """Flag ratings as invalid for publishing if their user has fewer than ``min_ratings``."""
    workspace = Workspace(spark, data_dir, output_dir)
    staged_df = workspace.read("ratings").select(*RATING_KEY, "rating", "estimated")
    return upsert_in_slices(
        workspace.table("flagged_ratings", RATING_KEY),
        workspace.slices("user_id", ["ratings"], slices, min_ratings),
        staged_df,
        lambda slice_df: ratings.with_validity(slice_df, min_ratings),
    )


@job
def publish_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    staged_table: str = "qrels",
    published_at: datetime = DEFAULT_PUBLISHED_AT,
    slices: int | None = None,
) -> DataFrame:
    """Upsert valid staged ratings into the serving table, timestamped with ``published_at``.

    If the staged table has no ``estimated`` column, it defaults to true.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    staged_df = workspace.read(staged_table).drop("is_valid")
    if "estimated" not in staged_df.columns:
        staged_df = staged_df.withColumn("estimated", lit(True))
    return upsert_in_slices(
        workspace.continued("ratings", RATING_KEY),
        workspace.slices("user_id", [staged_table], slices, published_at),
        staged_df,
        lambda slice_df: ratings.to_serving_rows(
            ratings.with_validity(slice_df), published_at
        ),
    )


@job
def publish_tag_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Publish each tag as a synthetic user that rates its games 1, partitioned by tag kind."""
    workspace = Workspace(spark, data_dir, output_dir)
    inputs = ["game_links", "catalog_tags"]
    links_df, tags_df = map(workspace.read, inputs)
    return upsert_in_slices(
        Table(
            workspace.output / "tag_ratings",
            ["game_id", "tag_id"],
            partition_by=["tag_kind"],
        ),
        workspace.slices("game_id", inputs, slices),
        links_df,
        lambda slice_df: ratings.tag_ratings(slice_df, tags_df),
    )
