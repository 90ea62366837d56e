"""Derive ratings from playtimes and tags, and select ratings for training."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from recolake.operators.merge import anti_join, semi_join
from recolake.operators.partitioning import (
    with_lookup_join_hint,
    in_bounded_tasks,
    join_summary,
    prepare_semi_join_keys,
)
from recolake.operators.playtimes import (
    PERCENTILES,
    MIN_PLAYED_GAMES,
    get_active_accounts,
    compute_exact_percentiles,
)
from recolake.sources.schemas import TAG_KINDS

RATING_KEY = ["user_id", "game_id"]

MIN_VALID_RATINGS = 5
MIN_TRAINING_RATINGS = 20

# Tag kinds that act as raters alongside users in each model preset.
PRESETS = {
    "CF": (),
    "hybrid-reduced": ("genre", "theme", "concept"),
    "hybrid-partial": ("genre", "theme", "concept", "company", "platform"),
    "hybrid-full": TAG_KINDS,
}


def get_preset_tag_kinds(preset: str) -> tuple[str, ...]:
    """Return the tag kinds for a preset, raising ``ValueError`` if the preset is unknown."""
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose from {', '.join(PRESETS)}")
    return PRESETS[preset]


def rating_scales(
    percentiles: DataFrame, links: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Return each app-to-game link with a minimum playtime threshold for each percentile.

    A playtime must exceed the percentile or, if ``inclusive``, at least equal it. Integer minutes
    keep the comparison exact and cheap. Apps without percentiles are excluded.
    """
    template = "ceil({})" if inclusive else "floor({}) + 1"
    thresholds = (
        f"try_cast({template.format(name)} AS bigint) AS {name}" for name in PERCENTILES
    )
    joined_df = join_summary(
        links, percentiles.dropna(subset=list(PERCENTILES)), ["app_id"]
    )
    return joined_df.selectExpr("app_id", "game_id", *thresholds)


def compute_scales_from_playtimes(played_df: DataFrame, links: DataFrame) -> DataFrame:
    """Compute ``rating_scales`` from materialised ``played_games``, skipping unlinked apps."""
    linked_apps = with_lookup_join_hint(prepare_semi_join_keys(links, ["app_id"]))
    return rating_scales(
        compute_exact_percentiles(semi_join(played_df, linked_apps, ["app_id"])), links
    )


def playtime_rating() -> Column:
    """Return a rating from 1 to 5 based on a row's ``playtime`` and ``rating_scales`` columns."""
    indicators = (
        when(col("playtime") >= col(name), 1).otherwise(0) for name in PERCENTILES
    )
    return sum(indicators, lit(1))


def estimated_ratings(
    played_df: DataFrame, scales: DataFrame, min_games: int = MIN_PLAYED_GAMES
) -> DataFrame:
    """Estimate ratings for games played by active accounts, using each app's ``rating_scales``.

    If several of an account's apps map to the same game, the one with the lowest app id is used.
    """
    count = played_df.count()
    rated_df = played_df.join(with_lookup_join_hint(scales), "app_id").withColumn(
        "rating", playtime_rating()
    )
    active_accounts = get_active_accounts(
        in_bounded_tasks(played_df, ["account_id"], count), min_games
    )
    return (
        join_summary(rated_df, with_lookup_join_hint(active_accounts), ["account_id"])
        .transform(in_bounded_tasks, ["account_id", "game_id"], count)
        .groupBy("account_id", "game_id")
        .agg(min_by("rating", "app_id").alias("rating"))
        .withColumn("estimated", lit(True))
    )


def count_ratings_per_rater(ratings: DataFrame, *rater_cols: str) -> DataFrame:
    """Return the ``rating_count`` for each rater, identified by ``rater_cols``."""
    return ratings.groupBy(*rater_cols).agg(F.count("*").alias("rating_count"))


def filter_by_min_ratings(
    ratings: DataFrame, min_ratings: int, rater_col: str = "user_id", count: int = 0
) -> DataFrame:
    """Keep the ratings of raters with at least ``min_ratings`` ratings.

    Pass the total row ``count`` to bound the number of raters that each task aggregates.
    """
    if min_ratings <= 1:
        return ratings
    raters = in_bounded_tasks(ratings.select(rater_col), [rater_col], count)
    eligible_raters = count_ratings_per_rater(raters, rater_col).filter(
        col("rating_count") >= min_ratings
    )
    return join_summary(
        ratings, with_lookup_join_hint(eligible_raters), [rater_col], "left_semi"
    )


def find_users_to_refresh(
    ratings: DataFrame, before: DataFrame, model_users: DataFrame, min_ratings: int
) -> DataFrame:
    """Return users with at least ``min_ratings`` ratings who need a refresh.

    These users are missing from ``model_users``, or have new or changed ratings since ``before``.
    """
    changed_users = (
        anti_join(ratings, before, [*RATING_KEY, "rating"]).select("user_id").distinct()
    )
    eligible_users = count_ratings_per_rater(ratings, "user_id").filter(
        col("rating_count") >= min_ratings
    )
    unchanged_users = anti_join(
        model_users.select("user_id"), changed_users, ["user_id"]
    )
    return anti_join(eligible_users.select("user_id"), unchanged_users, ["user_id"])


def with_validity(
    ratings: DataFrame, min_ratings: int = MIN_VALID_RATINGS
) -> DataFrame:
    """Add ``is_valid``, which is true if the user has at least ``min_ratings`` ratings.

    The flag replaces the ``rating_count`` column, which is computed first if missing.
    """
    if "rating_count" not in ratings.columns:
        ratings = join_summary(
            ratings, count_ratings_per_rater(ratings, "user_id"), ["user_id"], "left"
        )
    return ratings.withColumn("is_valid", col("rating_count") >= min_ratings).drop(
        "rating_count"
    )


def to_serving_rows(flagged_ratings: DataFrame, published_at: datetime) -> DataFrame:
    """Convert valid ratings to serving table rows, with both timestamps set to ``published_at``."""
    timestamp = lit(published_at.isoformat()).cast("timestamp_ntz")
    return flagged_ratings.filter("is_valid").select(
        *RATING_KEY,
        "rating",
        "estimated",
        timestamp.alias("created_at"),
        timestamp.alias("updated_at"),
    )


def tag_ratings(
    links: DataFrame,
    tags: DataFrame,
    kinds: Sequence[str] | None = None,
    rating: int = 1,
) -> DataFrame:
    """Create one synthetic rating per tag and linked game, optionally limited to tag ``kinds``."""
    if kinds is not None:
        if unknown_kinds := set(kinds) - set(TAG_KINDS):
            raise ValueError(f"unknown tag kinds: {', '.join(sorted(unknown_kinds))}")
        tags = tags.filter(col("tag_kind").isin(*kinds))
    return (
        links.filter(col("link_role") != "app")
        .join(tags, "tag_id")
        .select("tag_id", "game_id", "tag_kind")
        .distinct()
        .withColumn("rating", lit(rating))
    )


def build_training_set(
    ratings: DataFrame, tag_ratings_df: DataFrame | None = None
) -> DataFrame:
    """Union user ratings and ``tag_ratings``, keying raters by ``rater_kind`` and ``rater_id``."""
    user_ratings_df = ratings.select(lit("user").alias("rater_kind"), "*")
    training_df = user_ratings_df.withColumnRenamed("user_id", "rater_id")
    if tag_ratings_df is None:
        return training_df
    column_mapping = {"tag_kind": "rater_kind", "tag_id": "rater_id"}
    return training_df.unionByName(tag_ratings_df.withColumnsRenamed(column_mapping))
