"""Jobs that rank games and genres by popularity."""

from pyspark.sql import DataFrame, SparkSession

from recolake.operators import playtimes, popularity, ratings
from recolake.operators.catalog import app_links
from recolake.operators.popularity import STATS
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.exports import export_delimited
from recolake.sources.folders import Folder
from recolake.sources.inputs import read_tables
from recolake.sources.scratch import scratch_tables, stage

SEPARATOR = ";"


@job
def game_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each game's popularity, player count, mean rating and rank, and export the ranking.

    Popularity is the sum of a game's ratings, so it reflects both their number and their value.
    """
    work = Workspace(spark, data_dir, output_dir)
    ranking = popularity.chart(
        popularity.stats_by_game(work.read("ratings")), "game_id"
    )
    columns = ["game_id", *STATS]
    run_concurrently(
        spark,
        lambda: export_delimited(
            ranking.select(*columns), work.output / "game_stats", SEPARATOR
        ),
        lambda: _export_chart(ranking, columns, work.output / "most_popular_games"),
    )
    return ranking


@job
def genre_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the game statistics by genre and export the genre ranking.

    A game counts fully in each of its genres, and a user counts once per rated game.
    """
    work = Workspace(spark, data_dir, output_dir)
    stats = popularity.stats_by_game(work.read("ratings"))
    ranking = popularity.chart(
        popularity.stats_by_tag(stats, work.read("game_links")), "tag_id"
    )
    _export_chart(ranking, ["tag_id", *STATS], work.output / "most_popular_genres")
    return ranking


@job
def top_genre_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank and export the rated games of the most popular genre."""
    work = Workspace(spark, data_dir, output_dir)
    stats = stage(popularity.stats_by_game(work.read("ratings")))
    ranking = popularity.chart(
        popularity.games_of_top_tag(stats, work.read("game_links")), "game_id"
    )
    _export_chart(
        ranking,
        ["game_id", *STATS, "tag_id"],
        work.output / "games_of_most_popular_genre",
    )
    return ranking


@job
def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per genre. The player count instead counts a user once per game."""
    return popularity.sketched_reach(
        *read_tables(spark, data_dir, "ratings", "game_links")
    )


@job
def playtime_to_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by popularity using ratings estimated from the raw playtime dump.

    An account needs at least five played games to get estimated ratings, and at least five ratings
    after linking to be included. Playtime percentiles are computed over all accounts.
    """
    raw_playtimes, listings, links = read_tables(
        spark, data_dir, "playtimes", "app_listings", "game_links"
    )
    with scratch_tables(spark) as materialize:
        played_df = materialize(playtimes.played_games(raw_playtimes, listings))
        scales = materialize(
            ratings.compute_scales_from_playtimes(played_df, app_links(links))
        )
        estimated_ratings = materialize(ratings.estimated_ratings(played_df, scales))
        valid_ratings = ratings.filter_by_min_ratings(
            estimated_ratings,
            ratings.MIN_VALID_RATINGS,
            "account_id",
            estimated_ratings.count(),
        )
        return popularity.chart(popularity.stats_by_game(valid_ratings), "game_id")


def _export_chart(ranking: DataFrame, columns: list[str], folder: Folder) -> None:
    export_delimited(ranking.orderBy("place").select(*columns), folder, SEPARATOR)
