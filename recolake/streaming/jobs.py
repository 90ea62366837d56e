"""Streaming jobs, each producing the same table as its batch equivalent.

The jobs apply the batch operators to a stream. Aggregations use Spark's state store and emit only
the keys that a micro-batch changed, which are upserted. There is no watermark, since late data must
never be dropped. Joins on potentially skewed keys run in the batch writers, where Spark can split
skewed partitions; it cannot do so within a stateful stream. The state is seeded once with a table's
initial rows, so each micro-batch appends its rows without reading the table.
"""

from pyspark.sql import DataFrame, SparkSession

from recolake.operators import catalog, playtimes, popularity, reports, site_writes
from recolake.operators.measures import RUN_KEY
from recolake.operators.merge import anti_join, semi_join, upsert
from recolake.operators.partitioning import (
    is_broadcastable,
    join_static_table,
    prepare_semi_join_keys,
)
from recolake.operators.ratings import RATING_KEY
from recolake.plans import site_writes as site
from recolake.plans.catalog import GAME_SUMMARY_COLUMNS, get_game_table, with_added_flag
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.scratch import stage
from recolake.streaming.rating_state import compute_rating_updates
from recolake.streaming.runner import TriggerConfig, Streams

# Tables that every micro-batch reads are compacted once they exceed this many versions.
_MAX_UNCOMPACTED = 32

_RATING_COLUMNS = [*RATING_KEY, "rating"]


@job
def stream_rating_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert posted ratings into the ratings table as they arrive, and record rejected posts."""
    workspace = Workspace(spark, data_dir, output_dir)
    ratings_table = workspace.continued("ratings", RATING_KEY)
    rejects_table = site.reject_table(workspace)
    games = workspace.read("games")

    def upsert_ratings(updates: DataFrame, label: str) -> None:
        ratings_table.upsert(
            semi_join(updates, games, ["game_id"]).drop("stored_rating"), label
        )

    def upsert_rejects(posts: DataFrame, label: str) -> None:
        rejects_table.upsert(site_writes.rejected_posts(posts, games), label)

    with Streams(workspace, pace) as streams:
        streams.start(
            "rejects", site_writes.posts(streams.read("site_requests")), upsert_rejects
        )
        streams.start(
            "posts",
            compute_rating_updates(
                streams.seed(ratings_table), _read_valid_posts(streams)
            ),
            upsert_ratings,
        )
    return ratings_table.read()


@job
def stream_game_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Incrementally update per-game statistics with the deltas from posted ratings.

    A post replaces the previous post in ``counted_posts``, or else the initial rating in the state.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    seed_table = workspace.table("starting_ratings", initial=workspace.read("ratings"))
    games = workspace.read("games")
    with Streams(workspace, pace) as streams:
        updates = compute_rating_updates(
            streams.seed(seed_table), _read_valid_posts(streams)
        )
        stats_table = workspace.table(
            "live_game_stats", ["game_id"], popularity.stats_by_game(seed_table.read())
        )
        posts_table = workspace.table(
            "counted_posts", RATING_KEY, _empty_like(updates.select(*_RATING_COLUMNS))
        )

        def update_stats(batch_df: DataFrame, label: str) -> None:
            new_ratings = semi_join(batch_df, games, ["game_id"]).select(
                *_RATING_COLUMNS
            )
            initial_ratings = batch_df.select(*RATING_KEY, "stored_rating").toDF(
                *_RATING_COLUMNS
            )
            previous_ratings = upsert(
                initial_ratings, posts_table.look_up(batch_df), RATING_KEY
            )
            previous_stats = stats_table.look_up(
                prepare_semi_join_keys(batch_df, stats_table.keys, staged=False)
            )
            # Write the statistics first, so a replayed batch never computes deltas against itself.
            stats_table.upsert(
                popularity.stats_after(previous_stats, previous_ratings, new_ratings),
                label,
            )
            posts_table.upsert(new_ratings, label)
            for table in (stats_table, posts_table):
                table.compact(_MAX_UNCOMPACTED)

        streams.start("stats", updates, update_stats)
    return stats_table.read()


@job
def stream_library_imports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert library imports into the playtime and ratings tables, using fixed cut points."""
    workspace = Workspace(spark, data_dir, output_dir)
    ratings_table = workspace.continued("ratings", RATING_KEY)
    playtime_table = site.playtime_table(workspace)
    apps, scales = run_concurrently(
        spark,
        lambda: stage(site.known_apps(workspace)),
        lambda: site.import_scales(workspace),
    )

    def upsert_playtimes(latest_entries: DataFrame, label: str) -> None:
        playtime_table.upsert(
            semi_join(latest_entries, apps, ["app_id"]).select(
                *playtime_table.keys, "playtime"
            ),
            label,
        )

    with Streams(workspace, pace) as streams:
        entries = _read_library_entries(streams)
        streams.start(
            "playtimes", site_writes.latest_entries(entries), upsert_playtimes
        )
        # Imports treat existing estimates as missing ratings, so leave them out of the state.
        explicit_ratings = streams.seed(ratings_table).filter("NOT estimated")
        updates = compute_rating_updates(
            explicit_ratings, rated=site_writes.rated_entries(entries, scales)
        )
        streams.start("estimates", updates.drop("stored_rating"), ratings_table.upsert)
    return ratings_table.read()


@job
def stream_site_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Upsert both posts and imports into one ratings table, as if applied in event-time order."""
    workspace = Workspace(spark, data_dir, output_dir)
    ratings_table = workspace.continued("ratings", RATING_KEY)
    scales = site.import_scales(workspace)
    with Streams(workspace, pace) as streams:
        posts = join_static_table(
            _read_valid_posts(streams),
            stage(workspace.read("games").select("game_id")),
            "game_id",
        )
        rated_entries = site_writes.rated_entries(
            _read_library_entries(streams), scales
        )
        updates = compute_rating_updates(
            streams.seed(ratings_table), posts, rated_entries
        )
        streams.start("writes", updates.drop("stored_rating"), ratings_table.upsert)
    return ratings_table.read()


@job
def stream_game_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Add new games to the catalog, using each game's earliest file even if it arrives late."""
    workspace = Workspace(spark, data_dir, output_dir)
    games_table = get_game_table(workspace)
    existing_games = workspace.read("games")

    def upsert_new_games(earliest_records: DataFrame, label: str) -> None:
        matched_games = semi_join(existing_games, earliest_records, ["game_id"])
        games_table.upsert(
            with_added_flag(
                anti_join(earliest_records, matched_games, ["game_id"]), added=True
            ),
            label,
        )

    with Streams(workspace, pace) as streams:
        records = catalog.parse_game_records(streams.read("saved_files"))
        streams.start("records", catalog.deduplicate_games(records), upsert_new_games)
    return games_table.read().select(*GAME_SUMMARY_COLUMNS)


@job
def stream_app_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain exact owner and player counts for each store game as crawl data arrives."""
    workspace = Workspace(spark, data_dir, output_dir)
    game_app_ids = playtimes.get_game_app_ids(workspace.read("app_listings"))
    with Streams(workspace, pace) as streams:
        playtime_stream = streams.read("playtimes")
        # Keep non-game apps out of the state only if a broadcast join avoids shuffling by app_id,
        # which may be skewed.
        if is_broadcastable(game_app_ids):
            playtime_stream = semi_join(
                playtime_stream, game_app_ids.hint("broadcast"), ["app_id"]
            )
        counts = playtimes.count_owners_and_players_streaming(playtime_stream)
        counts_table = workspace.table("app_counts", ["app_id"], _empty_like(counts))

        def upsert_counts(updates: DataFrame, label: str) -> None:
            counts_table.upsert(semi_join(updates, game_app_ids, ["app_id"]), label)

        streams.start("counts", counts, upsert_counts)
    return counts_table.read()


@job
def stream_measure_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Update each run's average measures as reports arrive, deduplicating by ``file_id``."""
    workspace = Workspace(spark, data_dir, output_dir)
    with Streams(workspace, pace) as streams:
        files = streams.read("saved_files").filter("file_kind = 'report'")
        averages = reports.line_averages(
            reports.user_lines(files.dropDuplicates(["file_id"]))
        )
        averages_table = workspace.table(
            "run_averages", [*RUN_KEY, "measure_name"], _empty_like(averages)
        )
        streams.start("averages", averages, averages_table.upsert)
    return averages_table.read()


def _read_valid_posts(streams: Streams) -> DataFrame:
    return site_writes.posts(streams.read("site_requests")).filter("rejection IS NULL")


def _read_library_entries(streams: Streams) -> DataFrame:
    return site_writes.library_elements(streams.read("site_requests")).dropna()


def _empty_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)
