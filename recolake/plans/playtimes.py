"""Jobs that derive games, audience counts and percentiles from the store's playtime dump."""

from pyspark.sql import DataFrame, SparkSession

from recolake.operators import keysets, playtimes
from recolake.plans.workspace import Workspace, load_in_slices, upsert_in_slices
from recolake.registry import job
from recolake.sources.inputs import read_table, read_tables
from recolake.sources.scratch import stage

STORE_TABLES = ["playtimes", "app_listings"]

KEYS_PER_BATCH = 10_000


@job
def select_store_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the owned games from the store's two crawls, with cleaned titles."""
    work = Workspace(spark, data_dir, output_dir)
    games = playtimes.store_games(work.read("app_listings"), work.read("playtimes"))
    return work.table("store_games").replace(games)


@job
def load_playtimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Load the raw dump into a table with one playtime per account and store game.

    The load is split into ``slices`` by account, and a restart skips completed slices. A later
    crawl updates a stored playtime only if the new value is greater.
    """
    work = Workspace(spark, data_dir, output_dir)
    raw_playtimes, listings = map(work.read, STORE_TABLES)
    return load_in_slices(
        work.table("store_playtimes", ["account_id", "app_id"]),
        work.slices("account_id", STORE_TABLES, slices),
        raw_playtimes,
        lambda slice_df: playtimes.owned_games(slice_df, listings),
        work.output / "store_playtimes_csv",
        greatest="playtime",
    )


@job
def count_owners_and_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that own each store game, and those that have played it.

    Accounts crawled more than once are deduplicated. The player count is null for unplayed games.
    """
    owned_df = playtimes.owned_games(*read_tables(spark, data_dir, *STORE_TABLES))
    return playtimes.audience_counts(owned_df)


@job
def playtime_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store game's exact playtime quintiles, used to convert minutes to ratings.

    They are the interpolated 20th, 40th, 60th and 80th percentiles of its players' minutes.
    """
    played_df = playtimes.played_games(*read_tables(spark, data_dir, *STORE_TABLES))
    return playtimes.cast_percentiles_to_double(
        playtimes.compute_exact_percentiles(stage(played_df.drop("account_id")))
    )


@job
def approx_playtime_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store game's quintiles from sketches, in bounded memory and without a sort."""
    raw_playtimes, listings = read_tables(spark, data_dir, *STORE_TABLES)
    # Predicate pushdown lets this second scan skip nearly every row group.
    oversized_playtimes = playtimes.played_games(
        raw_playtimes.filter(playtimes.exceeds_double_precision()), listings
    )
    return playtimes.compute_approx_percentiles(
        playtimes.played_games(raw_playtimes, listings), oversized_playtimes
    )


@job
def publish_app_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Upsert each store game's quintiles, player count and owner count into the profile table."""
    work = Workspace(spark, data_dir, output_dir)
    raw_playtimes, listings = map(work.read, STORE_TABLES)

    def build_profiles(slice_df: DataFrame) -> DataFrame:
        owned_df = playtimes.owned_games(slice_df, listings)
        return playtimes.app_profiles(stage(owned_df.drop("account_id")))

    table = work.table("app_profiles", ["app_id"])
    app_slices = work.slices("app_id", STORE_TABLES, slices)
    return playtimes.cast_percentiles_to_double(
        upsert_in_slices(table, app_slices, raw_playtimes, build_profiles)
    )


@job
def playtime_batch_bounds(
    spark: SparkSession, data_dir: str, *, batch_size: int = KEYS_PER_BATCH
) -> DataFrame:
    """Compute the start and end keys of consecutive, equal-sized batches of the dump."""
    raw_playtimes = read_table(spark, data_dir, "playtimes")
    return keysets.batch_bounds(raw_playtimes, ["account_id", "app_id"], batch_size)


@job
def extract_playtime_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    account_id: int,
    app_id: int,
    count: int = KEYS_PER_BATCH,
) -> DataFrame:
    """Extract the next ``count`` keys of the dump, at or after the given account and app."""
    start_key = {"account_id": account_id, "app_id": app_id}
    return keysets.get_keyset_page(
        read_table(spark, data_dir, "playtimes"), start_key, count
    )
