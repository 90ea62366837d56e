"""Store games, their owners and players, and playtime distributions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    nullifzero,
    percentile_approx,
    when,
    zeroifnull,
)

from recolake.functions.text import clean_title
from recolake.operators.merge import last_per_key, semi_join
from recolake.operators.ordering import running_sums
from recolake.operators.partitioning import (
    with_lookup_join_hint,
    in_bounded_tasks,
    join_summary,
    prepare_semi_join_keys,
    thinned,
)
from recolake.operators.percentiles import exact_percentiles

# Playtime percentiles that separate the five rating levels, keyed by column name.
PERCENTILES = {"p20": 20, "p40": 40, "p60": 60, "p80": 80}

MIN_PLAYED_GAMES = 5


def is_played() -> Column:
    """Return whether playtime is positive, meaning the game was played and not just owned."""
    return col("playtime") > 0


def exceeds_double_precision() -> Column:
    """Return whether playtime exceeds the integer range that a double represents exactly."""
    return col("playtime") > 2**53


def filter_game_listings(listings: DataFrame) -> DataFrame:
    """Return the listings whose ``app_type`` is ``game``."""
    return listings.filter(col("app_type") == "game")


def get_game_app_ids(listings: DataFrame) -> DataFrame:
    """Return the ids of apps with at least one game listing, for use in a semi join."""
    return prepare_semi_join_keys(filter_game_listings(listings), ["app_id"])


def filter_owned_listings(listings: DataFrame, playtimes: DataFrame) -> DataFrame:
    """Return the listings of games with at least one owner."""
    owned_apps = playtimes.select("app_id").distinct()
    return join_summary(
        filter_game_listings(listings), owned_apps, ["app_id"], "left_semi"
    )


def store_games(listings: DataFrame, playtimes: DataFrame) -> DataFrame:
    """Return one cleaned title per owned game, preferring the current crawl."""
    titles = (
        filter_owned_listings(listings, playtimes)
        .select("app_id", "title", "crawl")
        .fillna("")
    )
    deduped_df = last_per_key(
        titles, ["app_id"], [col("crawl") == "current", "title", "crawl"]
    )
    return deduped_df.withColumn("title", clean_title("title"))


def owned_games(playtimes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the maximum crawled playtime per account and store game, or 0 if never played."""
    return (
        semi_join(
            playtimes, with_lookup_join_hint(get_game_app_ids(listings)), ["app_id"]
        )
        .transform(in_bounded_tasks, ["account_id", "app_id"], playtimes.count())
        .groupBy("account_id", "app_id")
        .agg(F.max(zeroifnull("playtime")).alias("playtime"))
    )


def played_games(playtimes: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the ``owned_games`` that were played, filtering out the rest before any shuffle."""
    return owned_games(playtimes.filter(is_played()), listings)


def get_active_accounts(
    owned_df: DataFrame, min_games: int = MIN_PLAYED_GAMES
) -> DataFrame:
    """Return accounts with at least ``min_games`` played games, enough to infer preferences."""
    counts = (
        owned_df.filter(is_played())
        .groupBy("account_id")
        .agg(count("*").alias("played_games"))
    )
    return counts.filter(col("played_games") >= min_games)


def audience_counts(owned_df: DataFrame) -> DataFrame:
    """Count owners and players per app. ``players`` is null if there are none."""
    return owned_df.groupBy("app_id").agg(
        count("*").alias("owners"), nullifzero(count_if(is_played())).alias("players")
    )


def count_owners_and_players_streaming(playtimes: DataFrame) -> DataFrame:
    """Compute ``audience_counts`` for all apps in the dump with a streaming-compatible query.

    Ownership and play are separate facts, each counted on first occurrence. Deduplication state is
    keyed by account as well as app, which spreads a hot app across all partitions. Duplicate facts
    are also dropped map-side before the shuffle.
    """
    facts = when(is_played(), lit(["owns", "played"])).otherwise(lit(["owns"]))
    return (
        playtimes.select("account_id", "app_id", explode(facts).alias("fact"))
        .transform(thinned)
        .dropDuplicates()
        .groupBy("app_id")
        .agg(
            count_if(col("fact") == "owns").alias("owners"),
            nullifzero(count_if(col("fact") == "played")).alias("players"),
        )
    )


def app_profiles(owned_df: DataFrame) -> DataFrame:
    """Compute exact percentiles and audience counts per app from materialised ``owned_games``.

    For an unplayed app, every metric except ``owners`` is null.
    """
    profiles = audience_counts(owned_df).join(
        compute_exact_percentiles(owned_df.filter(is_played())), "app_id", "left"
    )
    return profiles.select("app_id", *PERCENTILES, "players", "owners")


def compute_exact_percentiles(played_df: DataFrame) -> DataFrame:
    """Compute exact percentiles per app, as decimals, from materialised ``played_games``."""
    return exact_percentiles(played_df, ["app_id"], "playtime", PERCENTILES)


def cast_percentiles_to_double(profiles: DataFrame) -> DataFrame:
    """Cast the exact percentile columns to double for reporting."""
    return profiles.withColumns(
        {name: col(name).cast("double") for name in PERCENTILES}
    )


def compute_approx_percentiles(
    played_df: DataFrame, oversized_df: DataFrame | None = None, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles from mergeable sketches, with rank error up to ``players / accuracy``.

    A sketch would round playtimes matching ``exceeds_double_precision``, so percentiles that fall
    among those rows are computed exactly by rank.
    """
    quantiles = [percent / 100 for percent in PERCENTILES.values()]
    approx_df = played_df.groupBy("app_id").agg(
        count("*").alias("players"),
        percentile_approx("playtime", quantiles, accuracy).alias("cuts"),
        F.max(when(~exceeds_double_precision(), col("playtime"))).alias(
            "largest_sketched"
        ),
    )
    oversized_df = (
        played_df.filter(exceeds_double_precision())
        if oversized_df is None
        else oversized_df
    )
    ranked_df = running_sums(
        oversized_df, ["app_id"], [desc("playtime"), "account_id"], {"down": lit(1)}
    )

    def build_percentile(index: int, percent: int) -> Column:
        is_target_rank = expr(
            f"players - down + 1 = (players * {percent} + 99) div 100"
        )
        estimate = least(col("cuts")[index], "largest_sketched")
        return coalesce(F.max(when(is_target_rank, col("playtime"))), F.max(estimate))

    agg_exprs = (
        build_percentile(index, PERCENTILES[name]).alias(name)
        for index, name in enumerate(PERCENTILES)
    )
    return (
        approx_df.join(ranked_df, "app_id", "left")
        .groupBy("app_id", "players")
        .agg(*agg_exprs)
    )
