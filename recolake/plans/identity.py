"""Jobs that assign user ids to raters and migrate data to those ids."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from recolake.operators import identity, playtimes
from recolake.operators.catalog import (
    TAG_KEY,
    parse_game_records,
    tag_links,
    extract_tag_mentions,
)
from recolake.operators.merge import anti_join, first_per_key, union_all
from recolake.operators.ratings import count_ratings_per_rater
from recolake.operators.reviews import parse_valid_reviews
from recolake.plans.workspace import Transform, Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.scratch import stage, stage_all
from recolake.sources.table import Table

_LOG = logging.getLogger(__name__)

# Input tables that use the shared id sequence, mapped to their id columns.
_STORED_ID_COLUMNS = {"ratings": "user_id", "catalog_tags": "tag_id"}


@job
def assign_shared_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign new ids to all tags, reviewers and active accounts so they can share one model.

    Also writes the tags and their links with the new ids.
    """
    work = Workspace(spark, data_dir, output_dir)
    tags = work.read("catalog_tags")
    links = tag_links(work.read("game_links"))
    rater_dfs = [
        identity.with_rater_key(tags, col("tag_kind"), "source_id"),
        _read_reviewer_raters(work),
        _read_account_raters(work),
    ]
    all_raters = union_all(df.select(*identity.RATER_KEY) for df in rater_dfs)
    id_map = _get_id_map_table(work).replace(identity.assign_new_ids(all_raters))

    def write_with_shared_ids(table_name: str, df: DataFrame) -> None:
        work.table(table_name).replace(identity.with_shared_tag_ids(df, tags, id_map))

    run_concurrently(
        spark,
        lambda: write_with_shared_ids("renumbered_tags", tags),
        lambda: write_with_shared_ids("renumbered_tag_links", links),
    )
    return id_map


@job
def extend_shared_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loads: Sequence[str] = ("tags", "reviewers", "accounts"),
) -> DataFrame:
    """Assign ids to new raters in ``loads``, continuing the sequence of stored tags and site users.

    Each load is a single write to the id map, so ids stay stable, contiguous and unique regardless
    of load order or reruns. Returns the id map with new raters flagged as ``added``. Pre-existing
    id collisions are written to ``id_clashes``; resolve them with ``repair_id_clashes``.
    """
    work = Workspace(spark, data_dir, output_dir)
    if unknown := set(loads) - set(_RATER_READERS):
        raise ValueError(f"unknown loads: {', '.join(sorted(unknown))}")
    stored_raters, *incoming_batches = stage_all(
        _read_stored_raters(work),
        *(_RATER_READERS[load](work).select(*identity.RATER_KEY) for load in loads),
    )
    _get_id_map_table(work).insert_absent(stored_raters)
    for raters in incoming_batches:
        register_raters(work, raters)
    id_map = _get_id_map_table(work).read()
    if (
        colliding_rater_count := work.table("id_clashes")
        .replace(identity.find_id_collisions(id_map))
        .count()
    ):
        _LOG.warning(
            "%d raters share their id with another; see id_clashes",
            colliding_rater_count,
        )
    existing_keys = stored_raters.select(*identity.RATER_KEY, lit(False).alias("added"))
    return id_map.join(existing_keys, identity.RATER_KEY, "left").fillna(True)


@job
def repair_id_clashes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve id collisions between loads by assigning unused ids to all but one rater in each.

    ``data_dir`` lists the loads' output folders before the stored tables. Their id maps are merged,
    and the first map takes precedence for a rater that appears in several. Site users keep their
    ids, and tags have priority over reviewers and accounts. Writes the full id map, the tags, their
    links and the accounts' playtimes with the new ids. Returns each rater involved in a collision,
    with its remapped row count in ``moved_rows``.
    """
    work = Workspace(spark, data_dir, output_dir)
    rater_key = identity.RATER_KEY
    loads = (
        Workspace(spark, folder, work.output.path)
        for folder in str(data_dir).split(",")
    )
    id_maps = [load.read("id_map") for load in loads if load.has_input("id_map")]
    id_assignments = union_all(
        df.select(*rater_key, "shared_id", lit(priority).alias("place"))
        for priority, df in enumerate([*id_maps, _read_stored_raters(work)])
    )
    id_map = stage(first_per_key(id_assignments, rater_key, ["place"]).drop("place"))
    resolved_ids = stage(identity.resolve_id_collisions(id_map))

    def remap_table(
        table_name: str, id_column: str, kind: str | None, count_filter: Transform
    ) -> DataFrame:
        df = work.read(table_name)
        remappings = stage(identity.get_id_remappings(resolved_ids, kind))
        work.table(table_name).replace(identity.remap_ids(df, id_column, remappings))
        remapped_rows = (
            count_filter(df)
            .select(col(id_column).alias("old_id"))
            .join(remappings, "old_id")
        )
        return remapped_rows.groupBy(*rater_key).agg(count("*").alias("moved_rows"))

    def remap_raters() -> None:
        tags = identity.with_rater_key(
            work.read("catalog_tags"), col("tag_kind"), "source_id"
        )
        tags = identity.remap_ids(tags, "tag_id", resolved_ids, rater_key)
        work.table("catalog_tags").replace(tags.drop(*rater_key))
        _get_id_map_table(work).replace(
            identity.remap_ids(id_map, "shared_id", resolved_ids, rater_key)
        )

    tasks = [
        remap_raters,
        partial(remap_table, "game_links", "tag_id", None, tag_links),
    ]
    if work.has_input("user_playtimes"):
        tasks.append(
            partial(
                remap_table,
                "user_playtimes",
                "user_id",
                identity.ACCOUNT_KIND,
                lambda df: df,
            )
        )
    _, *counts = run_concurrently(spark, *tasks)
    return (
        resolved_ids.drop("claim")
        .join(union_all(counts), rater_key, "left")
        .fillna(0, "moved_rows")
    )


@job
def admit_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_games: int = playtimes.MIN_PLAYED_GAMES,
) -> DataFrame:
    """Assign the next available user ids to store accounts with at least ``min_games`` played games.

    Accounts already in the id map keep their ids.
    """
    work = Workspace(spark, data_dir, output_dir)
    played_df = playtimes.played_games(
        work.read("playtimes"), work.read("app_listings")
    )
    active_accounts = stage(playtimes.get_active_accounts(played_df, min_games))
    return _register_accounts(work, active_accounts).join(active_accounts, "account_id")


@job
def migrate_playtimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert active accounts' playtimes, keyed by user id, and app profiles into the site tables."""
    work = Workspace(spark, data_dir, output_dir)
    owned_df = stage(
        playtimes.owned_games(work.read("playtimes"), work.read("app_listings"))
    )
    table = work.table("user_playtimes", ["user_id", "app_id"])

    def upsert_playtimes() -> None:
        users = _register_accounts(work, playtimes.get_active_accounts(owned_df))
        table.upsert(
            owned_df.join(users, "account_id").select("user_id", "app_id", "playtime")
        )

    def upsert_profiles() -> None:
        work.table("app_profiles", ["app_id"]).upsert(playtimes.app_profiles(owned_df))

    run_concurrently(spark, upsert_playtimes, upsert_profiles)
    return table.read()


def with_registered_ids(work: Workspace, ratings: DataFrame) -> DataFrame:
    """Add each rater's ``user_id`` and ``rating_count``, registering raters that have no id."""
    ratings = stage(ratings)
    raters = stage(count_ratings_per_rater(ratings, *identity.RATER_KEY))
    users = stage(identity.with_user_ids(raters, register_raters(work, raters)))
    return ratings.join(users, identity.RATER_KEY)


def register_raters(work: Workspace, raters: DataFrame) -> DataFrame:
    """Append the distinct raters missing from the id map in one write and return the full map.

    All jobs allocate new ids through this function. New ids are greater than any id in the id map,
    the stored tags or the users with ratings.
    """
    table = _get_id_map_table(work)
    used_ids = [
        work.read(name).select(id_column)
        for name, id_column in _STORED_ID_COLUMNS.items()
        if work.has_input(name)
    ]
    raters = raters.select(*identity.RATER_KEY)
    if table.exists():
        used_ids.append(table.read().select("shared_id"))
        raters = anti_join(raters, table.read(), identity.RATER_KEY)
    table.append(
        identity.assign_new_ids(
            raters, identity.next_free_id(*used_ids) if used_ids else 1
        )
    )
    return table.read()


def _get_id_map_table(work: Workspace) -> Table:
    return work.table("id_map", identity.RATER_KEY)


def _read_stored_raters(work: Workspace) -> DataFrame:
    """Read the stored tags and site users with their existing ids."""
    users = union_all(
        work.read(name).select("user_id") for name in ("ratings", "site_requests")
    )
    raters_by_id_column = {
        "tag_id": identity.with_rater_key(
            work.read("catalog_tags"), col("tag_kind"), "source_id"
        ),
        "user_id": identity.with_rater_key(
            users.dropna().distinct(), identity.SITE_USER_KIND, "user_id"
        ),
    }
    return union_all(
        raters.select(*identity.RATER_KEY, col(id_column).alias("shared_id"))
        for id_column, raters in raters_by_id_column.items()
    )


def _register_accounts(work: Workspace, accounts: DataFrame) -> DataFrame:
    raters = identity.with_rater_key(accounts, identity.ACCOUNT_KIND, "account_id")
    return identity.account_ids(register_raters(work, raters))


def _read_tag_raters(work: Workspace) -> DataFrame:
    tags = (
        extract_tag_mentions(parse_game_records(work.read("saved_files")))
        .select(*TAG_KEY)
        .distinct()
    )
    return identity.with_rater_key(tags, col("tag_kind"), "source_id")


def _read_reviewer_raters(work: Workspace) -> DataFrame:
    reviewers = (
        parse_valid_reviews(work.read("saved_files")).select("reviewer").distinct()
    )
    return identity.with_rater_key(reviewers, identity.REVIEWER_KIND, "reviewer")


def _read_account_raters(work: Workspace) -> DataFrame:
    played_df = playtimes.played_games(
        work.read("playtimes"), work.read("app_listings")
    )
    return identity.with_rater_key(
        playtimes.get_active_accounts(played_df), identity.ACCOUNT_KIND, "account_id"
    )


_RATER_READERS = {
    "tags": _read_tag_raters,
    "reviewers": _read_reviewer_raters,
    "accounts": _read_account_raters,
}
