"""Linking store apps to catalogue games by title, from the strictest match rule to the loosest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    greatest,
    left,
    lit,
    min_by,
    sequence,
    substr,
    when,
    xxhash64,
)

from recolake.functions.text import alias_key, folded_key, title_key
from recolake.operators.merge import anti_join, union_all
from recolake.operators.partitioning import (
    join_exploded,
    join_summary,
    prepare_semi_join_keys,
)
from recolake.sources.scratch import stage, stage_all

LINK_KEY = ["app_id", "game_id"]

# Match methods in descending order of confidence.
MATCH_METHODS = ("stored", "equal", "normalized", "contained")

# Prefix lengths for substring matching. Each name is indexed by the longest one that fits.
# Names shorter than the minimum are skipped because they would match nearly any title.
ANCHOR_LENGTHS = (3, 6, 12, 24)


def game_names(games: DataFrame, aliases: DataFrame) -> DataFrame:
    """Union the games' primary names and aliases, flagging the latter with ``is_alias``."""
    primary_names = games.select("game_id", "game_name", lit(False))
    alias_names = aliases.select("game_id", "alias_name", lit(True))
    return primary_names.union(alias_names).toDF("game_id", "name", "is_alias")


def equal_title_links(apps: DataFrame, names: DataFrame) -> DataFrame:
    """Return the app-game pairs where the title equals a game name, ignoring case and accents."""
    title_keys = apps.select("app_id", folded_key("title").alias("key")).filter(
        col("key") != ""
    )
    name_keys = names.select("game_id", folded_key("name").alias("key"))
    return title_keys.join(name_keys, "key").select(*LINK_KEY).distinct()


def contained_name_links(title_keys: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the app-game pairs where the game's ``key`` is a substring of the app's ``key``.

    To avoid a cross join, title n-grams are looked up in an index of name prefixes, which gives
    the candidate name lengths. Only substrings of those lengths are then joined to the names.
    The cost of a common prefix depends on its number of distinct name lengths, not on how many
    names share it.
    """
    length = F.length("key")
    prefix_length = greatest(*(when(length >= size, size) for size in ANCHOR_LENGTHS))
    prefix_index = (
        keys.filter(length >= ANCHOR_LENGTHS[0])
        .select(
            xxhash64(left("key", prefix_length)).alias("anchor"), length.alias("length")
        )
        .distinct()
    )
    title_ngrams = (
        title_keys.withColumn("size", explode(lit(list(ANCHOR_LENGTHS))))
        .filter(length >= col("size"))
        .withColumn("start", explode(sequence(lit(1), length - col("size") + 1)))
        .select(
            "app_id", "start", xxhash64(substr("key", "start", "size")).alias("anchor")
        )
    )
    candidates = (
        join_exploded(title_ngrams, stage(prefix_index), ["anchor"])
        .join(title_keys, "app_id")
        .select("app_id", substr("key", "start", "length").alias("key"))
    )
    return candidates.join(keys, "key").select(*LINK_KEY).distinct()


def similar_title_links(apps: DataFrame, names: DataFrame) -> DataFrame:
    """Link each app to the lowest game id with the same normalised title.

    Apps without such a match are linked to every game whose name is a substring of the title.
    """
    name_key = when(col("is_alias"), alias_key("name")).otherwise(title_key("name"))
    name_keys, title_keys = stage_all(
        names.select("game_id", name_key.alias("key")),
        apps.select("app_id", title_key("title").alias("key")),
    )
    name_keys = name_keys.filter(col("key") != "")
    min_game_ids = name_keys.groupBy("key").agg(F.min("game_id").alias("game_id"))
    normalized = join_summary(title_keys, min_game_ids, ["key"])
    contained = contained_name_links(
        anti_join(title_keys, prepare_semi_join_keys(name_keys, ["key"]), ["key"]),
        name_keys,
    )
    return _union_with_match_method(normalized=normalized, contained=contained)


def all_links(apps: DataFrame, names: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored links plus new title matches, each with its ``match_method``.

    Exact title matching runs on every app; the looser rules only run on apps still unlinked.
    """
    exact_links = stage(anti_join(equal_title_links(apps, names), stored, LINK_KEY))
    confident_links = _union_with_match_method(stored=stored, equal=exact_links)
    unlinked = anti_join(
        apps, prepare_semi_join_keys(confident_links, ["app_id"]), ["app_id"]
    )
    return confident_links.unionByName(similar_title_links(unlinked, names))


def _union_with_match_method(**links_by_method: DataFrame) -> DataFrame:
    return union_all(
        links.select(*LINK_KEY, lit(method).alias("match_method"))
        for method, links in links_by_method.items()
    )


def link_status(apps: DataFrame, links: DataFrame) -> DataFrame:
    """Add each app's number of linked ``games`` and its highest-confidence ``match_method``."""
    method_rank = array_position(lit(list(MATCH_METHODS)), col("match_method"))
    link_stats = links.groupBy("app_id").agg(
        min_by("match_method", method_rank).alias("match_method"),
        count("*").alias("games"),
    )
    return apps.join(link_stats, "app_id", "left").fillna(
        {"match_method": "none", "games": 0}
    )


def method_counts(status: DataFrame) -> DataFrame:
    """Count apps, ambiguous apps and links per match method in the output of ``link_status``."""
    return status.groupBy("match_method").agg(
        count("*").alias("apps"),
        count_if(col("games") > 1).alias("ambiguous_apps"),
        F.sum("games").alias("links"),
    )
