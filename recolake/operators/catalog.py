"""Normalising saved catalogue responses into games, aliases, tags and links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    format_string,
    max_by,
    split,
    struct,
    when,
)

from recolake.functions.dates import date_parts
from recolake.functions.parsing import parse_json_column
from recolake.functions.text import file_name, null_if_empty
from recolake.operators.merge import anti_join, first_per_key, last_per_key
from recolake.operators.saved_files import filter_by_kind
from recolake.sources import schemas

# Regex for the delimiters in a record's aliases field.
ALIAS_SEPARATORS = r"[\r\n*]+"

# Tag kinds whose deck (short summary) is displayed on the site.
KINDS_WITH_DECK = ("concept", "franchise", "genre", "platform")

TAG_KEY = ["tag_kind", "source_id"]


def parse_game_records(
    files: DataFrame, alias_separators: str = ALIAS_SEPARATORS
) -> DataFrame:
    """Parse catalogue responses into the ``games`` columns plus ``file_id`` and the tag lists.

    Not-found responses, malformed JSON and records without an id or a name are dropped. A missing
    release date falls back to the expected release date and is flagged as estimated.
    """
    responses = parse_json_column(
        filter_by_kind(files, "game"),
        "file_text",
        schemas.GAME_RESPONSE_SCHEMA,
        "response",
    )
    records = responses.select("file_id", "response.results.*").dropna(
        subset=["id", "name"]
    )
    is_estimated = null_if_empty("original_release_date").isNull()
    release_parts = (
        when(is_estimated, col(f"expected_release_{part}"))
        .otherwise(actual)
        .alias(f"release_{part}")
        for part, actual in date_parts("original_release_date").items()
    )
    return records.select(
        "file_id",
        col("id").alias("game_id"),
        col("name").alias("game_name"),
        array_distinct(array_remove(split("aliases", alias_separators), "")).alias(
            "aliases"
        ),
        *release_parts,
        is_estimated.alias("estimated_date"),
        "deck",
        "description",
        col("image.small_url").alias("image_url"),
        col("site_detail_url").alias("site_url"),
        *schemas.TAG_LIST_FIELDS,
    )


def deduplicate_games(records: DataFrame) -> DataFrame:
    """Keep each game's record from the earliest file. Also supports streaming DataFrames."""
    games = records.drop(*schemas.TAG_LIST_FIELDS)
    return first_per_key(games, ["game_id"], ["file_id"]).drop("file_id")


def extract_aliases(games: DataFrame) -> DataFrame:
    """Return the distinct ``(game_id, alias_name)`` pairs from games or parsed records."""
    return (
        games.select("game_id", explode("aliases").alias("alias_name"))
        .dropna()
        .distinct()
    )


def extract_tag_mentions(records: DataFrame) -> DataFrame:
    """Explode each record's tag lists into rows, dropping tags without an id or a name."""
    stack_args = [
        f"'{role}', '{kind}', {name}"
        for name, (role, kind) in schemas.TAG_LIST_FIELDS.items()
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link_role, tag_kind, tags)"
    return (
        records.selectExpr("file_id", "game_id", stack_expr)
        .selectExpr("* EXCEPT (tags)", "posexplode(tags) AS (index, tag)")
        .filter("tag.id IS NOT NULL AND tag.name IS NOT NULL")
        .selectExpr(
            "* EXCEPT (tag)",
            "tag.id AS source_id",
            "tag.name AS tag_name",
            "if(tag_kind = 'platform', tag.abbreviation, NULL) AS abbreviation",
            """if(link_role = 'publisher', replace(tag.api_detail_url, 'publisher', 'company'),
                  tag.api_detail_url) AS api_url""",
            "tag.site_detail_url AS site_url",
        )
    )


def find_new_tags(mentions: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the first mention of each tag missing from ``tags``, without a ``tag_id`` yet."""
    order_by = ["file_id", "link_role", "index"]
    return anti_join(
        first_per_key(mentions.drop("game_id"), TAG_KEY, order_by).drop(*order_by),
        tags,
        TAG_KEY,
    )


def resolve_tag_links(mentions: DataFrame, tags: DataFrame) -> DataFrame:
    """Resolve tag mentions to shared tag ids and return the distinct game-to-tag links."""
    return (
        mentions.join(tags, TAG_KEY).select("game_id", "link_role", "tag_id").distinct()
    )


def tag_links(links: DataFrame, *more_columns: str) -> DataFrame:
    """Return the distinct game-to-tag links."""
    game_tags = links.filter((col("link_role") != "app") & col("tag_id").isNotNull())
    return game_tags.select("game_id", "link_role", "tag_id", *more_columns).distinct()


def named_tag_links(
    links: DataFrame, tags: DataFrame, roles: tuple[str, ...]
) -> DataFrame:
    """Inner join the links with the given roles to ``tags``, adding tag name and source id."""
    role_links = tag_links(links).filter(col("link_role").isin(*roles))
    return role_links.join(tags.select("tag_id", "tag_name", "source_id"), "tag_id")


def app_links(links: DataFrame) -> DataFrame:
    """Return the distinct links between store apps and games."""
    game_apps = links.filter((col("link_role") == "app") & col("app_id").isNotNull())
    return game_apps.select("app_id", "game_id").distinct()


def with_game_details(games: DataFrame, records: DataFrame) -> DataFrame:
    """Update each game's text and URL fields with the non-empty values of its latest record."""
    fields = ["deck", "description", "site_url", "image_url"]
    latest = records.groupBy("game_id").agg(
        max_by(struct(*fields), "file_id").alias("details")
    )
    updated = {
        name: coalesce(null_if_empty(f"details.{name}"), null_if_empty(name))
        for name in fields
    }
    return games.join(latest, "game_id", "left").select(
        "game_id",
        *(updated[name].alias(name) for name in ("deck", "description", "site_url")),
        file_name(updated["image_url"]).alias("image"),
        col("details").isNotNull().alias("has_details"),
    )


def with_tag_details(tags: DataFrame, files: DataFrame) -> DataFrame:
    """Enrich each tag with the display fields for its kind, from its latest detail response."""
    responses = parse_json_column(
        filter_by_kind(files, "tag"),
        "file_text",
        schemas.TAG_RESPONSE_SCHEMA,
        "response",
    )
    results = responses.select(
        "file_id", "file_path", col("response.results").alias("details")
    )
    latest = last_per_key(results.dropna(subset="details"), ["file_path"], ["file_id"])
    tags_with_path = tags.withColumn(
        "file_path", format_string("tags/%s/%d.json", *TAG_KEY)
    )
    kind = col("tag_kind")
    details = col("details")
    return tags_with_path.join(latest, "file_path", "left").select(
        "tag_id",
        "tag_kind",
        "source_id",
        "tag_name",
        when(details.isNull(), col("site_url"))
        .when(kind != "age_rating", details["site_detail_url"])
        .alias("site_url"),
        when(kind.isin(*KINDS_WITH_DECK), details["deck"]).alias("deck"),
        when(details.isNull(), col("abbreviation"))
        .when(kind == "platform", details["abbreviation"])
        .alias("abbreviation"),
    )
