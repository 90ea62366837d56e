"""Parse and validate reviews, and convert them to explicit ratings.

The parsers keep invalid rows and record the reason in ``rejection``, which is null for valid rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    struct,
    substring_index,
    when,
)

from recolake.functions.dates import strict_timestamp
from recolake.functions.parsing import (
    csv_fields,
    split_csv_records,
    whole_number,
    parse_json_column,
)
from recolake.functions.text import null_if_empty
from recolake.operators.merge import first_per_key, semi_join
from recolake.operators.saved_files import filter_by_kind
from recolake.sources import schemas

MAX_SCORE = 255

# Maps retired game ids that old reviews still reference to their current catalogue ids.
RETIRED_GAME_IDS = {31776: 12572, 22362: 8161, 35534: 2600}


def _is_invalid_score(score: Column) -> Column:
    return score.isNull() | ~score.between(0, MAX_SCORE)


def parse_staff_reviews(files: DataFrame) -> DataFrame:
    """Parse saved staff review pages into one row per review, plus one per unreadable page."""
    pages = parse_json_column(
        filter_by_kind(files, "staff_reviews"),
        "file_text",
        schemas.STAFF_REVIEW_PAGE_SCHEMA,
        "page",
    )
    entries = pages.select(
        "file_id",
        "file_path",
        col("page.results").isNull().alias("unreadable"),
        posexplode_outer("page.results").alias("index", "review"),
    )
    rejection = (
        when(col("unreadable"), "unreadable file")
        .when(null_if_empty("review.reviewer").isNull(), "no reviewer")
        .when(_is_invalid_score(col("review.score")), "bad score")
    )
    return entries.filter(col("unreadable") | col("index").isNotNull()).select(
        "file_id",
        "file_path",
        (col("index") + 1).alias("entry_no"),
        "review.*",
        rejection.alias("rejection"),
    )


def staff_reviews(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_staff_reviews`` with nested fields flattened."""
    return parsed_df.filter(col("rejection").isNull()).select(
        "file_id",
        "entry_no",
        "reviewer",
        col("game.id").alias("game_ref"),
        "dlc_name",
        "score",
        col("release.id").alias("release_id"),
    )


def extract_reviewed_entities(parsed_df: DataFrame) -> DataFrame:
    """Extract the first occurrence of each game and release from ``parse_staff_reviews`` output."""

    def build_entity_struct(entity: str, site_url: Column) -> Column:
        return struct(
            lit(entity).alias("entity"),
            col(f"{entity}.id").cast("string").alias("entity_ref"),
            col(f"{entity}.name").alias("entity_name"),
            col(f"{entity}.api_detail_url").alias("api_url"),
            site_url.alias("site_url"),
        )

    entities = array(
        build_entity_struct("game", col("game.site_detail_url")),
        build_entity_struct("release", lit(None).cast("string")),
    )
    mentions = parsed_df.select("file_id", "entry_no", inline(entities)).dropna(
        subset="entity_ref"
    )
    deduped_df = first_per_key(
        mentions, ["entity", "entity_ref"], ["file_id", "entry_no"]
    )
    return deduped_df.drop("file_id", "entry_no")


def parse_user_review_csv(files: DataFrame) -> DataFrame:
    """Parse the saved CSV exports into one ``fields`` array per record, skipping headers."""
    records = filter_by_kind(files, "user_reviews").select(
        "file_id",
        "file_path",
        posexplode(split_csv_records("file_text")).alias("index", "record"),
    )
    # Wrap in explode so each record is parsed once, rather than again by every downstream filter.
    fields = explode(array(csv_fields("record"))).alias("fields")
    return records.filter(col("index") > 0).select("file_id", "file_path", fields)


def parse_user_reviews(records: DataFrame) -> DataFrame:
    """Cast and validate CSV records, each given as a ``fields`` array of strings."""
    raw_cols = {
        name: get("fields", index)
        for index, name in enumerate(schemas.USER_REVIEW_FIELDS)
    }
    score = whole_number(raw_cols["score"])
    reviewed_at = strict_timestamp(raw_cols["reviewed_at"])
    rejection = (
        when(size("fields") != len(raw_cols), "wrong number of fields")
        .when(_is_invalid_score(score), "bad score")
        .when(reviewed_at.isNull(), "bad time")
        .when(raw_cols["game_ref"] == "", "no game")
        .when(raw_cols["reviewer"] == "", "no reviewer")
    )
    return records.withColumns(
        {
            **raw_cols,
            "score": score.try_cast("int"),
            "reviewed_at": reviewed_at,
            "rejection": rejection,
        }
    )


def user_reviews(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_user_reviews``."""
    return parsed_df.filter(col("rejection").isNull()).select(
        "file_id", *schemas.USER_REVIEW_FIELDS
    )


def parse_valid_reviews(files: DataFrame) -> DataFrame:
    """Union the valid staff and user reviews from the saved files, with a ``by_staff`` flag."""
    common_cols = ["file_id", "reviewer", "game_ref", "score"]
    staff_df = staff_reviews(parse_staff_reviews(files))
    user_df = user_reviews(parse_user_reviews(parse_user_review_csv(files)))
    return staff_df.select(*common_cols, lit(True).alias("by_staff")).unionByName(
        user_df.select(*common_cols, lit(False).alias("by_staff"))
    )


def resolve_game_id(game_ref: Column | str, retired_ids: Mapping[int, int]) -> Column:
    """Parse the numeric suffix of ``game_ref``, mapping retired ids to their replacements."""
    game_id = whole_number(substring_index(game_ref, "-", -1))
    replacements = (when(game_id == old, lit(new)) for old, new in retired_ids.items())
    return coalesce(*replacements, game_id)


def count_reviews_per_game(
    reviews: DataFrame, retired_ids: Mapping[int, int] = RETIRED_GAME_IDS
) -> DataFrame:
    """Count ``parse_valid_reviews`` rows per game, including games missing from the catalogue."""
    game_ids = reviews.select(
        resolve_game_id("game_ref", retired_ids).alias("game_id")
    ).dropna()
    return game_ids.groupBy("game_id").agg(count("*").alias("review_count"))


def review_ratings(
    reviews: DataFrame,
    games: DataFrame,
    retired_ids: Mapping[int, int] = RETIRED_GAME_IDS,
) -> DataFrame:
    """Return one explicit rating per reviewer and catalogue game from ``parse_valid_reviews``.

    Duplicates are resolved by preferring staff reviews, then earlier files, then higher scores.
    """
    resolved_df = reviews.withColumn(
        "game_id", resolve_game_id("game_ref", retired_ids)
    )
    precedence = struct(~col("by_staff"), "file_id", -col("score"))
    return (
        semi_join(resolved_df, games, ["game_id"])
        .groupBy("reviewer", "game_id")
        .agg(min_by("score", precedence).alias("rating"))
        .withColumn("estimated", lit(False))
    )
