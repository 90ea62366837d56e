"""Schemas of the input tables and of the JSON documents they contain."""

TABLE_SCHEMAS = {
    "playtimes": "account_id bigint, app_id bigint, playtime bigint",
    "app_listings": "app_id bigint, crawl string, title string, app_type string",
    "games": """
        game_id bigint, game_name string, aliases array<string>,
        release_year int, release_month int, release_day int, estimated_date boolean,
        deck string, description string, image_url string, site_url string""",
    "catalog_tags": """
        tag_id bigint, source_id bigint, tag_kind string, tag_name string,
        abbreviation string, api_url string, site_url string""",
    "game_links": "game_id bigint, link_role string, tag_id bigint, app_id bigint",
    "saved_files": """
        file_id bigint, file_kind string, file_path string, saved_at timestamp_ntz,
        file_text string""",
    "ratings": """
        user_id bigint, game_id bigint, rating int, estimated boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "model_factors": "user_id bigint, game_id bigint, features array<float>",
    "stored_recs": "user_id bigint, game_id bigint, list_rank int",
    "qrels": "user_id bigint, game_id bigint, rating int, fold int",
    "run_rows": """
        model_name string, fold int, user_id bigint, game_id bigint, list_rank int,
        score double""",
    "site_requests": """
        request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint,
        game_id bigint, rating int, q string, facets array<struct<facet string, wanted string>>,
        year_range string, page_no int, library_json string""",
}

# Maps each tag list field of a catalog record to its (link role, tag kind).
TAG_LIST_FIELDS = {
    "original_game_rating": ("age_rating", "age_rating"),
    "concepts": ("concept", "concept"),
    "developers": ("developer", "company"),
    "franchises": ("franchise", "franchise"),
    "genres": ("genre", "genre"),
    "platforms": ("platform", "platform"),
    "publishers": ("publisher", "company"),
    "themes": ("theme", "theme"),
}
TAG_ROLES = tuple(role for role, _ in TAG_LIST_FIELDS.values())
TAG_KINDS = tuple(sorted({kind for _, kind in TAG_LIST_FIELDS.values()}))

_TAG_LIST_SCHEMA = """array<struct<
    id bigint, name string, abbreviation string, api_detail_url string, site_detail_url string>>"""

GAME_RESPONSE_SCHEMA = f"""struct<results struct<
    id bigint, name string, aliases string, api_detail_url string, site_detail_url string,
    original_release_date string, expected_release_year int, expected_release_month int,
    expected_release_day int, deck string, description string, image struct<small_url string>,
    {", ".join(f"{name} {_TAG_LIST_SCHEMA}" for name in TAG_LIST_FIELDS)}>>"""

TAG_RESPONSE_SCHEMA = (
    "struct<results struct<deck string, abbreviation string, site_detail_url string>>"
)

STAFF_REVIEW_PAGE_SCHEMA = """struct<results array<struct<
    reviewer string, score int, dlc_name string,
    game struct<id string, name string, api_detail_url string, site_detail_url string>,
    release struct<id bigint, name string, api_detail_url string>>>>"""

LIBRARY_RESPONSE_SCHEMA = """struct<response struct<
    games array<struct<appid bigint, playtime_forever bigint>>>>"""

# The fields of a user review export, by position.
USER_REVIEW_FIELDS = ("score", "reviewed_at", "game_name", "game_ref", "reviewer")
