"""Jobs that extend and enrich the game catalogue from saved responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from recolake.operators import catalog, reviews, saved_files
from recolake.operators.identity import RATER_KEY, with_rater_key
from recolake.operators.merge import anti_join
from recolake.plans.identity import register_raters
from recolake.plans.workspace import Workspace
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.inputs import read_table, read_tables
from recolake.sources.scratch import stage
from recolake.sources.table import Table

GAME_SUMMARY_COLUMNS = [
    "game_id",
    "game_name",
    "site_url",
    "release_year",
    "release_month",
    "release_day",
    "estimated_date",
    "added",
]


@job
def ingest_game_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge saved catalogue records into the game, alias, tag and tag link tables.

    Only missing rows are inserted, so the merge is idempotent. Returns all games, with ``added``
    marking those inserted from a record.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    records = stage(catalog.parse_game_records(workspace.read("saved_files")))
    games, *_ = run_concurrently(
        spark,
        lambda: merge_games(workspace, records),
        lambda: merge_aliases(workspace, records),
        lambda: _merge_tag_links(workspace, catalog.extract_tag_mentions(records)),
    )
    return games.select(*GAME_SUMMARY_COLUMNS)


@job
def merge_game_aliases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the alias strings in saved records and merge them with the existing aliases.

    Aliases are matched exactly. All records are processed, including those for existing games.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return merge_aliases(
        workspace, catalog.parse_game_records(workspace.read("saved_files"))
    )


@job
def merge_catalog_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new tags from saved records, assigning ids that are unique across tags and users.

    Developers and publishers are both treated as companies. Existing ids never change, and a rerun
    allocates no new ones.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tags = _merge_tags(
        workspace,
        catalog.extract_tag_mentions(
            catalog.parse_game_records(workspace.read("saved_files"))
        ),
    )
    detail_cols = ["tag_name", "abbreviation", "api_url", "site_url"]
    return tags.select(*catalog.TAG_KEY, "tag_id", *detail_cols, "added")


@job
def rekey_tag_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rekey the tag links in saved records to shared ids and merge them with the existing links."""
    workspace = Workspace(spark, data_dir, output_dir)
    mentions = catalog.extract_tag_mentions(
        catalog.parse_game_records(workspace.read("saved_files"))
    )
    return catalog.tag_links(_merge_tag_links(workspace, stage(mentions)), "added")


@job
def refresh_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each existing game's summary, description, URL and image from its latest record.

    Fields that are missing or empty in the record keep their existing values.
    """
    records = catalog.parse_game_records(read_table(spark, data_dir, "saved_files"))
    return catalog.with_game_details(read_table(spark, data_dir, "games"), records)


@job
def migrate_tag_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``site_tags`` with tags enriched by their crawled summary, URL and abbreviation.

    A tag without a usable response keeps its existing URL and abbreviation.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    tags = catalog.with_tag_details(
        workspace.read("catalog_tags"), workspace.read("saved_files")
    )
    return workspace.table("site_tags").replace(tags)


@job
def games_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reviewed games to crawl: those missing from both the catalogue and the saved records."""
    files, games = read_tables(spark, data_dir, "saved_files", "games")
    known_ids = games.select("game_id").union(
        catalog.parse_game_records(files).select("game_id")
    )
    return anti_join(
        reviews.count_reviews_per_game(reviews.parse_valid_reviews(files)),
        known_ids,
        ["game_id"],
    )


@job
def profile_json_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the saved JSON files by key structure to show which variants a schema must support."""
    return saved_files.count_json_shapes(read_table(spark, data_dir, "saved_files"))


def with_added_flag(df: DataFrame, added: bool) -> DataFrame:
    """Add a constant ``added`` column: true for rows from records, false for pre-existing rows."""
    return df.withColumn("added", lit(added))


def get_game_table(workspace: Workspace) -> Table:
    """Return the target game table, initialised from the existing catalogue."""
    return workspace.table(
        "games", ["game_id"], with_added_flag(workspace.read("games"), added=False)
    )


def merge_games(
    workspace: Workspace, records: DataFrame, label: str | None = None
) -> DataFrame:
    """Insert new games from ``records`` and return the updated game table."""
    table = get_game_table(workspace)
    table.insert_absent(
        with_added_flag(catalog.deduplicate_games(records), added=True), label
    )
    return table.read()


def merge_aliases(
    workspace: Workspace, records: DataFrame, label: str | None = None
) -> DataFrame:
    """Insert new aliases from ``records`` and return the updated alias table."""
    existing_df = with_added_flag(
        catalog.extract_aliases(workspace.read("games")), added=False
    )
    table = workspace.table("game_aliases", ["game_id", "alias_name"], existing_df)
    table.insert_absent(
        with_added_flag(catalog.extract_aliases(records), added=True), label
    )
    return table.read()


def insert_links(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Insert missing tag or app links into the link table. ``links`` must already be distinct."""
    existing_df = with_added_flag(workspace.read("game_links"), added=False)
    table = workspace.table("game_links", initial=existing_df)
    new_links = with_added_flag(
        anti_join(links, table.read(), links.columns), added=True
    )
    table.append(new_links.to(existing_df.schema))
    return table.read()


def _merge_tags(workspace: Workspace, mentions: DataFrame) -> DataFrame:
    existing_df = with_added_flag(workspace.read("catalog_tags"), added=False)
    table = workspace.table("catalog_tags", catalog.TAG_KEY, existing_df)
    new_tags = stage(
        with_rater_key(
            catalog.find_new_tags(mentions, table.read()), col("tag_kind"), "source_id"
        )
    )
    tags_with_ids = new_tags.join(
        register_raters(workspace, new_tags), RATER_KEY
    ).withColumnRenamed("shared_id", "tag_id")
    table.append(with_added_flag(tags_with_ids, added=True).select(existing_df.columns))
    return table.read()


def _merge_tag_links(workspace: Workspace, mentions: DataFrame) -> DataFrame:
    resolved_links = catalog.resolve_tag_links(
        mentions, _merge_tags(workspace, mentions)
    )
    return insert_links(workspace, resolved_links)
