"""Jobs that build the search index and serve search and autocomplete requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from recolake.operators import (
    autocomplete,
    documents,
    facets,
    relevance,
    serving,
    text_index,
)
from recolake.operators.catalog import deduplicate_games, parse_game_records
from recolake.operators.identity import next_free_id
from recolake.operators.merge import anti_join
from recolake.operators.partitioning import with_lookup_join_hint
from recolake.operators.popularity import STATS, stats_by_game
from recolake.plans.search_index import Catalogue, SearchIndex
from recolake.plans.workspace import Workspace, resolve_output_folder
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.exports import export_json_lines
from recolake.sources.folders import Folder
from recolake.sources.inputs import read_table, read_tables
from recolake.sources.scratch import stage

CATALOG_TABLES = ["games", "game_links", "catalog_tags"]


@job
def build_search_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one nested document per game and export them as JSON Lines for bulk indexing."""
    workspace = Workspace(spark, data_dir, output_dir)
    documents_df = documents.search_documents(*map(workspace.read, CATALOG_TABLES))
    export_folder = export_json_lines(
        documents_df, workspace.output / "search_documents"
    )
    return spark.read.schema(documents_df.schema).json(
        export_folder.path, mode="FAILFAST"
    )


@job
def index_new_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append documents for games found only in saved records, leaving existing ones unchanged.

    The index is seeded with the stored games. Returns all documents added since seeding.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    games_df = workspace.read("games")
    index = workspace.table(
        "document_index", ["game_id"], documents.bare_documents(games_df)
    )
    crawled_df = deduplicate_games(parse_game_records(workspace.read("saved_files")))
    index.insert_absent(documents.bare_documents(crawled_df))
    return anti_join(index.read(), games_df, ["game_id"]).drop("site_url", "aliases")


@job
def tokenize_game_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the search terms in each game's name, aliases, summary and HTML description.

    Terms are lowercased, with markup, possessives, stop words and accents removed.
    """
    return text_index.term_counts(_analyse_game_text(spark, data_dir))


@job
def stem_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a lookup table mapping each search term in the catalog to its English stem."""
    stems_df = text_index.vocabulary(_analyse_game_text(spark, data_dir))
    return Workspace(spark, data_dir, output_dir).table("term_stems").replace(stems_df)


@job
def build_term_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted index of game text and tags, partitioned for lookup by stem.

    Each posting holds the stem's term frequency, the field length and the per-field document
    frequency. Pass the output folder to the search jobs as ``index_dir``.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    index = SearchIndex(workspace.output)
    index.rebuild(_build_full_documents(spark, data_dir))
    return index.terms()


@job
def grow_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index games found only in saved records, then rank results for the logged queries.

    Their full documents and terms are appended to the index in the output folder, which is first
    built from the catalog if missing. Indexed games are never reanalysed, and scores match those
    of a full rebuild. ``added`` flags games that are not in the catalog.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    games_df, links_df, tags_df = map(workspace.read, CATALOG_TABLES)

    def build_crawled_documents() -> DataFrame:
        return documents.record_documents(
            stage(parse_game_records(workspace.read("saved_files"))), links_df, tags_df
        )

    index, crawled_df = run_concurrently(
        spark,
        lambda: _get_or_build_index(spark, data_dir, workspace.output),
        build_crawled_documents,
    )
    index.add(crawled_df)
    ranked_df = score_search_queries(spark, data_dir, index_dir=workspace.output.path)
    added_df = anti_join(
        index.games.select("game_id", lit(True).alias("added")), games_df, ["game_id"]
    )
    flagged_df = ranked_df.join(
        with_lookup_join_hint(stage(added_df)), "game_id", "left"
    ).fillna(False)
    return flagged_df.select(*ranked_df.columns, "added")


@job
def refresh_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    changed_dir: str | None = None,
) -> DataFrame:
    """Reindex stored games whose text or tags have changed, and return the full index.

    The updated catalog is read from ``changed_dir`` if given. Otherwise it is the stored catalog
    with details, aliases and tags from the saved records. The index in the output folder is built
    first if missing. Only games whose document differs from the indexed one are analysed.
    ``refreshed`` flags games whose document differs from the stored catalog's.
    """
    workspace = Workspace(spark, data_dir, output_dir)

    def build_updated_documents() -> DataFrame:
        if changed_dir:
            return stage(_build_full_documents(spark, changed_dir))
        games_df, links_df, tags_df = map(workspace.read, CATALOG_TABLES)
        records_df = stage(parse_game_records(workspace.read("saved_files")))
        first_new_id = next_free_id(
            tags_df.select("tag_id"), workspace.read("ratings").select("user_id")
        )
        return stage(
            documents.updated_documents(
                records_df, games_df, links_df, tags_df, first_new_id
            )
        )

    index, updated_df = run_concurrently(
        spark,
        lambda: _get_or_build_index(spark, data_dir, workspace.output),
        build_updated_documents,
    )
    index.refresh(updated_df)
    changed_df = documents.differing(updated_df, _build_full_documents(spark, data_dir))
    flags_df = changed_df.select("game_id", lit(True).alias("refreshed"))
    return (
        index.terms()
        .join(with_lookup_join_hint(stage(flags_df)), "game_id", "left")
        .fillna(False)
    )


@job
def score_search_queries(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = serving.MAX_RESULTS,
    index_dir: str | None = None,
) -> DataFrame:
    """Rank catalog games for each distinct search query.

    Relative to description matches, name and alias matches are boosted 3x and summary matches 2x.
    A query that exactly matches a concept, genre or theme name also returns games with that tag.
    Game text is analysed on each run unless ``index_dir`` points to a prebuilt index.
    """
    source = _get_search_source(spark, data_dir, index_dir)
    searches_df = _read_search_requests(spark, data_dir)
    hits, game_count = run_concurrently(
        spark, lambda: _find_hits(source, searches_df), source.games.count
    )
    top_matches_df = relevance.best_matches(
        searches_df, hits, source.tagged(), game_count, limit
    )
    return top_matches_df.select("q", "place", "game_id", "score")


@job
def search_games(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Return the top filtered games per logged search, with statistics and the requester's rating.

    A blank query or an invalid year range returns no results. Game text is analysed on each run
    unless ``index_dir`` points to a prebuilt index.
    """
    source = _get_search_source(spark, data_dir, index_dir)
    searches_df = _read_search_requests(spark, data_dir)
    ratings_df = read_table(spark, data_dir, "ratings")
    facets_df = serving.with_stats(source.facets(), stats_by_game(ratings_df))
    requester_ratings_df = serving.of_requesters(ratings_df, searches_df)
    return serving.with_own_rating(
        _build_search_results(source, searches_df, facets_df), requester_ratings_df
    ).select(
        "request_id", "place", "game_id", "score", *STATS, "own_rating", "estimated"
    )


@job
def search_stored_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``search_games`` against the index in the output folder.

    The index is built first if missing. The search itself is read-only and does not analyse any
    game text.
    """
    folder = resolve_output_folder(spark, output_dir)
    _get_or_build_index(spark, data_dir, folder)
    return search_games(spark, data_dir, index_dir=folder.path)


@job
def page_search_results(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Paginate each search's results, returning the requested page and the page count."""
    source = _get_search_source(spark, data_dir, index_dir)
    searches_df = _read_search_requests(spark, data_dir)
    return serving.requested_pages(
        _build_search_results(source, searches_df, source.facets())
    )


@job
def autocomplete_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest genre, company, franchise or theme names for each requested prefix."""
    requests_df, tags_df = read_tables(spark, data_dir, "site_requests", "catalog_tags")
    return autocomplete.tag_completions(requests_df, tags_df)


@job
def autocomplete_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest platform captions for each requested prefix, matching on name or abbreviation."""
    requests_df, tags_df = read_tables(spark, data_dir, "site_requests", "catalog_tags")
    return autocomplete.platform_completions(requests_df, tags_df)


def read_game_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored catalog's games with their filter facets."""
    return facets.game_facets(*read_tables(spark, data_dir, *CATALOG_TABLES))


def replay_logged_searches(
    spark: SparkSession, data_dir: str, facets_df: DataFrame
) -> DataFrame:
    """Replay logged searches against the catalog, returning each result's rank as ``place``."""
    source = _get_search_source(spark, data_dir, None)
    return _build_search_results(
        source, _read_search_requests(spark, data_dir), facets_df
    )


def _build_full_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog_dfs = read_tables(spark, data_dir, *CATALOG_TABLES)
    return documents.search_documents(*catalog_dfs, distinct_aliases=False)


def _analyse_game_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_index.analysed(
        text_index.text_fields(read_table(spark, data_dir, "games"))
    )


def _get_or_build_index(
    spark: SparkSession, data_dir: str, folder: Folder
) -> SearchIndex:
    """Return the index in ``folder``, building it if missing and completing any pending load."""
    if not SearchIndex(folder).exists():
        build_term_index(spark, data_dir, folder.path)
    index = SearchIndex(folder)
    index.finish_load()
    return index


def _get_search_source(
    spark: SparkSession, data_dir: str, index_dir: str | None
) -> Catalogue | SearchIndex:
    if index_dir:
        return SearchIndex(Folder(spark, str(index_dir)))
    return Catalogue(*read_tables(spark, data_dir, *CATALOG_TABLES))


def _build_search_results(
    source: Catalogue | SearchIndex, searches_df: DataFrame, facets_df: DataFrame
) -> DataFrame:
    hits, requests_df, staged_facets_df, game_count = run_concurrently(
        searches_df.sparkSession,
        lambda: _find_hits(source, searches_df),
        lambda: stage(facets.list_requests(searches_df)),
        lambda: stage(facets_df),
        source.games.count,
    )
    return serving.search_results(
        requests_df, hits, source.tagged(), game_count, staged_facets_df
    )


def _find_hits(
    source: Catalogue | SearchIndex, searches_df: DataFrame
) -> text_index.Hits:
    return source.hits(searches_df.select("q").distinct())


def _read_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests_df = read_table(spark, data_dir, "site_requests").withColumn(
        "q", trim("q")
    )
    return requests_df.filter("endpoint = 'search' AND q != ''")
