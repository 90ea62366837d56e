import json

import pytest

from recolake.plans import catalog, integrity, search
from tests.support import (
    read_part_lines,
    post,
    response,
    rows,
    make_saved_file,
    written,
)


def record(
    file_id: int, game_id: int | None, name: str | None = "Game", **fields
) -> tuple:
    return make_saved_file(
        file_id, "game", response({"id": game_id, "name": name, **fields})
    )


@pytest.fixture
def crawl(tables) -> str:
    studio = {
        "id": 5,
        "name": "Studio",
        "abbreviation": "S",
        "api_detail_url": "/publisher/5",
    }
    return tables(
        games=[
            (1, "Stored", ["Old", None], 1990, None, None, False, "Stored deck", "Text")
        ],
        catalog_tags=[(10, 5, "genre", "Puzzle")],
        game_links=[(1, "genre", 10), (1, "app", None, 70)],
        ratings=[(40, 1, 5, False)],
        saved_files=[
            record(1, 1, "Renamed", aliases="Old\r\nB\n\nC*D", deck="Early deck"),
            record(
                2,
                2,
                "First",
                original_release_date="2001-02-30 10:00:00",
                publishers=[studio],
            ),
            record(
                3, 2, "Later", developers=[{**studio, "name": "Late"}, {"id": 6}, None]
            ),
            record(
                4,
                3,
                original_release_date="",
                expected_release_year=2030,
                platforms=[studio],
            ),
            record(
                5,
                1,
                deck="",
                description="New text",
                genres=[{"id": 5, "name": "Other"}],
            ),
            record(6, 4, name=None),
            make_saved_file(7, "game", response([])),
            # A synthetic truncated response.
            make_saved_file(8, "game", response({"id": 9, "name": "Cut off"})[:-1]),
        ],
    )


def test_ingest_inserts_only_new_records(spark, crawl, output):
    def ingest_and_snapshot() -> list:
        games = rows(catalog.ingest_game_records(spark, crawl, output))
        related_tables = ["game_aliases", "catalog_tags", "game_links"]
        return [
            games,
            *(rows(written(spark, output / name)) for name in related_tables),
        ]

    games, aliases, tags, links = first_snapshot = ingest_and_snapshot()
    assert games == [
        (1, "Stored", None, 1990, None, None, False, False),
        (2, "First", None, 2001, 2, 30, False, True),
        (3, "Game", None, 2030, None, None, True, True),
    ]
    assert aliases == [
        (1, "B", True),
        (1, "C", True),
        (1, "D", True),
        (1, "Old", False),
    ]
    assert tags == [
        (10, 5, "genre", "Puzzle", None, None, None, False),
        (41, 5, "company", "Studio", None, "/company/5", None, True),
        (42, 5, "platform", "Studio", "S", "/publisher/5", None, True),
    ]
    assert links == [
        (1, "app", None, 70, False),
        (1, "genre", 10, None, False),
        (2, "developer", 41, None, True),
        (2, "publisher", 41, None, True),
        (3, "platform", 42, None, True),
    ]
    assert ingest_and_snapshot() == first_snapshot


def test_new_tags_continue_id_sequence(spark, crawl, tables, output):
    catalog.merge_catalog_tags(spark, crawl, output)
    tables(saved_files=[record(9, 1, original_game_rating=[{"id": 1, "name": "Teen"}])])
    tags = rows(catalog.merge_catalog_tags(spark, crawl, output), "tag_id", "tag_kind")
    assert tags == [
        (10, "genre"),
        (41, "company"),
        (42, "platform"),
        (43, "age_rating"),
    ]


def test_refreshes_details_from_latest_record_only(spark, crawl):
    expected = [(1, "Stored deck", "New text", None, None, True)]
    assert rows(catalog.refresh_game_details(spark, crawl)) == expected


def test_tag_details_depend_on_tag_kind(spark, tables):
    details = response(
        {"deck": "Deck", "abbreviation": "NEW", "site_detail_url": "/new"}
    )
    kinds = ["platform", "age_rating", "genre", "theme"]
    data_dir = tables(
        catalog_tags=[
            (tag_id, 1, kind, "Tag", "OLD", None, "/old")
            for tag_id, kind in enumerate(kinds)
        ],
        saved_files=[
            *(
                make_saved_file(i, "tag", details, f"tags/{kinds[i]}/1.json")
                for i in range(3)
            ),
            make_saved_file(7, "tag", response([]), "tags/platform/1.json"),
            make_saved_file(8, "tag", response({}), "tags/genre/1.json"),
        ],
    )
    tags = catalog.migrate_tag_details(spark, data_dir)
    assert rows(tags, "tag_id", "site_url", "deck", "abbreviation") == [
        (0, "/new", "Deck", "NEW"),
        (1, None, None, None),
        (2, None, None, None),
        (3, "/old", None, "OLD"),
    ]


def test_exported_documents_have_no_empty_fields(spark, crawl, output):
    search.build_search_documents(spark, crawl, output)
    assert list(map(json.loads, read_part_lines(output / "search_documents"))) == [
        {
            "game_id": 1,
            "game_name": "Stored",
            "release_date": "1990-01-01",
            "deck": "Stored deck",
            "description": "Text",
            "aliases": ["Old"],
            "app_ids": [70],
            "genres": ["Puzzle"],
            "genres_strings": ["Puzzle##5"],
        }
    ]


def test_indexed_documents_are_never_refreshed(spark, crawl, tables, output):
    assert rows(search.index_new_documents(spark, crawl, output), "game_id") == [
        (2,),
        (3,),
    ]
    tables(saved_files=[record(0, 2, "Too late"), record(9, 5, "New")])
    search.index_new_documents(spark, crawl, output)
    index = rows(written(spark, output / "document_index"), "game_id", "game_name")
    assert index == [(1, "Stored"), (2, "First"), (3, "Game"), (5, "New")]


def test_cascade_delete_leaves_no_orphan_rows(spark, tables, output):
    data_dir = tables(
        games=[(1, "Kept")],
        stored_recs=[(7, 2, 1), (7, 1, 2)],
        site_requests=[
            post(1, 7, 1, 5),
            post(2, 7, 2, 5),
            post(2, 7, 2, 5),
            post(3, 7, None, 5),
        ],
    )
    log = integrity.cascade_game_deletes(spark, data_dir, output)
    assert rows(log) == [
        ("site_requests", 2, "nulled", 2),
        ("stored_recs", 2, "deleted", 1),
    ]
    assert rows(written(spark, output / "stored_recs")) == [(7, 1, 2)]
    requests = rows(written(spark, output / "site_requests"), "request_id", "game_id")
    assert requests == [(1, 1), (2, None), (2, None), (3, None)]
    audit = integrity.audit_keys(spark, f"{output},{data_dir}")
    assert rows(audit, "bad_rows", "bad_keys") == [(0, 0)] * 9
