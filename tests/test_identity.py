"""Tests for the ID sequence shared by tags, reviewers and accounts."""

import pytest

from recolake.plans import catalog, identity, ratings
from tests.support import make_request, response, rows, make_saved_file, written


@pytest.fixture
def raters(tables) -> str:
    """Create input tables with an existing tag and user, plus a new tag, reviewer and account."""
    record = {
        "id": 1,
        "name": "A",
        "themes": [{"id": 7, "name": "Old"}, {"id": 8, "name": "New"}],
    }
    review = {"reviewer": "Ann", "score": 3, "game": {"id": "7100-1"}}
    return tables(
        games=[(1, "A")],
        catalog_tags=[(1, 7, "theme", "Old")],
        ratings=[(2, 1, 5)],
        saved_files=[
            make_saved_file(1, "game", response(record)),
            make_saved_file(2, "staff_reviews", response([review])),
        ],
        app_listings=[(app, "current", "", "game") for app in range(6)],
        playtimes=[(900, app, app) for app in range(6)] + [(800, 1, 1)],
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_jobs_sharing_an_output_folder_assign_unique_ids(spark, raters, output, order):
    jobs = [
        lambda: rows(
            catalog.merge_catalog_tags(spark, raters, output).filter("added"), "tag_id"
        ),
        lambda: rows(ratings.reviews_to_ratings(spark, raters, output), "user_id"),
        lambda: rows(identity.admit_accounts(spark, raters, output), "user_id"),
    ]
    assert [jobs[i]() for i in order] == [[(3,)], [(4,)], [(5,)]]


def test_loads_extend_id_sequence_idempotently_in_any_order(
    spark, raters, tables, output
):
    tables(site_requests=[make_request(1, "game", user_id=10), make_request(2, "game")])
    identity.extend_shared_ids(spark, raters, output, loads=["accounts"])
    assert rows(ratings.reviews_to_ratings(spark, raters, output), "user_id") == [(12,)]
    assert rows(identity.extend_shared_ids(spark, raters, output)) == [
        *[
            ("account", "900", 11, True),
            ("reviewer", "Ann", 12, True),
            ("theme", "7", 1, False),
        ],
        *[("theme", "8", 13, True), ("user", "10", 10, False), ("user", "2", 2, False)],
    ]
    assert rows(catalog.merge_catalog_tags(spark, raters, output), "tag_id") == [
        (1,),
        (13,),
    ]
    assert written(spark, output / "id_map").count() == 6


def test_migrated_playtimes_use_ids_of_admitted_accounts(spark, raters):
    assert rows(identity.migrate_playtimes(spark, raters)) == [
        (3, app, app) for app in range(6)
    ]


def test_id_collisions_are_reported(spark, raters, tables, output, caplog):
    tables(site_requests=[make_request(1, "game", user_id=3)])
    identity.admit_accounts(spark, raters, output)
    identity.extend_shared_ids(spark, raters, output, loads=[])
    collisions = rows(written(spark, output / "id_clashes"))
    assert collisions == [("account", "900", 3, 2), ("user", "3", 3, 1)]
    assert "2 raters share their id" in caplog.text


def test_colliding_ids_and_references_are_remapped_once(
    spark, raters, tables, tmp_path, output
):
    links = [(1, "theme", 1, None), (1, "app", None, 3)]
    tables(
        site_requests=[make_request(i, "game", user_id=i) for i in (1, 3, 7)],
        game_links=links,
    )
    catalog.rekey_tag_links(spark, raters, tmp_path / "tags")
    identity.migrate_playtimes(spark, raters, tmp_path / "accounts")
    input_dirs = f"{tmp_path / 'tags'},{tmp_path / 'accounts'},{raters}"
    assert rows(identity.repair_id_clashes(spark, input_dirs, output)) == [
        *[
            ("account", "900", 3, 10, 6),
            ("theme", "7", 1, 8, 1),
            ("theme", "8", 3, 9, 1),
        ],
        *[("user", "1", 1, 1, 0), ("user", "3", 3, 3, 0)],
    ]
    assert rows(written(spark, output / "catalog_tags"), "source_id", "tag_id") == [
        (7, 8),
        (8, 9),
    ]
    remapped_links = rows(written(spark, output / "game_links"), "tag_id", "app_id")
    assert remapped_links == [(None, 3), (8, None), (9, None)]
    assert rows(written(spark, output / "user_playtimes")) == [
        (10, app, app) for app in range(6)
    ]

    assert identity.repair_id_clashes(spark, f"{output},{input_dirs}").isEmpty()
    id_map_df = identity.extend_shared_ids(spark, raters, output)
    assert rows(id_map_df, "shared_id") == [(i,) for i in (1, 2, 3, 7, 8, 9, 10, 11)]
