from datetime import datetime

import pytest

from recolake.operators import linking, playtimes, ratings
from recolake.plans import identity, popularity, rebuild
from recolake.plans import ratings as jobs
from tests.support import (
    assert_matches_sql_definition,
    at,
    connect_duckdb,
    make_df,
    read_part_lines,
    rows,
    written,
)


def rate(spark, minutes: list[int], inclusive: bool) -> list[int]:
    playtimes_df = make_df(
        spark, "playtimes", [(i, 1, value) for i, value in enumerate(minutes)]
    )
    percentiles_df = playtimes.compute_exact_percentiles(
        playtimes_df.filter(playtimes.is_played())
    )
    links_df = make_df(spark, "app_id bigint, game_id bigint", [(1, 1)])
    joined_df = playtimes_df.join(
        ratings.rating_scales(percentiles_df, links_df, inclusive), "app_id"
    )
    return [
        rating
        for _, rating in rows(joined_df.select("account_id", ratings.playtime_rating()))
    ]


@pytest.mark.parametrize(
    ("minutes", "exclusive", "inclusive"),
    [
        ([0, 10, 20, 30, 40, 50, 60], [1, 1, 1, 2, 3, 4, 5], [1, 1, 2, 3, 4, 5, 5]),
        ([7], [1], [5]),
        ([2**60, 2**60 + 1], [1, 5], [1, 5]),
    ],
)
def test_exclusive_and_inclusive_rating_thresholds(
    spark, minutes, exclusive, inclusive
):
    assert rate(spark, minutes, inclusive=False) == exclusive
    assert rate(spark, minutes, inclusive=True) == inclusive


def make_library_rows(account_id: int, *minutes: int) -> list[tuple]:
    return [(account_id, app_id, value) for app_id, value in enumerate(minutes)]


@pytest.fixture
def store(tables) -> str:
    return tables(
        app_listings=[(app_id, "current", "", "game") for app_id in range(6)],
        playtimes=[
            *make_library_rows(100, 1, 90, 1, 1, 1, 0),
            *make_library_rows(20, 90, 1, 1, 1, 1),
            *make_library_rows(3, 50, 50, 50, 50, 0),
        ],
        game_links=[
            (7, "app", None, 0),
            (7, "app", None, 1),
            (8, "app", None, 1),
            (7, "theme", 60),
        ],
        catalog_tags=[(60, 10, "theme", "Tag"), (61, 9, "theme", "Tag")],
    )


def test_game_with_multiple_apps_uses_rating_from_lowest_app_id(spark, store):
    estimated = rows(jobs.estimate_ratings(spark, store, slices=2).drop("estimated"))
    assert estimated == [(20, 7, 5), (20, 8, 1), (100, 7, 1), (100, 8, 5)]


def test_admitted_accounts_keep_their_ids(spark, store, tables, output):
    assert rows(identity.admit_accounts(spark, store, output)) == [
        (20, 62, 5),
        (100, 63, 5),
    ]
    tables(playtimes=[(3, 4, 1)])
    second_run_df = identity.admit_accounts(spark, store, output)
    assert rows(second_run_df) == [(3, 64, 5), (20, 62, 5), (100, 63, 5)]


def test_tags_and_links_are_remapped_to_shared_ids(spark, store, output):
    id_map = rows(
        identity.assign_shared_ids(spark, store, output), "shared_id", "rater_key"
    )
    assert id_map == [(1, "9"), (2, "10"), (3, "20"), (4, "100")]
    tags_df = written(spark, output / "renumbered_tags")
    assert rows(tags_df, "tag_id", "source_id") == [(1, 9), (2, 10)]
    assert rows(written(spark, output / "renumbered_tag_links")) == [(7, "theme", 2)]


def test_publish_ratings_upserts_only_for_valid_users(spark, tables, output):
    data_dir = tables(
        qrels=[*((1, game_id, 4, 1) for game_id in range(5)), (2, 0, 4, 1)],
        ratings=[(1, 0, 1, False, at(0), at(1)), (2, 0, 1, False, None, None)],
    )
    now = datetime(2030, 1, 2, 3, 4)
    expected = [
        *((1, game, 4, True, now, now) for game in range(5)),
        (2, 0, 1, False, None, None),
    ]
    for slices in (2, 1):
        published_df = jobs.publish_ratings(
            spark, data_dir, output, published_at=now, slices=slices
        )
        assert rows(published_df) == expected


def test_unknown_presets_and_tag_kinds_are_rejected(spark):
    with pytest.raises(ValueError, match="unknown preset"):
        ratings.get_preset_tag_kinds("hybrid")
    links_df = make_df(spark, "game_links", [])
    tags_df = make_df(spark, "catalog_tags", [])
    with pytest.raises(ValueError, match="genres"):
        ratings.tag_ratings(links_df, tags_df, ["genres"])


def test_resumed_rebuild_skips_completed_stages(spark, tiny_dir, output, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ratings, "with_validity", interrupt)
        rebuild.rebuild_rating_dataset(spark, tiny_dir, output)
    id_map = rows(written(spark, output / "id_map"))

    monkeypatch.setattr(linking, "all_links", pytest.fail)
    monkeypatch.setattr(playtimes, "app_profiles", pytest.fail)
    rebuilt_df = rebuild.rebuild_rating_dataset(spark, tiny_dir, output)
    assert_matches_sql_definition(rebuilt_df, "rebuild_rating_dataset", tiny_dir)
    assert rows(written(spark, output / "id_map")) == id_map
    columns = ["user_id", "game_id", "rating"]
    assert rows(written(spark, output / "ratings"), *columns) == rows(
        rebuilt_df, *columns
    )


def test_popularity_ranking_is_exported_in_order(spark, tables, output):
    ratings_by_game = {1: [1, 2, 3, 3], 2: [-1, -2, -3, -3], 3: [10], 4: [4, 5]}
    data_dir = tables(
        ratings=[
            (user, game, rating)
            for game in ratings_by_game
            for user, rating in enumerate(ratings_by_game[game])
        ]
    )
    stats_df = popularity.game_stats(spark, data_dir, output)
    assert rows(stats_df, "place", "game_id") == [(1, 3), (2, 1), (3, 4), (4, 2)]
    exported_lines = read_part_lines(output / "most_popular_games")
    assert exported_lines == ["3;10;1;10.0", "1;9;4;2.3", "4;9;2;4.5", "2;-9;4;-2.3"]
    assert sorted(read_part_lines(output / "game_stats")) == sorted(exported_lines)


def test_approx_genre_reach_is_within_tolerance(spark, sample_dir):
    exact_counts = connect_duckdb(sample_dir).sql(
        """SELECT tag_id, count(*), count(DISTINCT user_id)
           FROM ratings JOIN game_links USING (game_id)
           WHERE link_role = 'genre' GROUP BY tag_id ORDER BY tag_id"""
    )
    assert rows(popularity.approx_genre_reach(spark, sample_dir)) == [
        (tag_id, rating_count, pytest.approx(user_count, rel=0.05, abs=2))
        for tag_id, rating_count, user_count in exact_counts.fetchall()
    ]
