import random

import pytest

from recolake.operators.components import cluster_links
from recolake.operators.linking import contained_name_links
from recolake.plans import linking
from tests.support import make_df, rows, written


@pytest.fixture
def store(tables) -> str:
    titles = {
        1: "CAFÉ Rush®",
        2: "Cat and Dog Road Trip",
        3: "Teleportal Gold Rush",
        4: "Go",
        5: "Going Nowhere",
        6: "",
        7: "Portal Two",
    }
    return tables(
        app_listings=[
            (app_id, "current", title, "game") for app_id, title in titles.items()
        ],
        playtimes=[(1, app_id, 0) for app_id in titles],
        game_links=[(15, "app", None, 1), (15, "app", None, 7)],
        games=[
            (10, "Café Rush ", ["", None]),
            (11, "Cat & Dog - Road Trip"),
            (12, "Cat & Dog: Road Trip."),
            (13, "Portal"),
            (14, "Nuggets", ["Gold: Rush", "go"]),
            (15, "Unrelated"),
        ],
    )


def test_equal_title_matches_are_added_to_existing_links(spark, store, output):
    assert rows(linking.link_equal_titles(spark, store, output)) == [(1, 10), (4, 14)]
    links_df = written(spark, output / "game_links")
    assert rows(links_df, "app_id", "game_id") == [(1, 10), (1, 15), (4, 14), (7, 15)]
    assert rows(written(spark, output / "linked_app_count")) == [(3,)]


def test_fuzzy_matching_applies_only_to_unlinked_apps(spark, store, output):
    matches_df = linking.link_similar_titles(spark, store, output)
    assert rows(matches_df) == [
        (2, 11, "normalized"),
        (3, 13, "contained"),
        (3, 14, "contained"),
    ]
    assert rows(written(spark, output / "ambiguous_apps"), "app_id") == [(1,), (3,)]
    assert rows(written(spark, output / "unmatched_apps"), "app_id") == [(5,), (6,)]


def test_substring_links_match_brute_force(spark):
    rng = random.Random(6)
    titles = ["".join(rng.choices("ab🎲", k=rng.randint(0, 70))) for _ in range(60)]
    names = [title[rng.randint(0, 9) : rng.randint(0, 70)] for title in titles * 3]
    names += [name + "a" for name in names]
    expected = [
        (app_id, game_id)
        for app_id, title in enumerate(titles)
        for game_id, name in enumerate(names)
        if len(name) >= 3 and name in title
    ]
    matches_df = contained_name_links(
        make_df(spark, "app_id bigint, key string", enumerate(titles)),
        make_df(spark, "game_id bigint, key string", enumerate(names)),
    )
    assert rows(matches_df) == expected


def test_connected_components_of_chain_hub_and_pair(spark, any_group_limit):
    games = random.Random(7).sample(range(100, 300), 120)
    chain = [(app, game) for app in range(119) for game in games[app : app + 2]]
    hub = [(500, game) for game in range(-40, 0)] + [
        (app, -1) for app in range(501, 530)
    ]
    links_df = make_df(
        spark, "app_id bigint, game_id bigint", [*chain, *hub, (-1, 500)]
    )
    expected = [
        *((*link, min(games), 119, 120) for link in chain),
        *((*link, -40, 30, 40) for link in hub),
        (-1, 500, 500, 1, 1),
    ]
    assert rows(cluster_links(links_df)) == sorted(expected)
