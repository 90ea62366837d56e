"""Check results against hand-calculated values on small input tables."""

from math import log2

import pytest

from recolake.plans import (
    catalog,
    evaluation,
    linking,
    popularity,
    search,
)
from tests.support import at, response, rows, make_saved_file

# User 3 and game 40 appear in only one fold, so they are not evaluation targets.
QRELS = [
    *[(1, 10, 5, 1), (2, 20, 3, 1), (2, 30, 1, 1)],
    *[(1, 20, 4, 2), (2, 10, 2, 2), (3, 30, 5, 2), (3, 10, 1, 2), (3, 40, 1, 2)],
]


def test_self_information_skips_unrated_games_and_lists(spark, tables):
    run_rows = [
        ("m", 1, 1, 10, 0),
        ("m", 1, 1, 99, 1),
        ("m", 1, 1, 20, 2),
        ("m", 1, 2, 30, 0),
    ]
    data_dir = tables(
        qrels=QRELS, run_rows=[*run_rows, ("m", 1, 3, 99, 0), ("m", 2, 1, 40, 0)]
    )
    expected_msi = pytest.approx(((log2(3 / 2) + log2(3)) / 2 + log2(3)) / 2)
    assert rows(
        evaluation.mean_self_information(spark, data_dir), "fold", "cutoff", "msi"
    ) == [
        *[(1, 10, expected_msi), (1, 100, expected_msi)],
        *[(2, 10, None), (2, 100, None)],
    ]


def test_bpref_and_inferred_ap_treat_ratings_below_min_grade_as_nonrelevant(
    spark, tables
):
    ratings_by_game = {1: 2, 2: 5, 4: 1, 5: 4, 6: 5}
    data_dir = tables(
        qrels=[(7, game, rating, 1) for game, rating in ratings_by_game.items()],
        run_rows=[("m", 1, 7, game, game) for game in range(1, 6)],
    )
    assert rows(
        evaluation.bpref_and_inferred_ap(spark, data_dir),
        "min_grade",
        "bpref",
        "inf_ap",
    ) == [
        (1, 0.8, pytest.approx(0.8, abs=1e-4)),
        (
            4,
            pytest.approx((0.5 + 0) / 3),
            pytest.approx((1 / 2 + 1 / 5 + 4 / 15) / 3, abs=1e-4),
        ),
    ]


def test_model_comparison_pairs_metrics_by_user(spark, tables):
    hits_by_model = {
        "a": [(1, 1, 1), (2, 1, 2), (1, 2, 1), (1, 3, 1)],
        "b": [(1, 1, 2), (2, 1, 2), (1, 2, 4)],
    }
    run_rows = [
        (model, fold, user, fold if rank == hit_rank else 10 + rank, rank)
        for model, hits in hits_by_model.items()
        for fold, user, hit_rank in hits
        for rank in range(1, 5)
    ]
    data_dir = tables(
        run_rows=run_rows,
        qrels=[(user, fold, 5, fold) for user in (1, 2, 3) for fold in (1, 2)],
    )
    stats_by_metric = {
        row[2]: row[3:]
        for row in rows(evaluation.compare_models_paired(spark, data_dir))
    }
    assert stats_by_metric["recip_rank"] == pytest.approx((2, 0.875, 0.375, 0.25, 2))
    assert stats_by_metric["p_5"] == (2, 0.2, 0.2, 0, None)
    assert "rmse" not in stats_by_metric


def test_game_ratings_are_aggregated_by_genre(spark, tables):
    data_dir = tables(
        ratings=[
            (1, 10, 5),
            (2, 10, 4),
            (1, 20, 2),
            (1, 30, 1),
            (2, 30, 1),
            (3, 30, 0),
        ],
        game_links=[
            *[
                (10, "genre", 8),
                (20, "genre", 8),
                (99, "genre", 8),
                (10, "genre", 9),
                (30, "genre", 9),
            ],
            *[(99, "genre", 7), (20, "theme", 6), (20, "genre", None)],
        ],
    )
    assert rows(popularity.genre_stats(spark, data_dir)) == [
        (8, 11, 3, 3.7, 1),
        (9, 11, 5, 2.2, 2),
    ]
    assert rows(popularity.top_genre_games(spark, data_dir)) == [
        (10, 8, 9, 2, 4.5, 1),
        (20, 8, 2, 1, 2, 2),
    ]


def test_apps_are_counted_by_link_method(spark, tables):
    titles = ["Anything", "ALPHA", "Beta - Quest", "Alpha meets Gamma", "Unheard of"]
    data_dir = tables(
        games=[(1, "Alpha"), (2, "Beta: Quest"), (3, "Gamma")],
        game_links=[(3, "app", None, 0)],
        app_listings=[
            (app, "current", title, "game") for app, title in enumerate(titles)
        ],
        playtimes=[(1, app, 5) for app in range(5)] + [(2, 4, 0)],
    )
    assert rows(linking.link_report(spark, data_dir)) == [
        *[("contained", 1, 1, 2), ("equal", 1, 0, 1), ("none", 1, 0, 0)],
        *[("normalized", 1, 0, 1), ("stored", 1, 0, 1)],
    ]
    ambiguous_or_unmatched = [
        (3, titles[3], "contained", 2, 1),
        (4, titles[4], "none", 0, 2),
    ]
    assert rows(linking.doubtful_apps(spark, data_dir)) == ambiguous_or_unmatched


def test_games_to_fetch_excludes_games_in_catalog_or_saved_files(spark, tables):
    reviews = [
        {"reviewer": "Ann", "score": 3, "game": {"id": f"7100-{game}"}}
        for game in (1, 2, 3, 3)
    ]
    files = [
        make_saved_file(1, "staff_reviews", response(reviews)),
        make_saved_file(2, "game", response({"id": 2, "name": "B"})),
    ]
    assert rows(
        catalog.games_to_fetch(spark, tables(games=[(1, "A")], saved_files=files))
    ) == [(3, 2)]


def test_json_profile_distinguishes_shapes_with_same_schema(spark, tables):
    # The malformed documents are synthetic test data.
    malformed = [
        '{"a": 1} and more',
        '{"a": 1}, 2',
        '{"a": 1}]',
        '{"a": NaN}',
        "",
        None,
    ]
    irregular = [
        '{"a": [1, {"b": 1}]}',
        '{"a": [1, {"c": 1}]}',
        '{"a": {"b": 1}, "a": {"c": 1}}',
    ]
    docs = [
        '{"a": 1}',
        '{"a": 2}',
        '{"a": null}',
        '{"A": 1}',
        "null",
        *irregular,
        *malformed,
    ]
    data_dir = tables(
        saved_files=[make_saved_file(i, "tag", doc) for i, doc in enumerate(docs)]
    )
    assert dict(
        rows(catalog.profile_json_shapes(spark, data_dir), "shape", "file_count")
    ) == {
        **{"a": 3, "A": 1, "": 1, "(invalid)": 6},
        **{"a[],a[].b": 1, "a[],a[].c": 1, "a,a.b,a.c": 1},
    }


def test_terms_are_counted_by_field(spark, tables):
    game = {
        "game_id": 1,
        "game_name": "The Café’s Café",
        "aliases": ["Cafe", None, "A & B"],
    }
    game["description"] = "<p>Caf&eacute;<script>cafe</script>&nbsp;of 2</p>"
    assert rows(search.tokenize_game_text(spark, tables(games=[game]))) == [
        *[(1, "aliases", "b", 1), (1, "aliases", "cafe", 1)],
        *[
            (1, "description", "2", 1),
            (1, "description", "cafe", 1),
            (1, "game_name", "cafe", 2),
        ],
    ]
