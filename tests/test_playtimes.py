import random
from fractions import Fraction

import numpy as np
import pytest

from recolake.operators import playtimes as operators
from recolake.plans import playtimes
from tests.support import (
    add_files,
    assert_matches_sql_definition,
    get_file_mtimes,
    make_df,
    read_part_lines,
    rows,
)


def test_game_title_prefers_current_crawl(spark, tables):
    data_dir = tables(
        playtimes=[(1, app_id) for app_id in (1, 2, 3)],
        app_listings=[
            (1, "old", "Zebra", "game"),
            (1, "current", " Ant™ ", "game"),
            (1, "current", None, "game"),
            (2, "current", "Now a demo", "demo"),
            (2, "old", None, "game"),
            (3, "current", "Tool", "tool"),
            (4, "current", "Unowned", "game"),
        ],
    )
    games_df = playtimes.select_store_games(spark, data_dir)
    assert rows(games_df) == [(1, "Ant", "current"), (2, "", "old")]


def test_app_profiles_with_many_one_and_no_players(spark, tables):
    data_dir = tables(
        app_listings=[(app_id, "current", "", "game") for app_id in (1, 2, 3)],
        playtimes=[
            *((account, 1, 10 * account) for account in range(7)),
            (6, 1, 5),
            (1, 2, 2**40),
            (1, 3, 0),
            (2, 3, None),
        ],
    )
    assert rows(playtimes.publish_app_profiles(spark, data_dir, slices=2)) == [
        (1, 20, 30, 40, 50, 6, 7),
        (2, *[2**40] * 4, 1, 1),
        (3, *[None] * 5, 2),
    ]


@pytest.fixture
def minutes() -> dict[int, list[int]]:
    rng = random.Random(5)
    sizes = {1: 5000, 2: 2, 3: 7, 4: 40}
    return {
        app: [int(rng.paretovariate(0.4)) for _ in range(n)] for app, n in sizes.items()
    }


def played(spark, minutes):
    records = [
        (i, app, value) for app in minutes for i, value in enumerate(minutes[app])
    ]
    return make_df(spark, "playtimes", records)


def test_exact_percentiles_match_numpy(spark, minutes, any_group_limit):
    percentiles = rows(
        operators.cast_percentiles_to_double(
            operators.compute_exact_percentiles(played(spark, minutes))
        )
    )
    expected = [
        (app, *np.percentile(values, [20, 40, 60, 80]))
        for app, values in minutes.items()
    ]
    np.testing.assert_allclose(percentiles, expected, rtol=1e-12)


def test_exact_percentiles_preserve_precision_for_large_close_values(
    spark, any_group_limit
):
    rng = random.Random(6)
    minutes = {
        1: [2**63 - 1 - rng.randrange(999) for _ in range(203)],
        2: [2**60 + rng.randrange(-40, 40) for _ in range(100)],
        3: [7] * 50 + [8] * 3 + [2**62] * 14,
    }
    for app, *percentiles in rows(
        operators.compute_exact_percentiles(played(spark, minutes))
    ):
        values = sorted(minutes.pop(app))
        for quintile, percentile in enumerate(percentiles, 1):
            lower, fraction = divmod(Fraction(quintile * (len(values) - 1), 5), 1)
            assert percentile == values[lower] + fraction * (
                values[lower + 1] - values[lower]
            )
    assert not minutes


def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, tables, minutes
):
    minutes |= {5: [2**53 + 1], 6: [3] * 30 + [2**62 + offset for offset in range(70)]}
    listings = [(app, "current", "", "game") for app in minutes]
    data_dir = tables(playtimes=rows(played(spark, minutes)), app_listings=listings)
    approx_rows = rows(playtimes.approx_playtime_quintiles(spark, data_dir))
    assert [row[0] for row in approx_rows] == list(minutes)
    for app, player_count, *percentiles in approx_rows:
        values = sorted(minutes[app])
        assert player_count == len(values) and percentiles == sorted(percentiles)
        for quantile, percentile in zip((0.2, 0.4, 0.6, 0.8), percentiles, strict=True):
            ranks = [
                rank for rank, value in enumerate(values, 1) if value == percentile
            ]
            assert (
                min(abs(rank - quantile * player_count) for rank in ranks)
                <= 0.01 * player_count + 1
            )


def test_interrupted_load_resumes(spark, tiny_dir, output, monkeypatch, caplog):
    original_owned_games = operators.owned_games
    calls = []

    def interrupt_second_call(*dfs):
        calls.append(dfs)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return original_owned_games(*dfs)

    monkeypatch.setattr(operators, "owned_games", interrupt_second_call)
    with pytest.raises(KeyboardInterrupt):
        playtimes.load_playtimes(spark, tiny_dir, output, slices=3)
    loaded_df = playtimes.load_playtimes(spark, tiny_dir, output, slices=3)

    assert len(calls) == 4
    assert_matches_sql_definition(loaded_df, "load_playtimes", tiny_dir)
    csv_rows = (
        tuple(map(int, line.split(",")))
        for line in read_part_lines(output / "store_playtimes_csv")
    )
    assert sorted(csv_rows) == rows(loaded_df)

    mtimes_before = get_file_mtimes(output)
    caplog.clear()
    with caplog.at_level("INFO", "recolake"):
        playtimes.load_playtimes(spark, tiny_dir, output, slices=3)
    assert get_file_mtimes(output) == mtimes_before
    assert sum(message.startswith("skipping") for message in caplog.messages) == 3


@pytest.mark.parametrize("slices", [1, 2])
def test_incremental_load_keeps_max_playtime(spark, tables, tmp_path, output, slices):
    listings = [(1, "current", "", "game")]
    first_crawl_dir = tables(app_listings=listings, playtimes=[(1, 1, 10), (2, 1, 10)])
    playtimes.load_playtimes(spark, first_crawl_dir, output, slices=slices)
    second_crawl_dir = add_files(
        tmp_path / "later",
        app_listings=listings,
        playtimes=[(1, 1, 99), (2, 1, 5), (3, 1)],
    )
    loaded_df = playtimes.load_playtimes(spark, second_crawl_dir, output, slices=slices)
    assert rows(loaded_df) == [(1, 1, 99), (2, 1, 10), (3, 1, 0)]
