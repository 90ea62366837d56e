import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from recolake.operators.ratings import build_training_set
from recolake.plans import models
from recolake.sources.scratch import get_checkpoint_folder, stage
from tests.support import post, rows, written

REG = 0.1

# Cover negative IDs and IDs wider than 32 bits. Users and games share the same values.
IDS = [(i - 5) * 2**35 for i in range(40)]


@pytest.fixture(scope="module")
def planted() -> pd.DataFrame:
    """Generate synthetic ratings from a rank-2 matrix, with about 20% flagged as held out."""
    rng = np.random.default_rng(8)
    true_ratings = rng.uniform(0.3, 1.7, (40, 2)) @ rng.uniform(0.3, 1.7, (2, 30))
    rating_rows = [
        (IDS[u], IDS[g], round(true_ratings[u, g]))
        for u in range(40)
        for g in range(30)
    ]
    ratings = pd.DataFrame(rating_rows, columns=["user_id", "game_id", "rating"])
    return ratings.assign(held_out=rng.random(len(ratings)) < 0.2)


def records(ratings: pd.DataFrame) -> list[tuple]:
    return list(
        ratings[["user_id", "game_id", "rating"]].itertuples(index=False, name=None)
    )


def vectors(model_df, side: str) -> dict[int, np.ndarray]:
    return {
        key: np.array(values)
        for kind, key, values in model_df.collect()
        if kind == side
    }


def solve_half_step(
    ratings: pd.DataFrame, solve_col: str, fixed_col: str, fixed_factors: dict
) -> dict[int, np.ndarray]:
    """Solve one ALS half-step exactly for each entity, holding the other side's factors fixed."""
    result = {}
    for key, group in ratings.groupby(solve_col):
        factors = np.array([fixed_factors[fixed_id] for fixed_id in group[fixed_col]])
        penalty = REG * len(group) * np.eye(factors.shape[1])
        result[key] = np.linalg.solve(
            factors.T @ factors + penalty, factors.T @ group["rating"]
        )
    return result


def loss(ratings: pd.DataFrame, users: dict, games: dict) -> float:
    return sum(
        (rating - users[u] @ games[g]) ** 2
        + REG * (users[u] @ users[u] + games[g] @ games[g])
        for u, g, rating in records(ratings)
    )


def measure_peak_memory(fn):
    """Call ``fn`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_recent_rater_recommendations_match_exact_factors(
    spark, tables, output, any_group_limit
):
    rng = np.random.default_rng(3)
    games = dict(enumerate(rng.normal(size=(25, 3)).astype("f4").astype(float)))
    rating_counts = {1: 20, 2: 20, 3: 20, 4: 19, 5: 19}
    stored_ratings = [
        (user, game, 1 + game * user % 4, False)
        for user in rating_counts
        for game in range(rating_counts[user])
    ]
    data_dir = tables(
        ratings=stored_ratings,
        games=[(game, "Game") for game in range(30)],
        site_requests=[post(1, 1, 0, 5), post(2, 2, 0, 1), post(3, 4, 29, 5)],
        model_factors=[(user, None, [1, 1, 1]) for user in (1, 2, 4)]
        + [(None, game, vector.tolist()) for game, vector in games.items()],
        stored_recs=[(1, 99, 1), (2, 99, 1)],
    )
    refit_ratings = [
        (u, g, 5 if (u, g) == (1, 0) else rating)
        for u, g, rating, _ in stored_ratings
        if u in (1, 3, 4)
    ]
    users = solve_half_step(
        pd.DataFrame(refit_ratings, columns=["user", "game", "rating"]),
        "user",
        "game",
        games,
    )
    recs_df = models.recommend_for_recent_raters(spark, data_dir, output, list_length=3)
    assert rows(recs_df) == [
        (user, rank, game, pytest.approx(user_vector @ games[game], rel=1e-9))
        for user, user_vector in users.items()
        for rank, game in enumerate(
            sorted(games, key=lambda game: -user_vector @ games[game])[:3], 1
        )
    ]
    saved_factors = vectors(written(spark, output / "model"), "user")
    assert list(saved_factors[2]) == [1, 1, 1] and saved_factors[3] == pytest.approx(
        users[3]
    )
    expected_recs = rows(recs_df, "user_id", "game_id", "list_rank") + [(2, 99, 1)]
    assert rows(written(spark, output / "stored_recs")) == sorted(expected_recs)


def test_falls_back_to_popular_games_when_no_user_has_enough_ratings(spark, tables):
    recs_df = models.train_and_recommend(
        spark, tables(ratings=[(1, 10, 2), (1, 11, 5), (2, 12, 2)])
    )
    assert rows(recs_df) == [(1, 2, False, [11, 10, 12]), (2, 1, False, [11, 10, 12])]


def test_production_refresh_recommends_unrated_games_from_saved_model(
    spark, tiny_dir, output
):
    recs = rows(models.train_and_recommend(spark, tiny_dir, output))
    model_df = written(spark, output / "model")
    users = vectors(model_df, "user")
    games = vectors(model_df, "game")
    ratings = pd.read_parquet(f"{tiny_dir}/ratings.parquet")
    rated_by_user = ratings.groupby("user_id").game_id.agg(set)
    popularity = (
        ratings.groupby("game_id")
        .rating.sum()
        .sort_values(ascending=False, kind="stable")
    )

    assert set(users) == {
        user for user, rated_games in rated_by_user.items() if len(rated_games) >= 20
    }
    assert [row[0] for row in recs] == list(rated_by_user.index)
    for user, count, is_personalized, game_ids in recs:
        ranked_games = (
            sorted(games, key=lambda game: -users[user] @ games[game])
            if user in users
            else []
        )
        unrated_games = [
            game for game in ranked_games[:100] if game not in rated_by_user[user]
        ]
        assert (count, is_personalized) == (
            len(rated_by_user[user]),
            bool(unrated_games),
        )
        assert game_ids == (unrated_games or list(popularity.index[:100]))
    assert written(spark, output / "stored_recs").count() == len(users) * min(
        len(games), 100
    )
    assert written(spark, output / "game_statistics").count() == len(popularity)


def test_refresh_stored_recs_is_idempotent(spark, tables, output):
    data_dir = tables(
        model_factors=[
            (1, None, [1]),
            *((None, game, [game]) for game in (10, 20, 30)),
        ],
        stored_recs=[(1, 30, 1), (1, 99, 2), (2, 99, 1)],
    )
    first_run = rows(models.refresh_stored_recs(spark, data_dir, output))
    assert first_run == [
        (1, 1, 30, "same"),
        (1, 2, 20, "replaced"),
        (1, 3, 10, "inserted"),
        (2, 1, 99, "kept"),
    ]
    second_run = rows(models.refresh_stored_recs(spark, data_dir, output))
    assert [row[3] for row in second_run] == ["same", "same", "same", "kept"]
    stored_recs = rows(
        written(spark, output / "stored_recs"), "user_id", "list_rank", "game_id"
    )
    assert stored_recs == [row[:3] for row in first_run]
