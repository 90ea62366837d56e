import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from recolake.operators import nearby_games
from recolake.operators.nearby_games import approximate_top_games
from recolake.plans.models import approx_recommendations
from recolake.session import MAX_GROUP_ROWS
from tests.support import make_df, rows


def make_factor_dfs(spark, users: np.ndarray, games: np.ndarray) -> list:
    """Build user and game factor DataFrames, using row indices as IDs."""
    return [
        make_df(
            spark, f"{id_col} bigint, features array<float>", enumerate(matrix.tolist())
        )
        for id_col, matrix in [("user_id", users), ("game_id", games)]
    ]


def rank_brute_force(
    users: np.ndarray, games: np.ndarray, limit: int, seen_pairs: set
) -> list[tuple]:
    recs = []
    for user, scores in enumerate(users @ games.T):
        ranked_games = [
            game
            for game in np.argsort(-scores, kind="stable")
            if (user, game) not in seen_pairs
        ]
        recs += [
            (user, rank, game, scores[game])
            for rank, game in enumerate(ranked_games[:limit])
        ]
    return recs


@pytest.mark.parametrize("group_limit", [1_000_000, 500])
def test_approximate_top_games_has_high_recall(spark, settings, group_limit):
    rng = np.random.default_rng(12)
    users, games = (
        rng.normal(size=(n, 6)).astype("f4").astype(float) for n in (200, 3000)
    )
    games[::3] = games[0]
    with settings({MAX_GROUP_ROWS: group_limit}):
        recs = rows(approximate_top_games(*make_factor_dfs(spark, users, games), 20))

    user, rank, game, score = (np.reshape(column, (200, 20)) for column in zip(*recs))
    exact_scores = users @ games.T
    assert (rank == np.arange(20)).all() and (np.diff(score) <= 0).all()
    assert (np.diff(np.sort(game)) > 0).all()
    np.testing.assert_allclose(score, exact_scores[user, game])
    in_top_k = score >= np.sort(exact_scores)[:, [-20]] - 1e-9
    assert in_top_k.mean() >= 0.9 and in_top_k.mean(axis=1).min() >= 0.5


def test_approx_recommendations_prune_candidates_and_are_independent_of_batching(
    spark, tables, settings, monkeypatch
):
    rng = np.random.default_rng(13)
    users, games = (
        rng.normal(0.3, 1, (n, 10)).astype("f4").astype(float) for n in (300, 4000)
    )
    user_rows = [(i, None, vector) for i, vector in enumerate(users.tolist())]
    data_dir = tables(
        model_factors=user_rows + [(None, *game) for game in enumerate(games.tolist())]
    )
    pairs_scored = spark.sparkContext.accumulator(0)

    class CountingProbedBlock(nearby_games._ProbedBlock):
        def rough_scores(self, probing_users, user_vectors):
            approx_scores, locate = super().rough_scores(probing_users, user_vectors)
            pairs_scored.add(int(np.isfinite(approx_scores).sum()))
            return approx_scores, locate

    with monkeypatch.context() as patch:
        patch.setattr(nearby_games, "_ProbedBlock", CountingProbedBlock)
        recs = rows(approx_recommendations(spark, data_dir))
    _, rank, _, score = (np.reshape(column, (300, 100)) for column in zip(*recs))
    in_top_k = score >= np.sort(users @ games.T)[:, [-100]] - 1e-9
    assert (rank == np.arange(1, 101)).all() and pairs_scored.value < 0.33 * 300 * 4000
    assert in_top_k.mean() >= 0.9 and in_top_k.mean(axis=1).min() >= 0.5
    with settings(
        {MAX_GROUP_ROWS: 700, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        assert rows(approx_recommendations(spark, data_dir)) == recs
