"""Approximate top-k games per user, using an inverted file (IVF) index of k-means cells.

Games are clustered into cells. Each user is scored against the centroids, and then only against
the games in the top-scoring cells. The fraction of the catalogue scored falls as it grows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType

from recolake.functions.vectors import as_list_array, as_matrix, mean_vector
from recolake.operators.block_ranking import (
    LIST_LENGTH,
    Block,
    Locator,
    merged_lists,
    rank_in_blocks,
)
from recolake.operators.partitioning import repartition_small_scan
from recolake.operators.top_games import best_games
from recolake.session import (
    run_concurrently,
    get_max_group_rows,
    pickle_module_by_value,
)
from recolake.sources.scratch import stage

_KMEANS_ITERATIONS = 2

# User batches are sized so that scoring a full block would give about this many user-game pairs.
_PAIRS_PER_BATCH = 1 << 25


def approximate_top_games(
    users: DataFrame,
    games: DataFrame,
    limit: int = LIST_LENGTH,
    probe_factor: float = 1.0,
    seed: int = 7,
) -> DataFrame:
    """Return each user's approximate top ``limit`` games.

    Each game has its exact ``score`` and a 0-based ``list_rank``. Cells are probed until they
    cover the fraction ``probe_factor * cbrt(limit / game_count)`` of the games, which keeps recall
    roughly constant across catalogue sizes. A user's results do not depend on the other users.
    """
    spark = users.sparkSession
    user_count, game_count = run_concurrently(spark, users.count, games.count)
    if game_count <= limit:
        return best_games(users, games, limit)

    clustered_games = stage(
        _cluster_games(repartition_small_scan(games), game_count, seed)
    )
    cells, sizes, centroids = _compute_centroids(clustered_games)
    min_candidates = max(
        math.ceil(probe_factor * math.cbrt(limit / game_count) * game_count), limit
    )
    queries = repartition_small_scan(users).withColumns(
        {
            "cells": _select_probe_cells(
                cells.astype(np.int32), sizes, centroids, min_candidates
            ),
            "floor": lit(-math.inf),
            "seen": lit(None).cast("array<bigint>"),
        }
    )

    block_size = get_max_group_rows(spark)
    block_count = math.ceil(game_count / block_size)
    cell_spans = dict(
        zip(cells.tolist(), (sizes // block_size + 1).tolist(), strict=True)
    )
    game_block, probed_blocks = _assign_cells_to_blocks(cell_spans, block_count)
    block_rankings = rank_in_blocks(
        queries.withColumn("block", probed_blocks),
        clustered_games.withColumn("block", game_block),
        limit,
        block_count,
        user_count,
        open_block=_ProbedBlock,
    )
    return block_rankings if block_count == 1 else merged_lists(block_rankings, limit)


def _assign_cells_to_blocks(
    cell_spans: dict[int, int], block_count: int
) -> tuple[Column, Column]:
    """Return expressions for a game's block and for the exploded blocks of a user's ``cells``.

    Each cell maps to one block, except that oversized cells are salted across consecutive blocks.
    """
    if block_count == 1:
        return lit(0), lit(0)

    def get_span(cell: Column) -> Column:
        oversized_spans = (
            when(cell == cell_id, span)
            for cell_id, span in cell_spans.items()
            if span > 1
        )
        return coalesce(*oversized_spans, lit(1))

    def get_blocks(cell: Column) -> Column:
        return transform(
            sequence(cell, cell + get_span(cell) - 1), lambda block: block % block_count
        )

    game_block = (
        col("cell") + pmod(F.hash("game_id"), get_span(col("cell")))
    ) % block_count
    return game_block, explode(array_distinct(flatten(transform("cells", get_blocks))))


def _cluster_games(games: DataFrame, game_count: int, seed: int) -> DataFrame:
    """Assign each game a ``cell`` by running a few k-means iterations over all games.

    The centroids are serialised with every task. There are ``4 * sqrt(game_count)`` of them, about
    126,000 for a billion games. MLlib's k-means would also compute all pairwise centroid distances.
    """
    sampled_games = games.orderBy(xxhash64(lit(seed), "game_id")).take(
        4 * math.isqrt(game_count)
    )
    centroids = np.array([game["features"] for game in sampled_games])
    for _ in range(_KMEANS_ITERATIONS):
        _, _, centroids = _compute_centroids(
            games.withColumn("cell", _nearest_cell(centroids))
        )
    return games.withColumn("cell", _nearest_cell(centroids))


def _compute_centroids(clustered_games: DataFrame) -> tuple[np.ndarray, ...]:
    """Return the ids, sizes and centroids of the non-empty cells.

    Centroids are cast to single precision to mask rounding differences due to summation order.
    """
    cell_stats = clustered_games.groupBy("cell").agg(
        count("*"), mean_vector("features").cast("array<float>")
    )
    return tuple(map(np.array, zip(*sorted(cell_stats.collect()), strict=True)))


def _chunk_features(features: pa.Array) -> list[np.ndarray]:
    return np.array_split(as_matrix(features), len(features) // 256 + 1)


def _nearest_cell(centroids: np.ndarray) -> Column:
    @arrow_udf(IntegerType())
    def find_nearest(features: pa.Array) -> pa.Array:
        half_sq_norms = (centroids**2).sum(axis=1) / 2
        assignments = [
            (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in _chunk_features(features)
        ]
        return pa.array(np.concatenate(assignments), pa.int32())

    return find_nearest("features")


def _select_probe_cells(
    cells: np.ndarray, sizes: np.ndarray, centroids: np.ndarray, min_candidates: int
) -> Column:
    """Select a user's cells by descending centroid score until they cover ``min_candidates`` games."""

    @arrow_udf(ArrayType(IntegerType()))
    def select_cells(features: pa.Array) -> pa.Array:
        selected = []
        for user_factors in _chunk_features(features):
            order = np.argsort(-user_factors @ centroids.T, axis=1, kind="stable")
            probe_mask = sizes[order].cumsum(axis=1) - sizes[order] < min_candidates
            selected.append(
                as_list_array(cells[order[probe_mask]], probe_mask.sum(axis=1))
            )
        return pa.concat_arrays(selected)

    return select_cells("features")


class _ProbedBlock(Block):
    """A block that scores each cell's games only for the users who probe that cell."""

    def __init__(self, games: pa.Table, limit: int):
        super().__init__(games, limit)
        cell_ids = self.games["cell"].to_numpy()
        self.by_cell = np.argsort(cell_ids, kind="stable")
        self.homes, self.cell_traits = (
            cell_ids[self.by_cell],
            self.rough_traits[self.by_cell],
        )
        self.users_at_once = math.ceil(_PAIRS_PER_BATCH / len(cell_ids))

    def rough_scores(
        self, users: pa.RecordBatch, user_factors: np.ndarray
    ) -> tuple[np.ndarray, Locator]:
        """Return approximate scores and a function mapping their flat indices to game indices.

        Each user's row concatenates the scores from their probed cells, padded with ``-inf``.
        """
        user_indices = pc.list_parent_indices(users["cells"]).to_numpy()
        cells = users["cells"].flatten()
        cell_starts, cell_ends = (
            np.searchsorted(self.homes, cells, side) for side in ("left", "right")
        )
        in_block = cell_ends > cell_starts
        user_indices, cell_starts, sizes = (
            user_indices[in_block],
            cell_starts[in_block],
            (cell_ends - cell_starts)[in_block],
        )
        row_lengths = np.bincount(user_indices, sizes, len(user_factors)).astype(
            np.int64
        )
        scores = np.full(
            (len(user_factors), row_lengths.max(initial=1)), -np.inf, np.float32
        )
        padding_before = np.cumsum(scores.shape[1] - row_lengths) - (
            scores.shape[1] - row_lengths
        )
        offsets = np.cumsum(sizes) - sizes + padding_before[user_indices]

        probe_order = np.argsort(cell_starts)
        for probes in np.split(
            probe_order, np.flatnonzero(np.diff(cell_starts[probe_order], prepend=-1))
        )[1:]:
            game_factors = self.cell_traits[cell_starts[probes[0]] :][
                : sizes[probes[0]]
            ]
            score_windows = sliding_window_view(
                scores.ravel(), len(game_factors), writeable=True
            )
            score_windows[offsets[probes]] = (
                user_factors[user_indices[probes]] @ game_factors.T
            )

        def locate_games(flat_indices: np.ndarray) -> np.ndarray:
            probe = np.searchsorted(offsets, flat_indices, "right") - 1
            return self.by_cell[cell_starts[probe] + flat_indices - offsets[probe]]

        return scores, locate_games


pickle_module_by_value(__name__)
