"""Find word pairs at edit distance 1 by comparing blocks of words as dense matrices.

Two distinct words are one insertion, deletion or substitution apart if and only if the lengths of
their common prefix and common suffix sum to at least the longer word's length minus one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recolake.llm.words import change_mask, flatten_bytes, start_offsets

# Words in a group have ``length`` or ``length - 1`` characters and match outside [low, high).
GROUP_KEY = ["outside", "length", "low", "high"]
# A tile pairs two blocks of a group, or one block with itself.
TILE_KEY = [*GROUP_KEY, "first_block", "second_block"]

NEIGHBOURS_SCHEMA = "word string, n_near bigint, best string, best_n bigint"

# Approximate number of matrix cells per batch of same-shaped tiles.
_CELLS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class _Spellings:
    """Words stored as a flat array of code points, with start offsets and lengths."""

    points: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spellings":
        utf32_bytes = flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(np.frombuffer(utf32_bytes, "<i4"), start_offsets(lengths), lengths)

    def padded(
        self, rows: np.ndarray, width: int, reverse: bool, pad_value: int
    ) -> np.ndarray:
        """Return the words' padded code points along the first axis, optionally reversed."""
        offsets = np.arange(width)[:, None, None]
        lengths = self.lengths[rows]
        positions = self.starts[rows] + (lengths - 1 - offsets if reverse else offsets)
        return np.where(
            offsets < lengths, self.points.take(positions, mode="clip"), pad_value
        )

    def shared(
        self, left_rows: np.ndarray, right_rows: np.ndarray, reverse: bool
    ) -> np.ndarray:
        """Return each tile's pairwise common prefix lengths (suffix lengths if ``reverse``)."""
        width = int(self.lengths[left_rows].max())
        all_equal = np.ones((*left_rows.shape, right_rows.shape[1]), bool)
        common_lengths = np.zeros(all_equal.shape, np.min_scalar_type(2 * width))
        matrices = self.padded(left_rows, width, reverse, -1), self.padded(
            right_rows, width, reverse, -2
        )
        for left, right in zip(*matrices):
            all_equal &= left[:, :, None] == right[:, None, :]
            common_lengths += all_equal
        return common_lengths


def _tile_start_mask(batch: pa.RecordBatch) -> np.ndarray:
    return change_mask(*(batch[name].to_numpy() for name in TILE_KEY))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = np.flatnonzero(_tile_start_mask(combined))[-1]
        pending = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from pending


def _iter_block_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of block pairs to compare, as two row index matrices padded with -1."""
    is_tile_start = _tile_start_mask(batch)
    starts = np.flatnonzero(is_tile_start | change_mask(batch["block"].to_numpy()))
    sizes = np.diff(starts, append=len(batch))
    tile_ids = np.cumsum(is_tile_start)[starts]
    is_self_pair = pc.equal(batch["first_block"], batch["second_block"]).to_numpy(
        False
    )[starts]
    partners = np.arange(len(starts)) + np.where(
        is_self_pair, 0, np.where(is_tile_start[starts], 1, -1)
    )
    blocks = np.flatnonzero(
        np.where(is_self_pair, sizes > 1, np.append(tile_ids, 0)[partners] == tile_ids)
    )

    def get_row_indices(block_ids: np.ndarray) -> np.ndarray:
        offsets = np.arange(sizes[block_ids].max())
        return np.where(
            offsets < sizes[block_ids, None], starts[block_ids, None] + offsets, -1
        )

    max_sizes = np.maximum(sizes[blocks], sizes[partners[blocks]])
    extents = np.column_stack([max_sizes, batch["length"].to_numpy()[starts[blocks]]])
    shapes, shape_ids = np.unique(
        2 ** np.ceil(np.log2(extents)), axis=0, return_inverse=True
    )
    for shape_id, (tile_size, width) in enumerate(shapes):
        shape_blocks = blocks[shape_ids == shape_id]
        blocks_per_batch = max(
            int(_CELLS_PER_BATCH / (tile_size * max(tile_size, width))), 1
        )
        for start in range(0, len(shape_blocks), blocks_per_batch):
            block_ids = shape_blocks[start : start + blocks_per_batch]
            yield get_row_indices(block_ids), get_row_indices(partners[block_ids])


def neighbours_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the number of neighbours at edit distance 1, and the best one, per word and tile.

    Rows must be sorted by ``TILE_KEY`` and ``block``, then best first. A pair can occur in several
    groups, so it is only counted in the one whose [low, high) range contains its first mismatch.
    """
    for batch in _rebatch_by_tile(batches):
        words = _Spellings.of(batch["word"])
        length, low, high = (
            batch[name].to_numpy() for name in ("length", "low", "high")
        )
        neighbour_counts, best_rows = np.zeros((2, len(batch)), np.int64)
        for left_rows, right_rows in _iter_block_pairs(batch):
            left = left_rows[:, :, None]
            right = right_rows[:, None, :]
            tile = left_rows[:, :1, None]
            prefix, suffix = (
                words.shared(left_rows, right_rows, reverse)
                for reverse in (False, True)
            )
            is_match = (
                (prefix + suffix >= length[tile] - 1) & (left != right) & (right >= 0)
            )
            is_match &= (words.lengths[left] == length[tile]) | (
                words.lengths[right] == length[tile]
            )
            is_match &= (low[tile] <= prefix) & (prefix < high[tile])
            valid = left_rows >= 0
            neighbour_counts[left_rows[valid]] = is_match.sum(axis=2)[valid]
            best_rows[left_rows[valid]] = np.take_along_axis(
                right_rows, is_match.argmax(axis=2), axis=1
            )[valid]
        matched_rows = np.flatnonzero(neighbour_counts)
        yield pa.record_batch(
            {
                "word": batch["word"].take(matched_rows),
                "n_near": neighbour_counts[matched_rows],
                "best": batch["word"].take(best_rows[matched_rows]),
                "best_n": batch["n"].take(best_rows[matched_rows]),
            }
        )
