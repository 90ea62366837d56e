"""Suffix arrays and longest previous factors for the text segments within a single task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from recolake.functions.vectors import as_list_array, positions_within_lists
from recolake.llm.words import (
    GOLDEN_RATIO,
    as_struct_array,
    change_mask,
    flatten_bytes,
    mix64,
    uint64_windows,
    parent_indices,
    start_offsets,
)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Widen sliding-window aggregates to ``target_width`` by doubling; the last two may overlap."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * GOLDEN_RATIO + right


def split_by_anchor(texts: pa.Array, depth: int) -> pa.Array:
    """Split each text's suffixes of at least ``depth`` bytes into runs that share an ``anchor``.

    A suffix's anchor is its minimizer: the smallest hash of any ``depth / 2``-byte substring within
    its first ``depth`` bytes. Suffixes with the same ``depth``-byte prefix therefore share an
    anchor regardless of position, and adjacent suffixes usually do too (Roberts et al., "Reducing
    storage requirements for biological sequence comparison", 2004). Each run has a ``start`` and
    ``count``, and can contain two matching suffixes only if it is ``periodic``.
    """
    data, lengths = flatten_bytes(texts)
    window_size = depth - depth // 2 + 1
    hashes = _sliding_reduce(
        mix64(uint64_windows(np.pad(data, (0, depth)))), 8, depth // 2, _combine_hashes
    )
    anchors = _sliding_reduce(hashes, 1, window_size, np.minimum)[: len(data)]
    text_starts = start_offsets(lengths)
    text_ends = np.cumsum(lengths)
    is_boundary = change_mask(anchors)
    is_boundary[text_starts[lengths >= depth]] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_ends, boundaries, "right")
    ends = np.minimum(
        np.append(boundaries, len(anchors))[1:], text_ends[text_indices] - depth + 1
    )

    n_runs = np.maximum(-((boundaries - ends) // window_size), 0)
    boundary_indices = parent_indices(n_runs)
    starts = boundaries[boundary_indices] + window_size * positions_within_lists(n_runs)
    counts = np.minimum(ends[boundary_indices] - starts, window_size)
    # All suffixes in a run contain the last one's leading substring, so it recurs if two match.
    last_window = sliding_window_view(hashes, window_size)[starts + counts - 1]
    runs = as_struct_array(
        anchor=anchors[starts].view(np.int64),
        start=(starts - text_starts[text_indices[boundary_indices]]).astype(np.int32),
        count=counts.astype(np.int32),
        periodic=(last_window[:, 1:] == last_window[:, :1]).any(axis=1),
    )
    return as_list_array(
        runs, np.bincount(text_indices[boundary_indices], minlength=len(lengths))
    )


def build_suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the sort order and the longest
    common prefix (LCP) array: the prefix length each sorted suffix shares with its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().astype(np.intp)
    prefixes = prefixes.take(order, axis=0)
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's LCP with the nearest preceding one that has a smaller position.

    Uses vectorized pointer jumping: a suffix whose candidate starts later moves on to that
    candidate's own candidate and keeps the smaller of the two LCP values.
    """
    candidate = np.arange(len(positions)) - 1
    lcp = lcp.copy()
    active = np.flatnonzero(lcp)
    while len(active := active[positions[candidate[active]] > positions[active]]):
        skipped = candidate[active]
        lcp[active] = np.minimum(lcp[active], lcp[skipped])
        candidate[active] = candidate[skipped]
        active = active[lcp[active] > 0]
    return lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each sorted suffix, return the length of its longest prefix that also occurs earlier.

    That prefix is shared with the previous or next suffix in sort order that has a smaller position
    (Crochemore and Ilie, "Computing longest previous factor in linear time", 2008).
    """
    reversed_lcp = np.roll(lcp, -1)[::-1]
    return np.maximum(
        _lcp_with_previous_smaller(positions, lcp),
        _lcp_with_previous_smaller(positions[::-1], reversed_lcp)[::-1],
    )
