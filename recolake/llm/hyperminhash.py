"""Compute shingle sets and HyperMinHash sketches for batches of texts within a task.

A sketch partitions a set's hashes into buckets and stores each bucket's minimum as a compact
float: its leading zero count and the bits that follow (Yu and Weber, "HyperMinHash: MinHash in
LogLog space", 2020).
"""

import numpy as np
import pyarrow as pa

from recolake.llm.words import (
    GOLDEN_RATIO,
    Words,
    change_mask,
    flatten_bytes,
    mix64,
    parent_indices,
    concat_ranges,
    start_offsets,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 31
# Registers are 16 bits wide. The top bit flags an empty bucket filled with another bucket's value.
BORROWED_FLAG = 1 << 15

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 1e-5
# Number of standard errors an estimate must fall below the threshold for a pair to be pruned.
ESTIMATE_MARGIN = 5


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes, and the shingle count per text.

    A text shorter than ``shingle_size`` words has one shingle, and a text without words has none.
    """
    words = Words.between_spaces(texts)
    starts = start_offsets(words.per_text + shingle_size)
    padded = np.zeros((words.per_text + shingle_size).sum() + shingle_size, np.uint64)
    padded[concat_ranges(starts, words.per_text)] = words.hashes()
    hashes = padded[:-shingle_size].copy()
    for offset in range(1, shingle_size):
        hashes = hashes * GOLDEN_RATIO + padded[offset : offset - shingle_size]

    counts = np.maximum(words.per_text - shingle_size + 1, np.sign(words.per_text))
    shingles = mix64(hashes[concat_ranges(starts, counts)])
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    text_idx = parent_indices(counts)
    is_first = change_mask(text_idx, shingles)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(counts))


def sketch(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of ``BUCKETS`` registers for each sorted shingle set."""
    set_idx = parent_indices(sizes)
    buckets = (shingles >> (64 - BUCKET_BITS)).astype(np.intp)
    is_bucket_min = change_mask(set_idx, buckets)
    fractions = ((shingles[is_bucket_min] << BUCKET_BITS) >> 11) / 2.0**53
    mantissas, exponents = np.frexp(np.maximum(fractions, 2.0 ** -(MAX_ZEROS + 1)))
    bits = ((2 * mantissas - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(sizes), BUCKETS), BORROWED_FLAG, np.uint16)
    registers[set_idx[is_bucket_min], buckets[is_bucket_min]] = (
        -exponents << MANTISSA_BITS
    ) | bits
    _fill_empty_buckets(registers, sizes > 0)
    return registers


def _fill_empty_buckets(registers: np.ndarray, has_shingles: np.ndarray) -> None:
    """Fill each empty bucket from the first non-empty one in its own fixed random probe order.

    Otherwise all short texts would collide on their empty bands (Shrivastava, "Optimal
    densification for fast and accurate minwise hashing", 2017).
    """
    sort_keys = mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    rows, buckets = np.nonzero((registers == BORROWED_FLAG) & has_shingles[:, None])
    for source_buckets in np.argsort(
        sort_keys.astype(np.uint16), axis=1, kind="stable"
    ).T:
        if not len(rows):
            break
        source_values = registers[rows, source_buckets[buckets]]
        has_value = source_values < BORROWED_FLAG
        registers[rows[has_value], buckets[has_value]] = (
            source_values[has_value] | BORROWED_FLAG
        )
        rows = rows[~has_value]
        buckets = buckets[~has_value]


def as_registers(sketches: pa.Array) -> np.ndarray:
    """Deserialize binary sketches into a matrix of registers."""
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, BUCKETS)


def band_width(threshold: float) -> int:
    """Return the largest LSH band width, in registers, that meets ``MAX_FALSE_NEGATIVE_RATE``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        width
        for width in widths
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(valid_widths, default=1)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall into the same equal-width bin between consecutive powers of two.
    """
    left = left_sizes / BUCKETS
    right = right_sizes / BUCKETS
    bounds = 0.5 ** np.arange(MAX_ZEROS + 2)
    interval_probs = np.diff(np.exp(-np.multiply.outer(left + right, bounds)))
    return (
        BUCKETS
        * left
        * right
        / (left + right)
        * (interval_probs @ bounds[1:])
        / 2**MANTISSA_BITS
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's collision-corrected Jaccard estimate and the number of buckets used."""
    is_filled = (left & right) < BORROWED_FLAG
    num_matches = np.count_nonzero((left == right) & is_filled, axis=-1)
    num_filled = np.count_nonzero(is_filled, axis=-1)
    return (
        num_matches - expected_collisions(left_sizes, right_sizes)
    ) / num_filled, num_filled


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that cannot be pruned by sketch and need an exact comparison."""
    estimate, num_filled = estimate_jaccard(left, left_sizes, right, right_sizes)
    margin = (
        ESTIMATE_MARGIN * np.sqrt(threshold * (1 - threshold) / num_filled)
        + 1 / num_filled
    )
    return estimate >= threshold - margin
