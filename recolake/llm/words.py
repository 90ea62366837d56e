"""Splitting and hashing whole batches of texts inside tasks, without a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from recolake.functions.vectors import positions_within_lists

# Texts are worked on in slices of about this many bytes, whose arrays stay in the CPU's caches.
SLICE_BYTES = 1 << 19

# The spaces, quotes, dashes and stops of Latin-1, general and CJK punctuation.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive lists of these lengths begins."""
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For consecutive lists of these lengths, the list that each element is in."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all the given ranges, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive lists; 0 for an empty one."""
    sums = np.zeros(len(lengths), np.int64 if values.dtype == bool else values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, start_offsets(lengths)[filled], dtype=sums.dtype
    )
    return sums


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows are the first, or differ from the row before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, one after another, and their lengths."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def as_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive lists of numbers, each into the bytes of one binary value."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as numbers; zeros follow the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts, as ranges of their folded bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array, spaces: str = whitespace) -> "Words":
        """Runs of anything but the ASCII characters in ``spaces``, with A-Z in lower case."""
        data, sizes = flatten_bytes(texts)
        folding = bytes.maketrans(
            (ascii_uppercase + spaces).encode(),
            (ascii_lowercase + " " * len(spaces)).encode(),
        )
        parted = b" ".join([*np.split(data, np.cumsum(sizes))])
        data = np.frombuffer(parted.translate(folding), np.uint8)
        edges = np.flatnonzero(np.diff(data != ord(" "), prepend=False))
        starts = edges[::2].copy()
        per_text = np.diff(np.searchsorted(starts, np.cumsum(sizes + 1)), prepend=0)
        return cls(data, starts, edges[1::2] - starts, per_text)

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Runs of anything but white space and punctuation, all in lower case."""
        plain = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        return cls.between_spaces(plain, whitespace + punctuation)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its first bytes."""
        lengths = np.minimum(self.lengths, max_bytes) if max_bytes else self.lengths
        eight = uint64_windows(self.data)

        def pieces(starts: np.ndarray, left: np.ndarray) -> np.ndarray:
            content = eight[starts] & _LOW_BYTE_MASKS.take(left, mode="clip")
            return mix64(content + left.astype(np.uint64) * GOLDEN_RATIO)

        hashes = pieces(self.starts, lengths)
        long = np.flatnonzero(lengths > 8)
        more = (lengths[long] - 1) // 8
        word = np.repeat(long, more)
        skipped = 8 * positions_within_lists(more) + 8
        hashes[long] += list_sums(
            pieces(self.starts[word] + skipped, lengths[word] - skipped), more
        )
        return hashes


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into runs that exceed ``limit`` by one row at most."""
    cuts = np.flatnonzero(change_mask(start_offsets(sizes) // limit))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(sizes)]))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts. Empty texts count too, as each has a result."""
    # A worker serves many tasks, and Arrow would keep the most memory that any batch ever needed.
    pa.default_memory_pool().release_unused()
    return (
        texts[rows] for rows in slices(pc.binary_length(texts).to_numpy() + 64, limit)
    )


def text_udf(
    function: Callable[[pa.Array], pa.Array],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to bounded slices of texts without nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(part) for part in iter_text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply, returns)


def as_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long columns as one column of structs."""
    return pa.record_batch(fields).to_struct_array()
