"""Vectorised segmentation of text batches into paragraphs, lines or sentences."""

from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recolake.functions.vectors import as_list_array, positions_within_lists
from recolake.llm.words import (
    GOLDEN_RATIO,
    Words,
    as_struct_array,
    flatten_bytes,
    list_sums,
    mix64,
    uint64_windows,
    parent_indices,
    start_offsets,
)

# Minimum number of line feeds after a word needed to end each unit type.
MIN_LINE_FEEDS = {"paragraph": 2, "line": 1, "sentence": 1}

# A sentence also ends at a terminator followed by up to three bytes (e.g. quotes) and whitespace.
# Full-width terminators, used by scripts without spaces, end a sentence at any position.
_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSER = ~np.isin(np.arange(256), list(f"{ascii_lowercase}{digits} ".encode()))
_FULLWIDTH_TERMINATORS = [int.from_bytes(char.encode(), "little") for char in "。！？"]

UNITS_SCHEMA = """array<struct<
    position:int, start:int, end:int, word_start:int, word_end:int,
    digest:bigint, check:bigint, before:int, after:int>>"""


def _tokenize(lowercased: pa.Array, text_starts: np.ndarray) -> Words:
    """Split texts into words on whitespace and after every full-width terminator."""
    words = Words.between_spaces(lowercased)
    lead_offsets = np.flatnonzero(words.data >= 0xE3)
    splits = (
        lead_offsets[
            np.isin(
                uint64_windows(words.data)[lead_offsets] & 0xFFFFFF,
                _FULLWIDTH_TERMINATORS,
            )
        ]
        + 3
    )
    if not len(splits := splits[words.data[splits] != ord(" ")]):
        return words
    starts = np.union1d(words.starts, splits)
    ends = np.union1d(words.starts + words.lengths, splits)
    per_text = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
    return Words(words.data, starts, ends - starts, per_text)


def _sentence_end_mask(words: Words) -> np.ndarray:
    ends = words.starts + words.lengths
    is_sentence_end = np.zeros(len(ends), bool)
    candidates = np.arange(len(ends))
    for lookback in range(1, 5):
        candidates = candidates[_IS_CLOSER[words.data[ends[candidates] - lookback]]]
        is_sentence_end[candidates] |= _IS_TERMINATOR[
            words.data[ends[candidates] - lookback]
        ]
        if lookback == 3:
            last_bytes = (
                uint64_windows(words.data)[ends[candidates] - lookback] & 0xFFFFFF
            )
            is_sentence_end[candidates] |= np.isin(last_bytes, _FULLWIDTH_TERMINATORS)
    return is_sentence_end


@dataclass(frozen=True)
class Units:
    """A segmented text batch: ``per_text`` counts units per text, and ``sizes`` words per unit.

    ``starts`` and ``ends`` are code point offsets. Units include their trailing whitespace, so
    concatenating them exactly reproduces any text that has at least one word.
    """

    words: Words
    per_text: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, unit: str) -> "Units":
        # Arrow lowercases code points one-to-one, so code point offsets are preserved.
        data, text_sizes = flatten_bytes(lowercased := pc.utf8_lower(texts))
        words = _tokenize(lowercased, text_starts := start_offsets(text_sizes + 1))
        newlines = np.flatnonzero(data == ord("\n"))
        newlines += np.searchsorted(np.cumsum(text_sizes), newlines, "right")
        newlines_before = np.bincount(
            np.searchsorted(words.starts, newlines), minlength=len(words.starts) + 1
        )
        is_start = newlines_before >= MIN_LINE_FEEDS[unit]
        is_start[start_offsets(words.per_text)] = True
        if unit == "sentence":
            is_start[1:] |= _sentence_end_mask(words)
        first_words = np.flatnonzero(is_start[:-1])
        per_text = list_sums(is_start[:-1], words.per_text)

        continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
        text_idx = parent_indices(per_text)
        byte_offsets = words.starts[first_words], text_starts
        unit_offsets, text_offsets = (
            offsets - continuation_bytes.searchsorted(offsets)
            for offsets in byte_offsets
        )
        starts = (unit_offsets - text_offsets[text_idx]) * (
            positions_within_lists(per_text) > 0
        )
        next_starts = np.roll(starts, -1)
        ends = np.where(
            next_starts > 0, next_starts, pc.utf8_length(texts).to_numpy()[text_idx]
        )
        return cls(
            words,
            per_text,
            np.diff(first_words, append=len(words.starts)),
            starts,
            ends,
        )

    def hashed(self) -> pa.Array:
        """Return each text's units as ``UNITS_SCHEMA``, with a 128-bit hash of the lowercase words.

        ``before`` and ``after`` are 32-bit hashes of a unit's adjacent words, or null if absent.
        """
        hashes = self.words.hashes()
        first_words = start_offsets(self.sizes)
        positional_hashes = mix64(
            hashes + positions_within_lists(self.sizes).view(np.uint64) * GOLDEN_RATIO
        )
        position = positions_within_lists(self.per_text)
        text_idx = parent_indices(self.per_text)
        word_start = first_words - start_offsets(self.words.per_text)[text_idx]
        offset_fields = {"position": position, "start": self.starts, "end": self.ends}
        offset_fields |= {"word_start": word_start, "word_end": word_start + self.sizes}

        def get_word_hashes(
            word_indices: np.ndarray, null_mask: np.ndarray
        ) -> pa.Array:
            return pa.array(
                hashes.take(word_indices, mode="clip").astype(np.int32), mask=null_mask
            )

        units = as_struct_array(
            **{name: values.astype(np.int32) for name, values in offset_fields.items()},
            digest=list_sums(positional_hashes, self.sizes).view(np.int64),
            check=list_sums(positional_hashes * hashes, self.sizes).view(np.int64),
            before=get_word_hashes(first_words - 1, position == 0),
            after=get_word_hashes(
                first_words + self.sizes, position == self.per_text[text_idx] - 1
            ),
        )
        return as_list_array(units, self.per_text)


def extract_units_at(texts: pa.Array, positions: pa.Array, unit: str) -> pa.Array:
    """Return the original text of the units at the given positions in each text."""
    units, extracted = Units.of(texts, unit), []
    for text, offset, unit_positions in zip(
        texts.to_pylist(), start_offsets(units.per_text), positions
    ):
        indices = offset + unit_positions.values.to_numpy()
        extracted.append(
            [
                text[start:end]
                for start, end in zip(units.starts[indices], units.ends[indices])
            ]
        )
    return pa.array(extracted, pa.list_(pa.string()))
