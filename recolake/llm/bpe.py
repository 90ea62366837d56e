"""Byte-level BPE with a pretrained vocabulary, using speculative encoding and verification.

Greedy longest matching produces a candidate encoding for each word. It is correct if and only if
every adjacent token pair is the BPE encoding of its own bytes (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Only words that fail this check fall back to standard BPE
merging. Each step is vectorized over the distinct words in a batch.
"""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from recolake.functions.vectors import as_list_array
from recolake.llm.corpus import text_or_empty
from recolake.llm.words import (
    as_binary_array,
    as_struct_array,
    change_mask,
    flatten_bytes,
    list_sums,
    parent_indices,
    concat_ranges,
    slices,
    start_offsets,
    text_udf,
)
from recolake.session import apply_default_settings

# Suffixes that byte-level pre-tokenizers split into separate words, with the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# Approximate size of a text slice. Each distinct word is encoded once per slice.
_SLICE_BYTES = 1 << 20

_NO_MERGE = np.iinfo(np.int32).max


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    code_points = np.arange(0x110000, dtype="<u4")
    characters = pa.array(list(code_points.tobytes().decode("utf-32-le", "replace")))
    class_masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, r"[\t-\r\x85\pZ]"),
    )
    return np.select(
        list(map(np.array, class_masks)), [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype(np.uint8)


def _find_word_starts(
    text: str, is_boundary: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts and the end of the text, given a mask of segment boundaries.

    A word is a contraction, or a run of one character class with an optional leading space. When
    whitespace precedes non-whitespace, its last character joins the next word if it is a space,
    and otherwise becomes a separate word.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    classes = class_table.take(code_points)
    is_start = is_boundary.copy()
    is_last_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
    )
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-2] |= is_last_space
    for match in re.finditer(f"'(?:{'|'.join(CONTRACTIONS)})", text):
        if (
            is_start[match.start()]
            and not is_boundary[match.start() + 1 : match.end()].any()
        ):
            is_start[match.start() + 1], is_start[match.end()] = False, True
    return is_start


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), spec["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


@dataclass(frozen=True)
class _Merges:
    """Merge rules in rank order, plus the rank and input pair of the rule producing each token."""

    pairs: pd.Index
    made: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rules: np.ndarray, vocab_size: int) -> "_Merges":
        left, right, merged = rules.T
        by_token = np.full((3, vocab_size), -1)
        by_token[:, merged] = np.arange(len(merged)), left, right
        rank = by_token[0]
        if (
            len(set(merged)) < len(merged)
            or (np.maximum(rank[left], rank[right]) >= rank[merged]).any()
        ):
            raise ValueError(
                "every token must be made by one rule, after those of its halves"
            )
        return cls(pd.Index(left * vocab_size + right), merged, *by_token)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(left * len(self.rank) + right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs that are the BPE encoding of their own bytes.

        Merges next to the token boundary are undone in reverse order. A pair fails if a rule could
        have merged across the boundary before the undone merge consumed one of its tokens.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE)
        while len(pending):
            crosses_boundary = self.rank_of(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self.rank[left], self.rank[right]) >= 0
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            # When ranks tie, the leftmost merge is applied first.
            left_merged_later = self.rank[left] > self.rank[right]
            rank_limit = np.where(
                left_merged_later, self.rank[left], self.rank[right] + 1
            )
            left = np.where(left_merged_later, self.right[left], left)
            right = np.where(left_merged_later, right, self.left[right])
        return is_compatible

    def apply(self, tokens: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Merge each word's byte tokens by rank; return the token starting at each byte, or -1.

        Each iteration applies a word's lowest-ranked rule to all its matches, from left to right.
        """
        result = tokens.copy()
        positions = np.arange(len(tokens))
        while len(positions):
            tokens = result[positions]
            is_start = change_mask(word_ids)
            ranks = self.rank_of(tokens, np.roll(tokens, -1))
            ranks[np.roll(is_start, -1)] = _NO_MERGE
            min_rank = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            is_active = min_rank != _NO_MERGE
            matches = np.flatnonzero(is_active & (ranks == min_rank))
            overlap_start = np.maximum.accumulate(
                np.where(np.diff(matches, prepend=-2) > 1, matches, 0)
            )
            matches = matches[(matches - overlap_start) % 2 == 0]
            result[positions[matches]], result[positions[matches + 1]] = (
                self.made[ranks[matches]],
                -1,
            )
            is_active[matches + 1] = False
            positions = positions[is_active]
            word_ids = word_ids[is_active]
        return result


@dataclass(frozen=True)
class _Trie:
    """Byte trie rooted at node 0. Edge ``256 * node + byte`` at index ``i`` leads to ``i + 1``."""

    edges: pd.Index
    token: np.ndarray

    @classmethod
    def of(cls, tokens: dict[bytes, int]) -> "_Trie":
        prefixes = sorted(
            {piece[:end] for piece in tokens for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: index for index, prefix in enumerate(prefixes)}
        edges = [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        return cls(
            pd.Index(edges), np.array([tokens.get(prefix, -1) for prefix in prefixes])
        )

    def longest_matches(self, data: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same word."""
        longest = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes, depth = np.zeros(len(data), np.int64), 0
        while len(starts):
            nodes = self.edges.get_indexer(256 * nodes + data[starts + depth]) + 1
            depth += 1
            is_token = self.token[nodes] >= 0
            longest[starts[is_token]] = self.token[nodes[is_token]]
            is_active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts = starts[is_active]
            nodes = nodes[is_active]
        return longest


@dataclass(frozen=True)
class BytePairCodec:
    """BPE codec whose vocabulary is a few megabytes of arrays, serialized with the Spark tasks."""

    spelling: np.ndarray
    lengths: np.ndarray
    byte_tokens: np.ndarray
    specials: dict[str, int]
    merges: _Merges
    trie: _Trie
    kinds: np.ndarray

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "BytePairCodec":
        """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = spec["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        tokens = {
            bytes(map(byte_decoder.get, text)): token for text, token in vocab.items()
        }
        special_tokens = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        id_to_bytes = {token: piece for piece, token in tokens.items()}
        id_to_bytes |= {token: text.encode() for text, token in special_tokens.items()}
        vocab_bytes, lengths = flatten_bytes(
            pa.array([id_to_bytes[token] for token in range(len(id_to_bytes))])
        )
        merge_pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        merges = _Merges.of(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]),
            len(lengths),
        )
        byte_tokens = np.array([tokens[bytes([byte])] for byte in range(256)])

        # A token is only a valid candidate if it is the BPE encoding of its own bytes.
        encoded = merges.apply(byte_tokens[vocab_bytes], parent_indices(lengths))[
            start_offsets(lengths)
        ]
        trie = _Trie.of(
            {piece: token for piece, token in tokens.items() if encoded[token] == token}
        )
        return cls(
            vocab_bytes,
            lengths,
            byte_tokens,
            special_tokens,
            merges,
            trie,
            _build_char_class_table(),
        )

    def speculate(self, data: np.ndarray, word_lengths: np.ndarray) -> np.ndarray:
        """Greedily tokenize concatenated words; return the token starting at each byte, or -1."""
        word_ends = np.repeat(np.cumsum(word_lengths), word_lengths)
        longest = self.trie.longest_matches(data, word_ends)
        # Follow the longest matches from the start of each word using pointer doubling.
        jumps = np.arange(len(data)) + self.lengths[longest]
        jumps = np.append(np.where(jumps < word_ends, jumps, len(data)), len(data))
        token_starts = start_offsets(word_lengths)
        while len(next_starts := jumps[token_starts][jumps[token_starts] < len(data)]):
            token_starts = np.append(token_starts, next_starts)
            jumps = jumps[jumps]
        candidates = np.full(len(data), -1)
        candidates[token_starts] = longest[token_starts]
        return candidates

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words; return the flattened token ids and the token count per word."""
        data, word_lengths = flatten_bytes(words)
        word_ids = parent_indices(word_lengths)
        token_at_byte = self.speculate(data, word_lengths)
        tokens = token_at_byte[token_at_byte >= 0]
        token_word_ids = word_ids[token_at_byte >= 0]
        pair_idx = np.flatnonzero(token_word_ids[1:] == token_word_ids[:-1])
        failed = np.zeros(len(word_lengths), bool)
        failed[
            token_word_ids[
                pair_idx[
                    ~self.merges.compatible(tokens[pair_idx], tokens[pair_idx + 1])
                ]
            ]
        ] = True
        fallback_mask = failed[word_ids]
        token_at_byte[fallback_mask] = self.merges.apply(
            self.byte_tokens[data[fallback_mask]], word_ids[fallback_mask]
        )
        for text, token in self.specials.items():
            if (word_id := words.index(text).as_py()) >= 0:
                token_at_byte[word_ids == word_id] = [token] + [-1] * (
                    word_lengths[word_id] - 1
                )
        return token_at_byte[token_at_byte >= 0].astype(np.int32), list_sums(
            token_at_byte >= 0, word_lengths
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts; return the flattened words and the word count per text.

        A special token is always a separate word, wherever it appears.
        """
        text = "".join(texts.to_pylist())
        offsets = np.append(0, np.cumsum(pc.utf8_length(texts)))
        is_boundary, in_special = np.zeros((2, len(text) + 1), bool)
        is_boundary[offsets] = True
        specials_by_length = sorted(self.specials, key=len, reverse=True)
        special_regex = re.compile(
            "|".join(map(re.escape, specials_by_length)) or "(?!)"
        )
        for text_start, text_end in pairwise(offsets):
            for start, end in map(
                re.Match.span, special_regex.finditer(text, text_start, text_end)
            ):
                is_boundary[[start, end]] = in_special[start + 1 : end] = True
        word_starts = np.flatnonzero(
            _find_word_starts(text, is_boundary, self.kinds) & ~in_special
        )

        data = flatten_bytes(texts)[0]
        char_byte_offsets = np.flatnonzero(np.append(data >> 6 != 0b10, True))
        words = as_binary_array(data, np.diff(char_byte_offsets[word_starts]))
        return words, np.diff(np.searchsorted(word_starts, offsets))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, words_per_text = self.split(texts)
        dict_encoded = words.dictionary_encode()
        tokens, counts = self.encode_words(dict_encoded.dictionary)
        word_ids = dict_encoded.indices.to_numpy()
        tokens_per_text = list_sums(counts[word_ids], words_per_text)
        return as_list_array(
            tokens[concat_ranges(start_offsets(counts)[word_ids], counts[word_ids])],
            tokens_per_text,
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        tokens = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (tokens >= 0) & (tokens < len(self.lengths))
        lengths = self.lengths.take(tokens, mode="clip") * in_vocab
        data = self.spelling[
            concat_ranges(
                start_offsets(self.lengths).take(tokens, mode="clip"), lengths
            )
        ]
        bytes_per_text = list_sums(
            lengths, token_ids.value_lengths().fill_null(0).to_numpy()
        )
        byte_strings = as_binary_array(data, bytes_per_text).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a ``token_ids`` column without a shuffle. Null text produces an empty list."""
    apply_default_settings(docs.sparkSession)
    # Mark as nondeterministic, or Spark re-encodes the text for each Python UDF that reads the ids.
    encode_udf = text_udf(codec.encode, "array<int>", _SLICE_BYTES).asNondeterministic()
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column. A null list produces an empty string."""

    @arrow_udf("string")
    def decode(token_ids: pa.Array) -> pa.Array:
        chunks = slices(token_ids.value_lengths().fill_null(0).to_numpy(), 1 << 16)
        return pa.concat_arrays([codec.decode(token_ids[chunk]) for chunk in chunks])

    apply_default_settings(docs.sparkSession)
    return docs.withColumn("decoded_text", decode("token_ids"))


def round_trip(
    docs: DataFrame, codec: BytePairCodec, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``decoded_text`` columns, computing both in one Python worker.

    If ``packed`` is true, the ids are stored as little-endian uint32 bytes, the training format.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        decoded = codec.decode(ids)
        if packed:
            ids = as_binary_array(
                ids.flatten().to_numpy().astype("<u4"), ids.value_lengths().to_numpy()
            )
        return as_struct_array(token_ids=ids, decoded_text=decoded)

    apply_default_settings(docs.sparkSession)
    schema = f"token_ids {'binary' if packed else 'array<int>'}, decoded_text string"
    result_struct = text_udf(encode_and_decode, schema, _SLICE_BYTES)(text_or_empty())
    return docs.withColumns(
        {name: result_struct[name] for name in ("token_ids", "decoded_text")}
    )
