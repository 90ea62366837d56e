"""Detect benchmark contamination: documents containing a verbatim or paraphrased benchmark item.

Candidates come from two searches: document passages are matched to benchmark passages by cosine
similarity in a shared latent semantic space, and word n-grams are matched to benchmark n-grams by
hash. Each candidate is then verified by matching the item's words, in order, in the nearby text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from recolake.functions.vectors import positions_within_lists
from recolake.llm.corpus import annotate, with_doc_key, text_or_empty
from recolake.llm.latent_space import (
    PASSAGE_WORDS,
    PASSAGES_PER_PACK,
    STRIDE,
    NUM_TERM_BUCKETS,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from recolake.llm.words import (
    GOLDEN_RATIO,
    Words,
    change_mask,
    parent_indices,
    concat_ranges,
    slices,
    start_offsets,
    text_udf,
)
from recolake.sources.scratch import scratch_tables, stage

_LEAKS_SCHEMA = "array<struct<overlap:double,answer_found:boolean,item_id:bigint>>"
_LEAK_ARROW_TYPE = pa.struct(
    {"overlap": pa.float64(), "answer_found": pa.bool_(), "item_id": pa.int64()}
)

# Approximate number of passage pairs per cosine similarity batch.
_PAIRS_PER_BATCH = 1 << 13
# Per-item overhead, in equivalent bytes of text: even the shortest item needs a vector.
_BYTES_PER_ITEM = 64


@dataclass(frozen=True)
class LeakSettings:
    """Settings for candidate retrieval and verification.

    The latent space has ``rank`` dimensions over at most ``max_terms`` terms. It is fitted on the
    full benchmark and the full corpus, weighted equally, with each task multiplying
    ``fit_passages`` corpus passages at a time. A benchmark passage is added to the posting lists
    of its rarest terms, enough of them to cover ``cell_share`` of its weight. A corpus passage
    probes the posting lists of all its terms.

    Every task holds the index, which is about twelve times the size of the benchmark text. To
    bound memory, the corpus is scanned once per ``block_bytes`` of benchmark text. This does not
    affect the results.

    An item's *overlap* is the IDF-weighted fraction of its words in its longest common subsequence
    with the text around a candidate. An item counts as leaked if its overlap reaches
    ``min_overlap`` (``min_overlap_with_answer`` when its answer is also present), or if
    ``min_run_words`` consecutive words match. Items shorter than ``min_item_words`` are prone to
    false positives, so they must appear verbatim and in full. A single-word item must match the
    entire text.
    """

    rank: int = 128
    max_terms: int = 1 << 15
    cell_share: float = 0.6
    block_bytes: int = 1 << 24
    fit_passages: int = PASSAGES_PER_PACK
    min_cosine: float = 0.25
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run_words: int = 13
    min_item_words: int = 8


def weighted_lcs_ratio(
    words: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the fraction of total weight in the max-weight common subsequence with ``text``."""
    dp = np.zeros(len(text) + 1)
    in_text = np.isin(words, text)
    for word, weight in zip(words[in_text], weights[in_text]):
        dp[1:] = np.maximum.accumulate(
            np.maximum(dp[1:], dp[:-1] + (text == word) * weight)
        )
    return round(dp[-1] / weights.sum(dtype=float), 9) if len(words) else 0.0


def _has_common_ngram(words: list[int], text: list[int], n: int) -> bool:
    item_ngrams, text_ngrams = (
        {*zip(*(seq[i:] for i in range(n)))} for seq in (words, text)
    )
    return not item_ngrams.isdisjoint(text_ngrams)


def _split_by_text(words: np.ndarray, word_counts: np.ndarray) -> list[np.ndarray]:
    return np.split(words, np.cumsum(word_counts))[:-1]


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every word n-gram, ordered by start position."""
    hashes = words[: max(len(words) - n + 1, 0)].copy()
    for offset in range(1, n):
        hashes *= GOLDEN_RATIO
        hashes += words[offset:][: len(hashes)]
    return hashes


@dataclass(frozen=True)
class RunIndex:
    """Index of benchmark n-grams: sorted ``hashes``, each with its ``item`` and ``start`` offset.

    ``occupied`` is a prefilter on the low bits of a hash, used to skip lookups that cannot match.
    """

    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, items: Passages, ngram_size: int) -> "RunIndex":
        """Index each item's distinct n-grams. An item shorter than ``ngram_size`` is one n-gram."""
        ngram_lengths = np.minimum(items.per_text, ngram_size)
        counts = (items.per_text - ngram_lengths + 1) * (ngram_lengths > 0)
        item = parent_indices(counts)
        start = positions_within_lists(counts)
        positions = start_offsets(items.per_text)[item] + start
        hashes = np.zeros(len(item), np.uint64)
        lengths = np.unique(ngram_lengths[item]).tolist()
        for length in lengths:
            mask = ngram_lengths[item] == length
            hashes[mask] = _ngram_hashes(items.words, length)[positions[mask]]
        order = np.argsort(hashes, kind="stable")
        order = order[change_mask(hashes[order], item[order])]
        occupied = np.zeros(4 << len(order).bit_length(), bool)
        occupied[hashes % len(occupied)] = True
        item = item[order].astype(np.int32)
        start = start[order].astype(np.int32)
        return cls(lengths, occupied, hashes[order], item, start)

    def hits(self, texts: Passages) -> set[tuple[int, int, int]]:
        """Return n-gram matches as (text, item, word offset at which the item would start)."""
        text_offsets = start_offsets(texts.per_text)
        matches = {}
        for length in self.lengths:
            hashes = _ngram_hashes(texts.words, length)
            positions = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & len(self.occupied) - 1]
            )
            low, high = (
                self.hashes.searchsorted(hashes[positions], side)
                for side in ("left", "right")
            )
            entries, positions = concat_ranges(low, high - low), np.repeat(
                positions, high - low
            )
            text = np.searchsorted(text_offsets, positions, "right") - 1
            in_bounds = positions - text_offsets[text] + length <= texts.per_text[text]
            start = positions - text_offsets[text] - self.start[entries]
            text = text[in_bounds]
            item = self.item[entries][in_bounds]
            start = start[in_bounds]
            # Keep one hit per stride, since its verification window covers the others.
            matches.update(
                zip(zip(text, item, start // STRIDE), zip(text, item, start))
            )
        return set(matches.values())


@dataclass(frozen=True)
class BenchmarkIndex:
    """Search index over benchmark items, with latent passage vectors and an n-gram index.

    The posting list of term ``t`` holds passages ``filed[cell_starts[t] : cell_starts[t + 1]]``.
    """

    settings: LeakSettings
    space: LatentSpace
    item_ids: list[int | None]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    passages: Passages
    passage_vectors: np.ndarray
    cell_starts: np.ndarray
    filed: np.ndarray
    runs: RunIndex

    @classmethod
    def of(
        cls, block: DataFrame, space: LatentSpace, settings: LeakSettings
    ) -> "BenchmarkIndex":
        """Build an index from a block with ``item_id``, ``text`` and ``answer`` columns."""
        table = block.toArrow()
        passages = Passages.of(table["text"].combine_chunks())
        vectors = space.vectors(passages.terms)
        # Scale so that an exact copy of a passage scores 1, however much the projection loses.
        vectors /= np.maximum(np.square(vectors).sum(axis=1, keepdims=True), 1e-6)

        terms = space.rarest(passages.terms, settings.cell_share)
        postings = np.nonzero(terms)[0]
        terms = terms[terms > 0]
        offsets = np.append(
            0, np.cumsum(np.bincount(terms, minlength=NUM_TERM_BUCKETS))
        ).astype(np.int32)
        postings = postings[np.argsort(terms, kind="stable")]

        items = _split_by_text(passages.words, passages.per_text)
        answer_words = Words.without_punctuation(table["answer"].combine_chunks())
        answers = [
            answer if len(answer) else item[-ceil(len(item) / 4) :]
            for item, answer in zip(
                items, _split_by_text(answer_words.hashes(), answer_words.per_text)
            )
        ]
        ids = table["item_id"].to_pylist()
        ngram_index = RunIndex.of(passages, settings.min_run_words)
        return cls(
            settings,
            space,
            ids,
            items,
            answers,
            passages,
            vectors,
            offsets,
            postings,
            ngram_index,
        )

    def probed(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe the posting lists and yield batches of distinct (query, indexed) passage pairs."""
        starts = self.cell_starts.take(passages.terms)
        sizes = self.cell_starts.take(passages.terms + 1) - starts
        hit_counts = sizes.sum(axis=1)
        num_indexed = max(len(self.passage_vectors), 1)
        for rows in slices(hit_counts, _PAIRS_PER_BATCH):
            match_idx = self.filed[
                concat_ranges(starts[rows].ravel(), sizes[rows].ravel())
            ]
            query_idx = rows.start + parent_indices(hit_counts[rows])
            yield np.divmod(np.unique(query_idx * num_indexed + match_idx), num_indexed)

    def candidates(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, indexed) passage pairs, filtered by latent then exact TF-IDF cosine."""
        min_cosine = self.settings.min_cosine
        pair_batches = [np.zeros((2, 0), np.int64)]
        for query_idx, match_idx in self.probed(passages):
            unique_queries, inverse = np.unique(query_idx, return_inverse=True)
            vectors = self.space.vectors(passages.terms[unique_queries])[inverse]
            is_similar = (
                np.einsum("pr,pr->p", vectors, self.passage_vectors[match_idx])
                >= min_cosine
            )
            query_idx, match_idx = pairs = np.array(
                [query_idx[is_similar], match_idx[is_similar]]
            )
            cosines = self.space.tf_idf.cosines(
                passages.terms[query_idx], self.passages.terms[match_idx]
            )
            pair_batches.append(pairs[:, cosines >= min_cosine])
        return tuple(np.hstack(pair_batches))

    def _check(
        self, item: int, text: np.ndarray, start: int
    ) -> Iterator[tuple[float, bool]]:
        """Yield ``(overlap, answer_found)`` if the item has leaked near ``start``."""
        words = self.items[item]
        answer = self.answers[item]
        settings = self.settings
        if len(words) == 1 and len(text) > 1:
            return
        margin = PASSAGE_WORDS + len(words) // 4
        window = text[
            max(start - margin, 0) : max(start + len(words) + len(answer) + margin, 0)
        ]
        overlap, answer_overlap = (
            weighted_lcs_ratio(tokens, self.space.tf_idf.weigh(tokens), window)
            for tokens in (words, answer)
        )
        answer_found = bool(answer_overlap >= settings.min_overlap)
        threshold = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        is_fuzzy_match = len(words) >= settings.min_item_words and overlap >= threshold
        ngram_size = min(len(words), settings.min_run_words)
        if is_fuzzy_match or _has_common_ngram(
            words.tolist(), window.tolist(), ngram_size
        ):
            yield overlap, answer_found

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best match for each leaked item in each text."""
        passages = Passages.of(texts)
        query_idx, match_idx = self.candidates(passages)
        item_starts = passages.start[query_idx] - self.passages.start[match_idx]
        semantic_hits = set(
            zip(passages.text[query_idx], self.passages.text[match_idx], item_starts)
        )
        text_offsets = start_offsets(passages.per_text)
        matches = [{} for _ in range(len(texts))]
        for text, item, start in semantic_hits | self.runs.hits(passages):
            words = passages.words[text_offsets[text] :][: passages.per_text[text]]
            for match in self._check(item, words, start):
                matches[text][item] = max(matches[text].get(item, match), match)
        leaks = [
            [(*best, self.item_ids[item]) for item, best in by_item.items()]
            for by_item in matches
        ]
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    item_id = col("item_id").cast("bigint")
    return benchmark.select(
        item_id, text_or_empty().alias("text"), answer.alias("answer")
    ).distinct()


def _split_into_broadcast_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks small enough to broadcast."""
    total_bytes = F.sum(octet_length("text") + octet_length("answer") + _BYTES_PER_ITEM)
    num_blocks = ceil(items.agg(zeroifnull(total_bytes)).first()[0] / block_bytes)
    return [
        items.filter(pmod(xxhash64("*"), lit(num_blocks)) == i)
        for i in range(num_blocks)
    ]


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Search all documents for the items (``item_id``, ``text``) of a benchmark.

    Case and punctuation are ignored. An item's answer comes from the ``answer`` column, falling
    back to the last quarter of its text. Null and duplicate items do not affect the result.

    Adds ``contaminated`` and ``n_items``, plus the ``item_id``, ``overlap`` and ``answer_found``
    of the item with the highest overlap (equal matches resolve to the highest id). Clean documents
    have a null ``item_id`` and zero overlap.
    """
    spark = docs.sparkSession
    keyed_docs = with_doc_key(docs)
    with scratch_tables(spark) as materialize:
        items = materialize(_distinct_items(benchmark))
        space = fit_latent_space(
            keyed_docs, items, settings.rank, settings.max_terms, settings.fit_passages
        )
        leak_dfs = [
            keyed_docs.limit(0).select("doc", inline(lit(None).cast(_LEAKS_SCHEMA)))
        ]
        for block in _split_into_broadcast_blocks(items, settings.block_bytes):
            search_udf = text_udf(
                BenchmarkIndex.of(block, space, settings).leaks, _LEAKS_SCHEMA
            )
            leak_dfs.append(
                materialize(keyed_docs.select("doc", inline(search_udf("text"))))
            )
        best_match = F.max(struct("overlap", "answer_found", "item_id"))
        leaks_by_doc = stage(
            reduce(DataFrame.union, leak_dfs)
            .groupBy("doc")
            .agg(
                count_distinct(struct("item_id")).alias("n_items"),
                best_match.alias("best"),
            )
        )
    output_columns = {
        "contaminated": col("best").isNotNull(),
        "n_items": zeroifnull("n_items"),
        "item_id": col("best.item_id"),
        "overlap": zeroifnull("best.overlap"),
        "answer_found": coalesce("best.answer_found", lit(False)),
    }
    return annotate(docs, leaks_by_doc, output_columns)
