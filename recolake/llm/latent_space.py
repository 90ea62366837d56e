"""Latent semantic analysis using a distributed randomised SVD of the passage TF-IDF matrix."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from recolake.functions.vectors import as_list_array, as_matrix, positions_within_lists
from recolake.llm.words import (
    SLICE_BYTES,
    Words,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    slices,
    start_offsets,
)
from recolake.sources.scratch import briefly_staged

# Number of hash buckets for words. Term 0 is reserved for padding and has zero weight.
NUM_TERM_BUCKETS = 1 << 20
PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
PASSAGES_PER_PACK = 4096

# Each task's partial sum is split into chunks of this many values, which are reduced in parallel.
_CHUNK_SIZE = 1 << 14
_OVERSAMPLING = 16

# Number of vectors to gather and sum at a time, sized to fit in the CPU cache.
_ROWS_PER_BATCH = 768

# Packed sparse rows: each passage's column indices, nonzero count and Gram matrix scale factor.
_PACKED_DTYPES = {"columns": np.int32, "lengths": np.uint8, "factors": np.float32}


def _to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return np.maximum(word_hashes % NUM_TERM_BUCKETS, 1).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages with 50% overlap over a batch of texts.

    Passage ``i`` starts at word ``start[i]`` of text ``text[i]``, and ``terms[i]`` holds its distinct
    terms. ``words`` holds the word hashes of all texts, and ``per_text`` each text's word count.
    """

    words: np.ndarray
    per_text: np.ndarray
    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        tokens = Words.without_punctuation(texts)
        word_hashes = tokens.hashes()
        word_counts = tokens.per_text
        passage_counts = np.maximum((word_counts - 1) // STRIDE, np.sign(word_counts))
        text_indices = parent_indices(passage_counts)
        starts = STRIDE * positions_within_lists(passage_counts)
        text_starts = start_offsets(word_counts + PASSAGE_WORDS)
        padded = np.zeros(
            len(word_hashes) + PASSAGE_WORDS * (len(word_counts) + 1), np.int32
        )
        padded[concat_ranges(text_starts, word_counts)] = _to_term_ids(word_hashes)
        terms = np.sort(
            sliding_window_view(padded, PASSAGE_WORDS)[
                text_starts[text_indices] + starts
            ]
        )
        terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
        return cls(word_hashes, word_counts, text_indices, starts, terms)


@dataclass(frozen=True)
class TfIdf:
    """L2-normalised TF-IDF with binary term frequencies, restricted to a vocabulary.

    ``column`` maps each term to its column (0 if out of vocabulary); ``weights`` is the IDF per column.
    """

    idf: np.ndarray
    column: np.ndarray
    weights: np.ndarray

    @classmethod
    def on_terms(cls, idf: np.ndarray, terms: np.ndarray) -> "TfIdf":
        vocabulary = np.union1d(terms, [0])
        term_to_column = np.zeros(NUM_TERM_BUCKETS, np.int32)
        term_to_column[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, term_to_column, idf[vocabulary])

    def weigh(self, word_hashes: np.ndarray) -> np.ndarray:
        """Look up the IDF of each hashed word."""
        return self.idf[_to_term_ids(word_hashes)]

    def rows(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's column indices and its inverse L2 norm over all its terms."""
        return self.column.take(terms), self._squares(terms) ** -0.5

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each pair of passages over all their terms."""
        combined = np.sort(np.hstack([left, right]))
        shared = combined[:, 1:] * (combined[:, 1:] == combined[:, :-1])
        return self._squares(shared) / np.sqrt(
            self._squares(left) * self._squares(right)
        )

    def _squares(self, terms: np.ndarray) -> np.ndarray:
        weights = self.idf.take(terms)
        return np.einsum("pt,pt->p", weights, weights)


def sum_embeddings(embeddings: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the embeddings selected by each row of ``indices``."""
    sums = np.zeros((len(indices), embeddings.shape[1]), embeddings.dtype)
    for term_indices in indices.T:
        sums += embeddings.take(term_indices, axis=0)
    return sums


def _sum_ragged_embeddings(
    embeddings: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Like ``sum_embeddings``, for flattened variable-length lists. Embedding 0 must be all zeros."""
    sums = np.zeros((len(lengths), embeddings.shape[1]), embeddings.dtype)
    starts = start_offsets(lengths)
    order = np.argsort(-lengths, kind="stable")
    n_processed = 0
    n_nonempty = np.count_nonzero(lengths)
    while n_processed < n_nonempty:
        positions = np.arange(lengths[order[n_processed]])[:, None]
        batch_rows = order[
            n_processed : min(
                n_processed + _ROWS_PER_BATCH // len(positions) + 1, n_nonempty
            )
        ]
        padded = indices.take(starts[batch_rows] + positions, mode="clip") * (
            positions < lengths[batch_rows]
        )
        sums[batch_rows] = embeddings.take(padded, axis=0).sum(axis=0)
        n_processed += len(batch_rows)
    return sums


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for rows in slices(flatten_bytes(batch["text"])[1] + 64, SLICE_BYTES)
    )


def _aggregate_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Fold each partition into a fixed-shape array with ``accumulate``, then sum those arrays."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        if total.any():
            chunk_offsets = np.arange(0, total.size, _CHUNK_SIZE)
            chunks = as_list_array(
                total.ravel(), np.diff(chunk_offsets, append=total.size)
            )
            yield pa.record_batch({"first": chunk_offsets, "values": chunks})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += as_matrix(batch["values"]).sum(axis=0)
        yield pa.record_batch({"first": batch["first"][:1], "values": [total]})

    schema = "first bigint, values array<double>"
    partial_sums = df.mapInArrow(aggregate_partition, schema)
    sums = (
        partial_sums.groupBy("first")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
        .sort_by("first")
    )
    values = sums["values"].combine_chunks().flatten().to_numpy()
    return values.reshape(shape) if len(values) else np.zeros(shape)


def count_passage_frequencies(texts: DataFrame) -> np.ndarray:
    """Count the passages that contain each term. Entry 0 holds the total passage count."""

    def accumulate(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for rows in _slice_batch(batch):
            terms = Passages.of(rows["text"]).terms
            np.add.at(counts, terms[terms > 0], 1.0)
            counts[0] += len(terms)

    return _aggregate_arrays(texts.select("text"), (NUM_TERM_BUCKETS,), accumulate)


def compute_idf(counts: np.ndarray) -> np.ndarray:
    """Compute each term's IDF, which is positive except for the padding term 0."""
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def build_packed_matrix(
    texts: DataFrame, tf_idf: TfIdf, pack_size: int = PASSAGES_PER_PACK
) -> DataFrame:
    """Encode the passages of each ``text``, with its ``weight``, as packs of up to ``pack_size`` sparse rows."""

    def pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (rows for batch in batches for rows in _slice_batch(batch)):
            passages = Passages.of(rows["text"])
            weights = rows["weight"].to_numpy()
            for start in range(0, len(passages.terms), pack_size):
                columns, scale = tf_idf.rows(passages.terms[start:][:pack_size])
                factors = scale**2 * weights[passages.text[start:][:pack_size]]
                arrays = (
                    columns[columns > 0],
                    np.count_nonzero(columns, axis=1),
                    factors,
                )
                packed = [
                    [array.astype(dtype).tobytes()]
                    for array, dtype in zip(arrays, _PACKED_DTYPES.values())
                ]
                yield pa.record_batch(packed, list(_PACKED_DTYPES))

    return texts.mapInArrow(
        pack_passages, ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    )


def gram_product(matrix: DataFrame, tf_idf: TfIdf, block: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ W @ A @ block``; ``A`` holds the passages of each ``text`` and ``W`` its ``weight``.

    For repeated multiplications, pass the materialised result of ``build_packed_matrix`` instead of texts.
    """
    if "text" in matrix.columns:
        matrix = build_packed_matrix(matrix, tf_idf)
    weighted = (block * tf_idf.weights[:, None]).astype(np.float32, order="C")

    def accumulate(product: np.ndarray, batch: pa.RecordBatch) -> None:
        for pack in batch.to_pylist():
            columns, lengths, factors = (
                np.frombuffer(pack[name], _PACKED_DTYPES[name])
                for name in _PACKED_DTYPES
            )
            lengths = lengths.astype(np.intp)
            projected = _sum_ragged_embeddings(weighted, columns, np.append(0, lengths))
            projected[1:] *= factors[:, None]
            order = np.argsort(
                columns.astype(np.min_scalar_type(len(weighted))), kind="stable"
            )
            counts = np.bincount(columns)
            nonzero = np.flatnonzero(counts)
            product[nonzero] += _sum_ragged_embeddings(
                projected, parent_indices(lengths)[order] + 1, counts[nonzero]
            )

    return _aggregate_arrays(matrix, block.shape, accumulate) * tf_idf.weights[:, None]


def randomised_svd(
    gram_matmul: Callable[[np.ndarray], np.ndarray],
    n_columns: int,
    rank: int,
    iterations: int = 2,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values of a matrix and its right singular vectors as columns.

    The matrix is only accessed through ``iterations + 1`` products with a tall-and-skinny block
    (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
    """
    block = np.random.default_rng(0).normal(
        size=(n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(iterations):
        block = np.linalg.qr(gram_matmul(block)).Q
    eigenvalues, eigenvectors = np.linalg.eigh(block.T @ gram_matmul(block))
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max())[::-1][:rank]
    return np.sqrt(eigenvalues[top_indices]), block @ eigenvectors[:, top_indices]


@dataclass(frozen=True)
class LatentSpace:
    """Fitted LSA model: term embeddings, plus the candidate pair count per term in ``crowded``."""

    tf_idf: TfIdf
    term_vectors: np.ndarray
    crowded: np.ndarray

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's TF-IDF row into the latent space."""
        columns, scale = self.tf_idf.rows(terms)
        return sum_embeddings(self.term_vectors, columns) * scale[:, None]

    def rarest(self, terms: np.ndarray, weight_fraction: float) -> np.ndarray:
        """Select each query passage's in-corpus terms that generate the fewest candidate pairs.

        They cover ``weight_fraction`` of the in-corpus terms' squared weights. Other terms become 0.
        """
        terms = np.take_along_axis(
            terms, np.argsort(self.crowded.take(terms), kind="stable"), 1
        )
        squared_weights = self.tf_idf.idf.take(terms) ** 2 * np.isfinite(
            self.crowded.take(terms)
        )
        cumulative = squared_weights.cumsum(axis=1)
        return terms * (
            cumulative - squared_weights < weight_fraction * cumulative[:, -1:]
        )


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, max_terms: int, fit_passages: int
) -> LatentSpace:
    """Fit a latent space for searching ``corpus`` for ``queries``, without collecting either.

    The vocabulary consists of the highest-weighted terms in ``queries``. All passages of both inputs
    are used, weighted so that the queries and the corpus contribute equally. Each task multiplies
    up to ``fit_passages`` passages at a time.
    """
    corpus_counts = count_passage_frequencies(corpus)
    query_counts = count_passage_frequencies(queries)
    idf = compute_idf(corpus_counts)
    terms = np.flatnonzero(term_scores := query_counts * idf**2)
    tf_idf = TfIdf.on_terms(
        idf, terms[np.argsort(-term_scores[terms], kind="stable")[:max_terms]]
    )

    corpus_weight = query_counts[0] / max(corpus_counts[0], 1)
    weighted_texts = queries.select("text", lit(1.0).alias("weight"))
    weighted_texts = weighted_texts.union(corpus.select("text", lit(corpus_weight)))
    matrix = build_packed_matrix(weighted_texts, tf_idf, fit_passages)
    with briefly_staged(corpus.sparkSession, matrix) as staged_matrix:
        gram_matmul = partial(gram_product, staged_matrix, tf_idf)
        _, basis = randomised_svd(gram_matmul, len(tf_idf.weights), rank)
    pair_counts = np.where(
        corpus_counts * idf > 0, corpus_counts * query_counts, np.inf
    ).astype(np.float32)
    return LatentSpace(
        tf_idf, (basis * tf_idf.weights[:, None]).astype(np.float32), pair_counts
    )
