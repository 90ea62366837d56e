"""Document scoring with a word-level probabilistic suffix tree (a variable-order Markov model).

See Ron, Singer and Tishby, "The power of amnesia", 1996. The root predicts from unigram counts over
the full vocabulary, and deeper nodes from exact n-gram counts. Both tables grow with the corpus,
so key lookups are sharded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, log, zeroifnull

from recolake.functions.vectors import positions_within_lists
from recolake.llm.corpus import annotate, with_doc_key
from recolake.llm.stretches import (
    KeyExtractor,
    Stretch,
    count_keys,
    look_up,
    pack_stretches,
    map_stretches_with_rows,
    union_stretches,
    total_size,
)
from recolake.llm.words import GOLDEN_RATIO, list_sums
from recolake.operators.merge import union_all
from recolake.sources.scratch import StageFn, scratch_tables, stage

# Additive smoothing at the root, applied to every word and to the unknown-word token.
_PSEUDO_COUNT = 0.5
# Divergences are summed in fixed point at this resolution, so the sum is order-independent.
_DIVERGENCE_UNIT = 2.0**-54

_SCORE_SUMS_SCHEMA = (
    "doc struct<doc_id:bigint,text_hash:bigint>,"
    " n_tokens bigint, n_known bigint, odds double, lift double"
)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting the suffix tree.

    An n-gram is a candidate if it occurs at least ``min_count`` times, regardless of corpus size.
    A context of up to ``max_context`` words is retained if its G statistic (2 * count * KL
    divergence from its suffix) is at least ``min_divergence`` per listed next word, or if it is a
    suffix of a longer retained context. ``smoothing`` is the weight, as a pseudo-count, of the
    suffix's distribution in a context's prediction.
    """

    max_context: int = 3
    min_count: int = 4
    min_divergence: float = 4.0
    smoothing: float = 20.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``vocabulary`` holds the ``count`` of every hashed ``word``. ``sequences`` holds the ``key`` of
    every retained context, both alone and extended by each listed next word. Each key has a
    ``lift``: the change in a text's log10 probability per occurrence, relative to the prediction
    from shorter contexts.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    sequences: DataFrame
    settings: TreeSettings


def _root_total(n_tokens: int, n_words: int) -> float:
    return n_tokens + _PSEUDO_COUNT * (n_words + 1)


def _iter_ngram_keys(keys: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each hashed word, with 0 to ``depth`` context words.

    An n-gram's key is a polynomial hash of the keys of its (n-1)-word prefix and suffix.
    """
    yield keys
    for _ in range(depth):
        next_keys = np.roll(keys, 1)
        next_keys += 1
        next_keys *= GOLDEN_RATIO.view(np.int64)
        next_keys += keys
        yield (keys := next_keys)


def _ngram_ends(stretch: Stretch, depth: int) -> np.ndarray:
    """Flag tokens with at least ``depth`` predecessors in their text, except the start marker."""
    return positions_within_lists(stretch.lengths) >= max(depth, 1)


def _ngram_keys_at_depth(depth: int, stretch: Stretch) -> np.ndarray:
    *_, keys = _iter_ngram_keys(stretch.tokens(), depth)
    return keys[_ngram_ends(stretch, depth)]


def _with_context_and_suffix(
    max_context: int, stretch: Stretch, counted: pa.Table
) -> pa.Table:
    """Add ``context`` and ``suffix`` keys to counted n-grams by locating them in the stretch."""
    index = pd.Index(counted["key"].to_numpy())
    subkeys = np.zeros((2, len(counted)), np.int64)
    for prev_keys, keys in pairwise(_iter_ngram_keys(stretch.tokens(), max_context)):
        ends = np.flatnonzero((rows := index.get_indexer(keys)) >= 0)
        subkeys[:, rows[ends]] = prev_keys[ends - 1], prev_keys[ends]
    ngrams = counted.select(["key", "depth", "count"])
    return ngrams.append_column("context", [subkeys[0]]).append_column(
        "suffix", [subkeys[1]]
    )


def _count_sequences(
    stretches: DataFrame, size: int, settings: TreeSettings, stage_fn: StageFn
) -> DataFrame:
    """Return the n-grams (n >= 2) that meet ``min_count``, with their counts and ``depth``."""
    counted = union_all(
        stage_fn(
            count_keys(
                stretches,
                size,
                partial(_ngram_keys_at_depth, depth),
                settings.min_count,
            )
        ).withColumn("depth", lit(depth))
        for depth in range(1, max(settings.max_context, 1) + 1)
    )
    schema = "key bigint, depth int, count bigint, context bigint, suffix bigint"
    return stage_fn(
        map_stretches_with_rows(
            stretches,
            counted,
            partial(_with_context_and_suffix, settings.max_context),
            schema,
        )
    )


def _build_level(counted: DataFrame, prev_level: DataFrame, depth: int) -> DataFrame:
    """Join n-grams to the previous level to get the counts needed for their probabilities.

    ``given_n`` is the count of the context's last n words, and ``seen_n`` the count of those words
    followed by the next word. ``parent`` is the context without its first word.
    """
    suffix_counts = prev_level.drop("context", "suffix", "parent").withColumnRenamed(
        "key", "suffix"
    )
    context_counts = prev_level.select("key", "suffix", f"seen_{depth - 1}").toDF(
        "context", "parent", f"given_{depth}"
    )
    return (
        counted.withColumnRenamed("count", f"seen_{depth}")
        .join(suffix_counts, "suffix")
        .join(context_counts, "context")
    )


def _smoothed_probabilities(
    counts: list[Column], root_total: float, smoothing: float
) -> tuple[Column, Column]:
    """Return the smoothed P(word | suffix) and P(word | context) from per-depth counts."""
    probs = [counts[0] / root_total]
    for depth, count in enumerate(counts[1:], 1):
        probs.append(
            (count + smoothing * probs[-1]) / (col(f"given_{depth}") + smoothing)
        )
    return probs[-2], probs[-1]


def _compute_lifts(
    levels: list[DataFrame],
    root_total: float,
    settings: TreeSettings,
    stage_fn: StageFn,
) -> DataFrame:
    """Smooth each context, prune with a G-test against its suffix, and return the retained lifts.

    A context rescales its suffix's probability for each listed next word, and all other words share
    one normalising backoff weight. These factors multiply along a text's longest retained suffix.
    """
    empty_df = levels[0].limit(0)
    lifts = [empty_df.select("key", lit(0.0).alias("lift"))]
    parents = empty_df.select(col("key").alias("context"))
    for depth in range(len(levels) - 1, 0, -1):
        seen_cols = [f"seen_{n}" for n in range(1, depth + 1)]
        given_cols = [f"given_{n}" for n in range(1, depth + 1)]
        word_counts = [col("seen_0") + _PSEUDO_COUNT, *map(col, seen_cols)]
        suffix_prob, prob = _smoothed_probabilities(
            word_counts, root_total, settings.smoothing
        )
        kl_term = (prob * log(prob / suffix_prob) / _DIVERGENCE_UNIT).cast("bigint")
        contexts = (
            levels[depth]
            .groupBy("context", "parent", *given_cols)
            .agg(
                F.count("*").alias("n_listed"),
                (F.sum(kl_term) * _DIVERGENCE_UNIT).alias("divergence"),
                *(F.sum(name).alias(name) for name in ["seen_0", *seen_cols]),
            )
        )
        # Use counts, because 1 - sum(listed probabilities) rounds to 0 after a fixed phrase.
        unlisted_counts = [
            root_total - col("seen_0") - _PSEUDO_COUNT * col("n_listed"),
            *(col(given) - col(seen) for given, seen in zip(given_cols, seen_cols)),
        ]
        unlisted_suffix_prob, unlisted_prob = _smoothed_probabilities(
            unlisted_counts, root_total, settings.smoothing
        )
        backoff = unlisted_prob / unlisted_suffix_prob
        g_stat = (
            2 * col(given_cols[-1]) * (col("divergence") + unlisted_prob * log(backoff))
        )
        retained = stage_fn(
            contexts.join(parents.withColumn("needed", lit(True)), "context", "left")
            .where(
                col("needed") | (g_stat >= settings.min_divergence * col("n_listed"))
            )
            .select("context", "parent", backoff.alias("other"))
        )
        listed_ngrams = levels[depth].join(
            retained.select("context", "other"), "context"
        )
        lifts.append(retained.select("context", F.log10("other")))
        lifts.append(
            listed_ngrams.select("key", F.log10(prob / suffix_prob / col("other")))
        )
        parents = retained.select(col("parent").alias("context")).distinct()
    all_lifts = union_all(df.toDF("key", "lift") for df in lifts)
    return all_lifts.groupBy("key").agg(F.sum("lift").alias("lift"))


def _fit_stretches(stretches: DataFrame, settings: TreeSettings) -> SuffixTree:
    """Fit a suffix tree on staged stretches."""
    with scratch_tables(stretches.sparkSession) as stage_fn:
        size = total_size(stretches)
        counted = count_keys(stretches, size, partial(_ngram_keys_at_depth, 0))
        vocabulary = stage(counted.select(col("key").alias("word"), "count"))
        n_tokens, n_words = vocabulary.agg(
            zeroifnull(F.sum("count")), F.count("*")
        ).first()
        unigrams = vocabulary.where(col("count") >= settings.min_count).toDF(
            "key", "seen_0"
        )
        levels = [unigrams.withColumn("suffix", lit(None).cast("bigint"))]
        counted = _count_sequences(stretches, size, settings, stage_fn)
        for depth in range(1, settings.max_context + 1):
            level_counts = counted.where(col("depth") == depth).drop("depth")
            levels.append(stage_fn(_build_level(level_counts, levels[-1], depth)))
        sequences = stage(
            _compute_lifts(levels, _root_total(n_tokens, n_words), settings, stage_fn)
        )
    return SuffixTree(vocabulary, n_tokens, n_words, sequences, settings)


def _score_stretches(
    docs: DataFrame, stretches: DataFrame, tree: SuffixTree
) -> DataFrame:
    """Add score columns to ``docs``, using the staged stretches that contain their texts."""
    # Key each word's log odds (vs. an unknown word) by its bitwise NOT to share the lifts' table.
    log_odds = F.log10(col("count") / _PSEUDO_COUNT + 1)
    lookup_df = tree.sequences.union(
        tree.vocabulary.select(bitwise_not("word"), log_odds)
    )
    max_context = tree.settings.max_context

    def extract_keys(stretch: Stretch) -> np.ndarray:
        _, *ngram_keys = _iter_ngram_keys(stretch.tokens(), max_context)
        return np.concatenate([~stretch.words, stretch.words, *ngram_keys])

    def sum_scores(stretch: Stretch, lookup_fn: KeyExtractor) -> pa.Table:
        # A text's start and end markers share the same odds and lift, so count them only once.
        token_odds, lifts = (
            np.nan_to_num(lookup_fn(keys)).take(stretch.codes) * _ngram_ends(stretch, 0)
            for keys in (~stretch.words, stretch.words)
        )
        # Traverse the tree to each token's longest matching suffix.
        active = np.arange(len(lifts))
        for depth, keys in islice(
            enumerate(_iter_ngram_keys(stretch.tokens(), max_context)), 1, None
        ):
            level_lifts = lookup_fn(keys.take(active))
            in_tree = ~np.isnan(level_lifts) & _ngram_ends(stretch, depth).take(active)
            lifts[active := active[in_tree]] += level_lifts[in_tree]
        terms = {"n_known": token_odds > 0, "odds": token_odds, "lift": lifts}
        sums = {
            name: list_sums(values, stretch.lengths) for name, values in terms.items()
        }
        return pa.table({"doc": stretch.docs, "n_tokens": stretch.lengths - 1} | sums)

    with scratch_tables(docs.sparkSession) as stage_fn:
        sums = look_up(
            stretches,
            lookup_df.toDF("key", "value"),
            extract_keys,
            sum_scores,
            _SCORE_SUMS_SCHEMA,
            stage_fn,
        )
        doc_scores = stage(sums.dropDuplicates(["doc"]))

    unknown_log_prob = log10(_PSEUDO_COUNT / _root_total(tree.n_tokens, tree.n_words))
    base_score = col("n_tokens") * unknown_log_prob + col("odds")
    output_columns = {
        "n_tokens": col("n_tokens"),
        "n_known": col("n_known"),
        "base_score": base_score,
        "score": base_score + col("lift"),
    }
    return annotate(docs, doc_scores, output_columns)


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a tree on all rows, including duplicates. With empty input, every word is unknown.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    """
    with scratch_tables(docs.sparkSession) as stage_fn:
        return _fit_stretches(stage_fn(pack_stretches(with_doc_key(docs))), settings)


def score_documents(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Add each text's log10 probability under the tree (``score``) and its root (``base_score``).

    Also adds ``n_tokens``, which includes the end-of-text token (so it is 1 for an empty text), and
    ``n_known``, the number of those tokens seen in training.
    """
    with scratch_tables(docs.sparkSession) as stage_fn:
        return _score_stretches(
            docs, stage_fn(pack_stretches(with_doc_key(docs))), tree
        )


def fit_and_score(
    docs: DataFrame, training: Column, settings: TreeSettings = TreeSettings()
) -> tuple[SuffixTree, DataFrame]:
    """Combine ``fit_suffix_tree``, on the rows where ``training`` is true, and ``score_documents``.

    All rows are scored, even where ``training`` is null. Each text is tokenized and hashed once.
    """
    is_training = training.eqNullSafe(True)
    with scratch_tables(docs.sparkSession) as stage_fn:
        train_df = stage_fn(pack_stretches(with_doc_key(docs.where(is_training))))
        tree = _fit_stretches(train_df, settings)
        holdout_df = stage_fn(pack_stretches(with_doc_key(docs.where(~is_training))))
        return tree, _score_stretches(docs, union_stretches(train_df, holdout_df), tree)
