import random
from collections import Counter
from math import ceil, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from recolake.llm import latent_space
from recolake.llm.decontamination import (
    BenchmarkIndex,
    LeakSettings,
    weighted_lcs_ratio,
    find_benchmark_leaks,
)
from recolake.llm.latent_space import Passages, TfIdf, fit_latent_space
from tests.llm.corpus import VOCABULARY, documents, random_text, replace_random_words
from tests.support import make_df, rows

BENCHMARK_ITEMS = [random_text(random.Random(i), 15 + i % 45) for i in range(150)]


def embed_in_random_text(rng: random.Random, passage: str) -> str:
    return f" {passage} ".join(random_text(rng, rng.randint(0, 150)) for _ in range(2))


def to_dense_matrix(tf_idf: TfIdf, passages: Passages) -> np.ndarray:
    columns, scale = tf_idf.rows(passages.terms)
    matrix = np.zeros((len(columns), len(tf_idf.weights)))
    np.put_along_axis(matrix, columns.astype(int), tf_idf.weights[columns], axis=1)
    return matrix * scale[:, None]


def test_weighted_lcs_prefers_weight_over_length():
    words = np.array([1, 2, 3, 4])
    text = np.array([4, 9, 1, 2, 9, 3])
    assert weighted_lcs_ratio(words, np.ones(4), text) == 0.75
    assert weighted_lcs_ratio(words, np.array([1, 1, 1, 7]), text) == 0.7


def test_distributed_svd_matches_dense_svd(spark):
    texts = BENCHMARK_ITEMS[:40] + [
        text for i, text in enumerate(BENCHMARK_ITEMS[:4]) for _ in range(9 + 3 * i)
    ]
    passages, docs_df = Passages.of(pa.array(texts)), documents(spark, enumerate(texts))
    counts = latent_space.count_passage_frequencies(docs_df)
    assert counts[0] == len(passages.terms) and counts[1:].sum() == np.count_nonzero(
        passages.terms
    )

    tf_idf = TfIdf.on_terms(latent_space.compute_idf(counts), passages.terms)
    docs_df = docs_df.withColumn("weight", lit(4.0))
    values, basis = latent_space.randomised_svd(
        lambda block: latent_space.gram_product(docs_df, tf_idf, block),
        len(tf_idf.weights),
        4,
    )
    _, exact_values, exact_basis = np.linalg.svd(2 * to_dense_matrix(tf_idf, passages))
    np.testing.assert_allclose(values, exact_values[:4], rtol=1e-3)
    np.testing.assert_allclose(abs(exact_basis[:4] @ basis), np.eye(4), atol=0.02)


def test_latent_space_is_fitted_on_all_passages(spark):
    rng, items = random.Random(3), BENCHMARK_ITEMS[:2]
    texts = [
        embed_in_random_text(rng, replace_random_words(rng, items[i % 3 // 2], 4))
        for i in range(90)
    ]
    corpus_df, benchmark_df = (
        documents(spark, enumerate(dataset)) for dataset in (texts, items)
    )
    space = fit_latent_space(
        corpus_df, benchmark_df, rank=2, max_terms=16, fit_passages=50
    )

    corpus_matrix, item_matrix = (
        to_dense_matrix(space.tf_idf, Passages.of(pa.array(dataset)))
        for dataset in (texts, items)
    )
    gram = item_matrix.T @ item_matrix + corpus_matrix.T @ corpus_matrix * len(
        item_matrix
    ) / len(corpus_matrix)
    expected = (
        np.linalg.eigh(gram).eigenvectors[:, :-3:-1] * space.tf_idf.weights[:, None]
    )
    assert len(corpus_matrix) > 500
    np.testing.assert_allclose(abs(space.term_vectors), abs(expected), atol=1e-3)


@pytest.mark.parametrize("item_count", [150, 6000], ids=["50 KB", "2 MB"])
def test_retrieval_recall_against_exact_cosine_search(
    spark, item_count, record_property
):
    rng, settings = random.Random(7), LeakSettings()
    texts = [
        embed_in_random_text(
            rng, replace_random_words(rng, item, len(item.split()) // 4)
        )
        for item in BENCHMARK_ITEMS
    ]
    corpus_df = documents(
        spark, enumerate([*texts, *(random_text(rng, 300) for _ in range(500))])
    )
    items = enumerate(
        [
            *BENCHMARK_ITEMS,
            *(random_text(rng, 37) for _ in range(item_count - len(BENCHMARK_ITEMS))),
        ]
    )
    items = make_df(spark, "item_id bigint, text string, answer string", items).fillna(
        ""
    )
    space = fit_latent_space(
        corpus_df, items, settings.rank, settings.max_terms, settings.fit_passages
    )
    index = BenchmarkIndex.of(items, space, settings)

    passages = Passages.of(pa.array(texts))
    tf_idf = TfIdf.on_terms(space.tf_idf.idf, passages.terms)
    cosines = (
        to_dense_matrix(tf_idf, passages) @ to_dense_matrix(tf_idf, index.passages).T
    )
    exact_pairs = set(zip(*np.nonzero(cosines >= settings.min_cosine)))
    recall = len(exact_pairs & set(zip(*index.candidates(passages)))) / len(exact_pairs)
    scored_fraction = (
        sum(len(query_indices) for query_indices, _ in index.probed(passages))
        / cosines.size
    )
    record_property("recall and share of pairs scored", (recall, scored_fraction))
    assert index.passage_vectors.shape[1] < len(index.passage_vectors) / 2
    assert len(exact_pairs) > 500 and recall >= 0.9 and scored_fraction < 0.02


def test_corpus_scan_count_is_independent_of_benchmark_size(spark):
    rng, scan_counts = random.Random(13), []
    texts = [embed_in_random_text(rng, item) for item in BENCHMARK_ITEMS[:20]]
    for item_count in (300, 6000):
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches, rows_read=rows_read):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        docs_df = documents(spark, enumerate(texts))
        items = enumerate(
            [
                *BENCHMARK_ITEMS,
                *(
                    random_text(rng, 37)
                    for _ in range(item_count - len(BENCHMARK_ITEMS))
                ),
            ]
        )
        benchmark_df = make_df(spark, "item_id bigint, text string", items)
        result_df = find_benchmark_leaks(
            docs_df.mapInArrow(count_rows, docs_df.schema), benchmark_df
        )
        assert rows(result_df, "doc_id", "item_id") == [(i, i) for i in range(20)]
        scan_counts.append(rows_read.value / len(texts))
    assert scan_counts == [4, 4]


def find_leaks_brute_force(texts: list[str], items: list[str]) -> list[tuple]:
    """Compare every item with every full text; texts must be short enough to fit the match window."""
    texts, items = ([text.split() for text in dataset] for dataset in (texts, items))
    passages = [
        {*text[i : i + 32]} for text in texts for i in range(0, len(text) - 16, 16)
    ]
    passage_counts = Counter(word for passage in passages for word in passage)

    def compute_overlap(words: list[str], text: list[str]) -> float:
        weights = [
            log((len(passages) + 2) / (passage_counts[word] + 1)) for word in words
        ]
        scores = [0.0] * (len(text) + 1)
        for word, weight in zip(words, weights):
            prev_scores, scores = scores, [0.0]
            for i, text_word in enumerate(text):
                scores.append(
                    max(
                        scores[-1],
                        prev_scores[i + 1],
                        prev_scores[i] + weight * (word == text_word),
                    )
                )
        return scores[-1] / sum(weights)

    def extract_ngrams(words: list[str]) -> set[tuple]:
        return set(zip(*(words[offset:] for offset in range(13))))

    results = []
    for doc_id, text in enumerate(texts):
        leaks = []
        for item_id, item in enumerate(items):
            overlap = compute_overlap(item, text)
            answer_found = compute_overlap(item[-ceil(len(item) / 4) :], text) >= 0.7
            if overlap >= (0.5 if answer_found else 0.7) or extract_ngrams(
                item
            ) & extract_ngrams(text):
                leaks.append((round(overlap, 6), answer_found, item_id))
        overlap, answer_found, item_id = max(leaks, default=(0.0, False, None))
        results.append(
            (
                doc_id,
                len(leaks),
                item_id,
                pytest.approx(overlap, abs=5e-3),
                answer_found,
            )
        )
    return results


@pytest.mark.parametrize(
    "block_bytes", [1 << 24, 3000], ids=["one block", "three blocks"]
)
def test_detected_leaks_match_brute_force(spark, block_bytes):
    rng = random.Random(14)
    items = [random_text(rng, rng.randint(16, 28)) for _ in range(30)]
    texts = []
    for i in range(150):
        edited_items = [
            replace_random_words(rng, item, rng.randrange(14))
            for item in rng.sample(items, 2)
        ]
        texts.append(" ".join([random_text(rng, 3), *edited_items[: 1 + i % 2]]))
    result_df = find_benchmark_leaks(
        documents(spark, enumerate(texts)),
        make_df(spark, "item_id bigint, text string", enumerate(items)),
        LeakSettings(block_bytes=block_bytes),
    )
    expected = find_leaks_brute_force(texts, items)
    assert (
        rows(result_df, "doc_id", "n_items", "item_id", "overlap", "answer_found")
        == expected
    )
    assert {row[1] for row in expected} == {0, 1, 2}


def test_flags_copies_and_paraphrases_but_not_clean_texts(spark):
    rng = random.Random(8)

    def paraphrase(item: str) -> str:
        words = replace_random_words(rng, item, len(item.split()) // 8).split()
        for _ in range(4):
            words.insert(rng.randrange(len(words)), random_text(rng, 1))
        return ", ".join(words).upper()

    def shuffle_words(item: str) -> str:
        return " ".join(rng.sample(item.split(), len(item.split())))

    texts = [
        embed_in_random_text(rng, transform(item))
        for transform in (str, paraphrase)
        for item in BENCHMARK_ITEMS
    ]
    texts += [
        embed_in_random_text(rng, shuffle_words(item))
        for item in BENCHMARK_ITEMS
        if len(item.split()) > 30
    ]
    texts += [random_text(rng, 400) for _ in range(200)]
    benchmark_df = make_df(
        spark, "item_id bigint, text string", enumerate(BENCHMARK_ITEMS)
    )
    two_block_settings = LeakSettings(block_bytes=30_000, fit_passages=2000)
    result_df = find_benchmark_leaks(
        documents(spark, enumerate(texts)), benchmark_df, two_block_settings
    )
    assert rows(result_df.filter("contaminated"), "doc_id", "item_id") == [
        (i, i % 150) for i in range(300)
    ]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = " ".join(f"word{i}" for i in range(20))
    paraphrase = " ".join(f"word{i}" if i % 5 < 3 else f"other{i}" for i in range(20))
    benchmark_df = make_df(
        spark,
        "item_id bigint, text string, answer string",
        [(1, question, "Forty two"), (2, "word0")],
    )
    docs_df = documents(
        spark,
        enumerate(
            [question] * 9 + [f"{paraphrase}? forty-two", f"{paraphrase}? seven"]
        ),
    )
    filler_df = documents(spark, [(100 + i, "filler") for i in range(300)])
    result_df = find_benchmark_leaks(docs_df.union(filler_df), benchmark_df).filter(
        "doc_id BETWEEN 8 AND 10"
    )
    assert rows(result_df, "doc_id", "n_items", "answer_found") == [
        (8, 1, False),
        (9, 1, True),
        (10, 0, False),
    ]
    assert (
        find_benchmark_leaks(docs_df, benchmark_df.limit(0))
        .filter("contaminated")
        .isEmpty()
    )


def test_flags_excerpt_of_long_item(spark):
    rng = random.Random(9)
    item = random_text(rng, 3000)
    texts = [
        embed_in_random_text(rng, " ".join(item.split()[700:720])),
        *(random_text(rng, 300) for _ in range(50)),
    ]
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, item)])
    result_df = find_benchmark_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert rows(result_df.filter("contaminated"), "doc_id") == [(0,)]


def test_flags_common_word_excerpt_surrounded_by_rare_words(spark):
    rng = random.Random(10)
    excerpts = [" ".join(rng.choices(VOCABULARY[:8], k=13)) for _ in range(20)]

    def embed_in_rare_words(excerpt: str) -> str:
        return f" {excerpt} ".join(
            " ".join(rng.sample(VOCABULARY[999:], 25)) for _ in range(2)
        )

    items = enumerate(map(embed_in_rare_words, excerpts))
    texts = [embed_in_rare_words(excerpt) for excerpt in excerpts]
    texts += [embed_in_rare_words(excerpt.partition(" ")[2]) for excerpt in excerpts]
    texts += [random_text(rng, 300) for _ in range(50)]
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    result_df = find_benchmark_leaks(documents(spark, enumerate(texts)), benchmark_df)
    assert rows(result_df.filter("contaminated"), "doc_id", "item_id") == [
        (i, i) for i in range(20)
    ]


def test_short_item_requires_exact_word_match(spark):
    # The questions and texts are synthetic test data.
    items = [(1, "Who built the glass tower?"), (2, "Name it"), (3, "tower")]
    texts = [
        "They ask: WHO built the glass tower, and when?",
        "Who built the old glass tower?",
        "Ask who built the",
        "glass tower first.",
        "You name it.",
        "Tower!",
    ]
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    result_df = find_benchmark_leaks(
        documents(spark, enumerate(texts)).coalesce(1), benchmark_df
    )
    assert rows(
        result_df.filter("contaminated"), "doc_id", "n_items", "item_id", "overlap"
    ) == [(0, 1, 1, 1.0), (4, 1, 2, 1.0), (5, 1, 3, 1.0)]
