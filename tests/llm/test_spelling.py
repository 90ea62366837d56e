"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from recolake.llm.spelling import (
    SpellingSettings,
    group_spelling_variants,
    extract_words,
)
from tests.llm import plain
from tests.llm.corpus import documents
from tests.support import make_df, rows


def occurrences(spark, counts: Counter):
    return make_df(spark, "word string", [(word,) for word in counts.elements()])


@pytest.mark.parametrize(("block_words", "max_blocks"), [(128, 8), (2, 1000), (2, 1)])
def test_groups_match_brute_force_reference(spark, settings, block_words, max_blocks):
    rng = random.Random(23)
    words = ["".join(rng.choices("aabé😀", k=rng.randint(1, 9))) for _ in range(1500)]
    # A third of the words share a long prefix and differ only in their last letters.
    words += [
        "x" * 20 + "".join(rng.choices("abc", k=rng.randint(5, 7))) for _ in range(700)
    ]
    counts = Counter({word: rng.choice([1, 2, 2, 3, 4, 8, 9, 20]) for word in words})
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        result = group_spelling_variants(
            occurrences(spark, counts),
            SpellingSettings(1, 2, 2, block_words, max_blocks),
        )
    assert rows(result) == plain.find_spelling_variants(counts, 1, 2)


def test_variants_resolve_to_root_at_least_twice_as_frequent(spark):
    counts = Counter(
        color=3, colour=6, colours=12, colors=12, kolor=2, colo=50, clour=4, ocolur=3
    )
    assert rows(group_spelling_variants(occurrences(spark, counts))) == [
        ("clour", None, "clour", 4, 1, None),
        ("color", "colors", "colors", 3, 2, 12),
        ("colors", None, "colors", 12, 2, None),
        ("colour", "colours", "colours", 6, 3, 12),
        ("colours", None, "colours", 12, 2, None),
        ("ocolur", None, "ocolur", 3, 0, None),
    ]


def test_long_chain_resolves_to_single_root(spark):
    counts = Counter({"a" * (5 + step): 3 << step for step in range(10)})
    result = group_spelling_variants(occurrences(spark, counts))
    assert rows(result) == plain.find_spelling_variants(counts)
    assert rows(result.select("root").distinct()) == [("a" * 14,)]


def test_handles_edge_case_documents(spark):
    long_word = "ab" * 20_000
    texts = [
        (1, None),
        (2, ""),
        (None, "ÉCOLE,École;école×s"),
        *[(3, f"École {long_word} {long_word}b")] * 3,
    ]
    docs = documents(spark, texts).withColumns(
        dict.fromkeys(["word", "n", "a.b"], lit("own"))
    )
    words_df = extract_words(docs).union(
        make_df(spark, "doc_id bigint, word string", [(4, None)] * 3)
    )
    assert rows(group_spelling_variants(words_df.withColumn("n", lit("own")))) == [
        (long_word, None, long_word, 3, 1, None),
        (f"{long_word}b", None, f"{long_word}b", 3, 1, None),
        ("École", None, "École", 5, 0, None),
    ]
    assert group_spelling_variants(extract_words(docs.limit(0))).isEmpty()
