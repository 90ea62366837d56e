import random

import pytest
from pyspark.sql.functions import col, xxhash64

from recolake.llm.winnowing import (
    Winnowing,
    fingerprint_documents,
    hash_set,
    jaccard_similarity,
)
from tests.llm import plain
from tests.llm.corpus import documents, random_text
from tests.support import make_df


def apply_column_function(spark, column_fn, arrays: list[list[int]]) -> list:
    input_df = make_df(spark, "given array<bigint>", [(values,) for values in arrays])
    return [row[0] for row in input_df.select(column_fn(col("given"))).collect()]


def test_matches_winnowing_paper_example(spark):
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    (fingerprints,) = apply_column_function(spark, Winnowing(window=4).select, [hashes])
    assert fingerprints == [(3, 17), (6, 17), (8, 8), (11, 39), (15, 17)]


@pytest.mark.parametrize("window", [1, 3, 8])
def test_ties_select_rightmost_minimum(spark, window):
    rng = random.Random(window)
    hash_arrays = [rng.choices(range(-2, 2), k=length) for length in range(40)]
    actual = apply_column_function(spark, Winnowing(window=window).select, hash_arrays)
    assert actual == [plain.winnow(hashes, window) for hashes in hash_arrays]


@pytest.mark.parametrize("gram", [1, 5])
def test_gram_hashes_satisfy_rolling_hash_recurrence(spark, gram):
    def rotate_left(value: int, bits: int) -> int:
        value %= 2**64
        return (value << bits | value >> (64 - bits)) % 2**64

    tokens = [random.Random(seed).randrange(-(2**63), 2**63) for seed in range(30)]
    hashes, short_hashes, empty_hashes = apply_column_function(
        spark, Winnowing(gram).gram_hashes, [tokens, tokens[:1], []]
    )
    assert (len(hashes), short_hashes, empty_hashes) == (31 - gram, tokens[:1], [])
    for prev_hash, next_hash, outgoing, incoming in zip(
        hashes, hashes[1:], tokens, tokens[gram:]
    ):
        assert (
            next_hash % 2**64
            == rotate_left(prev_hash, 1)
            ^ rotate_left(outgoing, gram)
            ^ incoming % 2**64
        )


def test_detects_match_of_guaranteed_length_at_correct_position(spark):
    rng = random.Random(5)
    shared_passages = [random_text(rng, 8) for _ in range(40)]
    texts = [
        f"{random_text(rng, 10)} {passage} {random_text(rng, 9)}"
        for passage in shared_passages
    ]
    texts += [
        f"{random_text(rng, 3)}: {passage.upper()}!\n{random_text(rng, 9)}"
        for passage in shared_passages
    ]
    docs = fingerprint_documents(documents(spark, enumerate(texts)))
    fingerprints = dict(docs.select("doc_id", "fingerprints").collect())
    for doc_id in range(40):
        assert set(fingerprints[doc_id]) & {
            (position + 7, value) for position, value in fingerprints[40 + doc_id]
        }


def test_jaccard_similarity_runs_without_python_udfs(spark, capsys):
    text = random_text(random.Random(6), 600)
    pairs = [
        (text, text.title()),
        (text, text[: len(text) // 2]),
        (text, ""),
        ("", " \n"),
    ]
    pairs += [("漢字", "漢 字"), ("", "..."), ("!!! ???", "😀 😀 😀")]
    hash_sets = (hash_set(Winnowing().fingerprints(col(column))) for column in "ab")
    similarity_df = (
        make_df(spark, "a string, b string", pairs)
        .coalesce(1)
        .select(jaccard_similarity(*hash_sets))
    )
    assert [row[0] for row in similarity_df.collect()] == [
        1,
        pytest.approx(0.5, abs=0.05),
        0,
        1,
        1,
        0,
        0,
    ]
    similarity_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_document_fingerprints_match_reference(spark):
    rng = random.Random(7)
    texts = [random_text(rng, length) for length in [*range(12), 300]]
    words_df = make_df(
        spark, "word string", {(word,) for text in texts for word in text.split()}
    )
    hash_by_word = dict(words_df.select("word", xxhash64("word")).collect())
    docs = fingerprint_documents(documents(spark, enumerate(texts)))
    for doc_id, hashes in docs.select(
        "doc_id", hash_set(col("fingerprints"))
    ).collect():
        assert set(hashes) == plain.fingerprint_hashes(
            [*map(hash_by_word.get, texts[doc_id].split())]
        )
