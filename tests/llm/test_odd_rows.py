"""Operator contracts for nulls, duplicates, long texts, column name conflicts and empty inputs."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from recolake.llm.bpe import BytePairCodec, decode_documents, encode_documents
from recolake.llm.decontamination import find_benchmark_leaks
from recolake.llm.html_extraction import extract_main_text
from recolake.llm.infilling import fill_in_middle
from recolake.llm.line_dedup import drop_common_lines
from recolake.llm.near_dedup import group_near_duplicates
from recolake.llm.passage_dedup import remove_repeated_passages
from recolake.llm.suffix_dedup import remove_repeated_strings
from recolake.llm.suffix_tree import fit_suffix_tree, score_documents
from recolake.llm.toxicity import classify_toxicity
from recolake.llm.winnowing import fingerprint_documents
from tests.llm.corpus import documents, random_text
from tests.support import make_df

BENCHMARK_ITEM = random_text(random.Random(1), 30)
LONG_TEXT = f"{random_text(random.Random(2), 120_000)} {BENCHMARK_ITEM}"
ROWS = [
    *[
        (1, None, "en"),
        (2, "", "en"),
        (3, " \n\t", None),
        (None, "No id.", "en"),
        (None, None, None),
    ],
    *[
        (4, "Twice.", "en"),
        (4, "Twice.", "en"),
        (4, "Same id.", "de"),
        (-(2**63), LONG_TEXT, "en"),
    ],
]
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = [
    *"doc spans dropped digest position node component best lowest_id lift input_0 toxic".split(),
    *["a.b", "with space"],
]


def tokenized(docs):
    codec = BytePairCodec.load()
    return decode_documents(encode_documents(docs, codec), codec)


def with_page_text(docs):
    pages = extract_main_text(docs.withColumn("html", col("text")))
    return pages.withColumnsRenamed({"text": "main_text"}).withColumnRenamed(
        "html", "text"
    )


def with_leaks(docs):
    items = [(None, BENCHMARK_ITEM), (None, BENCHMARK_ITEM), (2, None), (3, "")]
    return find_benchmark_leaks(
        docs, make_df(docs.sparkSession, "item_id bigint, text string", items)
    )


def with_toxicity(docs):
    labels = [(1, None), (None, 1), (2, 7), (4, 0), (4, 0)]
    return classify_toxicity(
        docs, make_df(docs.sparkSession, "doc_id bigint, toxic int", labels)
    )


# Operator -> (output column, expected value for null text, predicate on the ``LONG_TEXT`` output).
OPERATORS = {
    drop_common_lines: ("kept_text", "", LONG_TEXT.__eq__),
    group_near_duplicates: ("n_shingles", 0, lambda count: count > 119_000),
    fingerprint_documents: (
        "fingerprints",
        [],
        lambda fingerprints: fingerprints[-1]["position"] > 120_020,
    ),
    with_leaks: ("n_items", 0, lambda count: count == 1),
    remove_repeated_strings: ("kept_bytes", b"", LONG_TEXT.encode().__eq__),
    with_toxicity: ("score", 0.5, lambda score: score == 0.5),
    lambda docs: score_documents(docs, fit_suffix_tree(docs)): (
        "n_tokens",
        1,
        lambda n: n == 120_031,
    ),
    remove_repeated_passages: ("removed", [], lambda spans: spans == []),
    tokenized: ("decoded_text", "", LONG_TEXT.__eq__),
    with_page_text: ("main_text", "", LONG_TEXT.__eq__),
    fill_in_middle: ("n", 0, len(LONG_TEXT).__eq__),
}


@pytest.fixture(scope="module")
def results(spark):
    """Run every operator concurrently on the edge-case rows and on an empty input."""

    def run_operator(operator, records: list) -> list[dict]:
        stale_output = (
            {} if operator is with_page_text else {OPERATORS[operator][0]: lit("stale")}
        )
        docs = documents(spark, records).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("own")) | stale_output
        )
        result = operator(docs)
        assert len(set(result.columns)) == len(result.columns)
        return result.toArrow().to_pylist()

    with ThreadPoolExecutor(5) as pool:
        yield {
            (operator, len(records)): pool.submit(run_operator, operator, records)
            for operator in OPERATORS
            for records in (ROWS, [])
        }


@pytest.mark.parametrize(
    "operator", OPERATORS, ids=[name for name, *_ in OPERATORS.values()]
)
def test_operator_preserves_rows_and_handles_edge_cases(results, operator):
    output_column, expected_for_null, check_long_text = OPERATORS[operator]
    actual = results[operator, len(ROWS)].result()
    passthrough_rows = [(row["doc_id"], row["text"], row["lang"]) for row in actual]
    assert sorted(passthrough_rows, key=repr) == sorted(ROWS, key=repr)
    assert {row[column] for row in actual for column in CONFLICTING_COLUMNS} == {"own"}
    assert [row[output_column] for row in actual if not row["text"]] == [
        expected_for_null
    ] * 3
    assert check_long_text(actual[passthrough_rows.index(ROWS[-1])][output_column])
    first, second = (row for row in actual if row["text"] == "Twice.")
    assert first == second
    assert results[operator, 0].result() == []
