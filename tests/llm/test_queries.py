"""Compare the full-table reports with reference implementations on the sample tables."""

import html
import os
import re
import zlib
from array import array
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from recolake.llm import queries
from recolake.llm.__main__ import main
from recolake.llm.mixing import MixSettings
from recolake.llm.suffix_tree import TreeSettings
from tests.llm import plain
from tests.support import rows

REPORTS = [
    queries.near_duplicate_groups,
    queries.repeated_string_report,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.repeated_passage_report,
    queries.token_round_trip,
    queries.page_texts,
    queries.infilling_examples,
    queries.source_mix,
    queries.spelling_variants,
]


@pytest.fixture(scope="module")
def result_of(spark, tiny_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            report: pool.submit(lambda query: rows(query(spark, tiny_dir)), report)
            for report in REPORTS
        }
        yield lambda report: futures[report].result()


@pytest.fixture(scope="module")
def table(tiny_dir):
    def read_table(name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(f"{tiny_dir}/{name}.parquet", columns=list(columns))
        return sorted(zip(*arrow_table.to_pydict().values()))

    return read_table


@pytest.fixture(scope="module")
def docs(table) -> list[tuple]:
    return table("documents", "doc_id", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_near_duplicate_groups(result_of, docs):
    expected = [
        (*row, row[0] == row[2]) for row in plain.find_near_duplicate_groups(docs, 85)
    ]
    assert result_of(queries.near_duplicate_groups) == expected


def test_repeated_string_report(result_of, docs):
    expected = []
    for (doc_id, text), spans in zip(
        docs, plain.find_repeated_spans(docs, 200, keep_first=False)
    ):
        n_bytes = len(text.encode())
        kept_bytes = plain.remove_spans(text.encode(), spans)
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert result_of(queries.repeated_string_report) == expected


def test_language_model_scores(result_of, docs):
    tree = plain.SuffixTree(
        [text for doc_id, text in docs if fold(doc_id, 5) != 1],
        TreeSettings(max_context=0),
    )
    actual = result_of(queries.language_model_scores)
    for (doc_id, text), row in zip(docs, actual, strict=True):
        n_tokens, n_known, baseline, _ = tree.score(text)
        assert row[:5] == (
            doc_id,
            fold(doc_id, 5) == 1,
            n_tokens,
            n_known,
            tree.n_tokens,
        )
        assert row[5] == pytest.approx(baseline, rel=1e-9)
    assert (
        sum(score - baseline for _, held_out, *_, baseline, score in actual if held_out)
        > 0
    )


def test_benchmark_leaks(result_of, docs, table):
    items = [
        " ".join(re.findall(r"\w+", text.lower()))
        for (text,) in table("benchmark", "text")
    ]
    texts = [" ".join(re.findall(r"\w+", text.lower())) for _, text in docs]
    expected = [any(item in text for item in items) for text in texts]
    assert (
        any(expected)
        and [row[1] for row in result_of(queries.benchmark_leaks)] == expected
    )


def test_toxicity_scores(result_of, docs, table):
    labels = dict(table("labels", "doc_id", "toxic"))
    actual = result_of(queries.toxicity_scores)
    assert [row[:2] for row in actual] == [
        (doc_id, fold(doc_id, 3) == 1) for doc_id, _ in docs
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted, *_ in actual
    )
    assert sum(row[3] == labels.get(row[0]) for row in actual) > 0.85 * len(labels)
    toxic_doc_predictions = [row[3] for row in actual if labels.get(row[0]) == 1]
    assert sum(toxic_doc_predictions) >= 0.5 * len(toxic_doc_predictions) > 0


def test_repeated_passage_report(result_of, docs):
    expected, texts = [], [text for _, text in docs]
    for (doc_id, text), spans in zip(
        docs, plain.find_repeated_passages(texts, "line", 20)
    ):
        kept_text = plain.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(kept_text),
                len(spans),
                spans,
                kept_text,
            )
        )
    assert result_of(queries.repeated_passage_report) == expected


def test_token_round_trip(result_of, docs):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in docs:
        token_ids = array("I", tokenizer.encode(text, add_special_tokens=False).ids)
        expected.append(
            (doc_id, len(token_ids), sha256(token_ids).hexdigest(), digest(text))
        )
    assert result_of(queries.token_round_trip) == expected


def test_infilling_examples(result_of, docs):
    expected = []
    for doc_id, text in docs:
        *split_fields, output = plain.build_infilling_example(doc_id, text)
        expected.append((doc_id, *split_fields, digest(output), digest(text)))
    assert result_of(queries.infilling_examples) == expected


def test_source_mix(result_of, table):
    docs = table("documents", "doc_id", "text", "source")
    source_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(plain.words(text))
    weights = {
        source: [3, 1, 2][i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = plain.allocate_capped_shares(
        weights, source_sizes + source_sizes, 1.5 * source_sizes.total()
    )
    for (doc_id, text, source), row in zip(
        docs, result_of(queries.source_mix), strict=True
    ):
        n_words = len(plain.words(text))
        target = pytest.approx(targets[source])
        assert (
            row[:4] == (doc_id, n_words, source_sizes[source], target)
            and row[4] <= 2 * n_words
        )
        sampled_sizes[source] += row[4]
    assert sampled_sizes == pytest.approx(targets, abs=MixSettings.block_words)


def test_spelling_variants(result_of, docs):
    texts = (text.encode().lower().decode() for _, text in docs)
    counts = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", text))
    assert result_of(queries.spelling_variants) == plain.find_spelling_variants(counts)


def test_page_texts(result_of, table):
    expected = []
    for page_id, url, page in table("pages", "page_id", "url", "html"):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert result_of(queries.page_texts) == expected


def test_cli_writes_report(spark, result_of, tiny_dir, output):
    main(["page_texts", tiny_dir, str(output)])
    assert rows(spark.read.parquet(str(output))) == result_of(queries.page_texts)
