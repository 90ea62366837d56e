import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from recolake.llm import text_cnn, toxicity
from recolake.llm.text_cnn import NetworkSettings
from recolake.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    classify_toxicity,
)
from tests.llm.corpus import documents, random_text
from tests.support import make_df, rows

# The insults are made up for the test.
INSULTS = ["grubnik", "snarfle", "dolthead", "muckwit"]


def get_word_slots(texts: list[str]) -> list[np.ndarray]:
    return [text_cnn.word_slots(pa.array([text]))[0] for text in texts]


def test_gradients_match_finite_differences():
    texts = ["a b c d", "b a", "", "c c e a"]
    labels = np.array([1, 0, 0, 1])
    network = text_cnn.train(get_word_slots(texts), labels, NetworkSettings(steps=1))
    network.embeddings[:] = np.random.default_rng(1).normal(
        size=network.embeddings.shape
    )
    network.filter_bias[:] = 0.1
    dense_grads, slots, slot_grads = text_cnn.compute_gradients(
        network, get_word_slots(texts), labels
    )
    embedding_grads = np.zeros(network.embeddings.shape)
    np.add.at(embedding_grads, slots, slot_grads)

    def compute_loss() -> float:
        return -np.log(abs(1 - labels - network.score(pa.array(texts)))).mean()

    for params, gradient in zip(
        vars(network).values(), [embedding_grads, *dense_grads], strict=True
    ):
        initial_loss = compute_loss()
        grad_norm = np.linalg.norm(gradient)
        params += 1e-3 * gradient / grad_norm
        assert (compute_loss() - initial_loss) / 1e-3 == pytest.approx(
            grad_norm, rel=0.01
        )
        params -= 1e-3 * gradient / grad_norm


def test_scores_match_reference_forward_pass(spark):
    rng = random.Random(11)
    texts = [random_text(rng, length) for length in [0, 1, 2, 3, 9, 40, 500]]
    network = text_cnn.train(
        get_word_slots(texts), np.arange(len(texts)) % 2, NetworkSettings(steps=20)
    )
    network.embeddings[:] = np.random.default_rng(2).normal(
        size=network.embeddings.shape
    )

    def compute_expected_score(text: str | None) -> float:
        padding = [np.zeros(network.embeddings.shape[1])] * network.width
        word_vectors = [
            network.embeddings[slots].sum(axis=0)
            for slots in get_word_slots([text or ""])[0]
        ]
        padded = [*padding, *word_vectors, *padding]
        logit = network.bias[0]
        windows = [
            np.concatenate(padded[start:][: network.width])
            for start in range(len(word_vectors) + 4)
        ]
        for kernel, bias, weight in zip(
            network.filters, network.filter_bias, network.weights
        ):
            logit += weight * max(0, *(kernel @ window + bias for window in windows))
        return 1 / (1 + np.exp(-logit))

    docs = list(enumerate([*texts, None, " \n", texts[4]]))
    actual = rows(
        toxicity.score_toxicity(documents(spark, docs), network), "doc_id", "score"
    )
    assert actual == [
        (doc_id, pytest.approx(compute_expected_score(text), abs=1e-6))
        for doc_id, text in docs
    ]
    assert len({score for _, score in actual}) == len(texts)


def test_wide_filters_learn_word_order():
    rng = random.Random(12)
    labels = np.arange(600) % 2
    texts = [
        f"{random_text(rng, 8)} {['go away', 'away go'][label]} {random_text(rng, 8)}"
        for label in labels
    ]
    network = text_cnn.train(
        get_word_slots(texts[:400]), labels[:400], NetworkSettings(embedding_rate=1)
    )
    assert ((network.score(pa.array(texts[400:])) > 0.5) == labels[400:]).mean() > 0.95


def test_held_out_documents_are_classified_on_full_text(spark, monkeypatch):
    rng = random.Random(13)
    original_train = toxicity.train
    train_sizes = []

    def make_text(is_toxic: bool, length: int) -> str:
        insult = rng.choice(INSULTS).title() * is_toxic
        return f"{random_text(rng, length)} {insult}! {random_text(rng, 5)}"

    def train_spy(texts, *args):
        train_sizes.append(len(texts))
        return original_train(texts, *args)

    docs = [
        (doc_id, make_text(doc_id % 5 == 0, rng.randint(5, 90)), "en")
        for doc_id in range(1500)
    ]
    docs += [(1500, make_text(True, 50_000), "en"), (1505, docs[0][1], "other")]
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000)],
    )
    monkeypatch.setattr(toxicity, "train", train_spy)
    classified_df = classify_toxicity(
        documents(spark, docs), labels, ToxicitySettings(max_train_docs=700)
    )
    actual = rows(classified_df, "doc_id", "rejected", "score")
    assert 600 < train_sizes[0] <= 700
    assert (
        np.mean(
            [rejected == (doc_id % 5 == 0) for doc_id, rejected, _ in actual[1000:]]
        )
        > 0.98
    )
    assert actual[-2][1] and actual[-1][2] == pytest.approx(actual[0][2])


def test_training_sample_is_not_held_in_memory(spark, monkeypatch):
    original_train, sizes = toxicity.train, {}
    text_expr = "repeat(concat('w', id, ' '), 5000) AS text"
    docs = spark.range(400).selectExpr("id AS doc_id", text_expr, "'en' AS lang")
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")

    def get_allocated_bytes() -> int:
        return tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()

    def train_spy(texts, *args):
        sizes.update(
            held=get_allocated_bytes() - baseline_bytes,
            sample=sum(slots.nbytes for slots in texts),
        )
        return original_train(texts, *args)

    monkeypatch.setattr(toxicity, "train", train_spy)
    tracemalloc.start()
    try:
        baseline_bytes = get_allocated_bytes()
        classify_toxicity(
            docs, labels, ToxicitySettings(network=NetworkSettings(steps=2))
        )
    finally:
        tracemalloc.stop()
    assert sizes["sample"] > 300 * 5000 * 8
    assert sizes["held"] < sizes["sample"] / 2


def test_calibrates_threshold_per_language(spark):
    cases = {
        "low": (0.105, 0.305),
        "high": (0.905, 0.975),
        "wide": (0.1, 0.9),
        None: (0.2, 0.405),
    }
    scored = [
        (lang, scores[toxic], toxic)
        for lang, scores in cases.items()
        for toxic in (0, 1)
    ] * 20
    scored = make_df(
        spark, "lang string, score double, toxic int", [*scored, ("rare", 0.2, 1)]
    )
    thresholds = dict(rows(calibrate_thresholds(scored, ToxicitySettings())))
    assert thresholds == {"low": 0.3, "high": 0.91, "wide": 0.7, None: 0.4}
