"""Toxicity detection with a convolutional classifier and per-language thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass
from tempfile import TemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    try_divide,
)

from recolake.llm.corpus import annotate, with_doc_key, text_or_empty
from recolake.llm.text_cnn import NetworkSettings, TextCnn, train, word_slots
from recolake.llm.words import GOLDEN_RATIO, as_binary_array, mix64, text_udf
from recolake.operators.partitioning import join_summary
from recolake.session import apply_default_settings
from recolake.sources.scratch import briefly_staged, scratch_tables, stage

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for classifier training and threshold calibration.

    The network is fitted on a hash-based sample of the labelled documents, capped at
    ``max_train_docs`` untruncated texts and ``max_train_bytes``. One in ``calibrate_one_in`` is
    always held out. Thresholds are calibrated on all labelled documents outside the sample. A
    language with fewer than ``min_calibration_docs`` of either label uses ``default_threshold``.
    """

    max_train_docs: int = 20_000
    max_train_bytes: int = 48 << 20
    calibrate_one_in: int = 10
    min_calibration_docs: int = 20
    default_threshold: float = 0.7
    network: NetworkSettings = NetworkSettings()


def _join_labels(keyed_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxic`` and drop unlabelled rows. Conflicting labels resolve to the maximum."""
    max_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    return join_summary(
        keyed_df.withColumn("doc_id", col("doc.doc_id")), max_labels, ["doc_id"]
    )


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return ``doc`` and ``toxic`` for the training sample, deduplicated by text hash."""
    sizes = with_doc_key(docs).select("doc", octet_length("text").alias("size"))
    candidates = (
        _join_labels(sizes.filter(col("size") <= settings.max_train_bytes), labels)
        .groupBy(col("doc.text_hash").alias("draw"))
        .agg(*(F.max(name).alias(name) for name in ("doc", "toxic", "size")))
        .filter(pmod("draw", lit(settings.calibrate_one_in)) != 0)
        .orderBy("draw")
        .limit(settings.max_train_docs)
        .toArrow()
    )
    sample = candidates.filter(
        np.cumsum(candidates["size"].to_numpy()) <= settings.max_train_bytes
    )
    return docs.sparkSession.createDataFrame(sample.select(["doc", "toxic"]))


def _trigram_minhash(slots: np.ndarray) -> int:
    """Return the MinHash of a text's word trigrams, which near-duplicates usually share."""
    words = np.pad(slots[:, 0].astype(np.uint64), 2)
    return int(
        mix64(
            (words[:-2] * GOLDEN_RATIO + words[1:-1]) * GOLDEN_RATIO + words[2:]
        ).min()
    )


def _unpack_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32).reshape(-1, 2)


@dataclass(frozen=True)
class _SpooledTexts(Sequence):
    """Texts encoded by ``word_slots``, read lazily from a file by offset and size."""

    file: BinaryIO
    spans: list[tuple[int, int]]

    def __len__(self) -> int:
        return len(self.spans)

    def __getitem__(self, index: int) -> np.ndarray:
        offset, size = self.spans[index]
        self.file.seek(offset)
        return _unpack_slots(self.file.read(size))


def _fit_classifier(
    docs: DataFrame, sample: DataFrame, settings: NetworkSettings
) -> TextCnn:
    """Train the classifier on the sample, deduplicated by MinHash and label.

    Many near-duplicates of a toxic text would otherwise make all of its words look toxic. The
    sample is streamed to the driver one partition at a time and spooled to a temporary file, so
    only one training batch is in memory.
    """

    def pack_slots(texts: pa.Array) -> pa.Array:
        slots, lengths = word_slots(texts)
        return as_binary_array(slots, 2 * lengths)

    train_df = (
        with_doc_key(docs)
        .join(broadcast(sample), "doc")
        .dropDuplicates(["doc"])
        .select(
            "doc.text_hash",
            "toxic",
            text_udf(pack_slots, "binary")("text").alias("slots"),
        )
    )
    with TemporaryFile() as spool:
        records, span_by_cluster = [], {}
        with briefly_staged(docs.sparkSession, train_df) as staged:
            for text_hash, label, packed in staged.toLocalIterator():
                span = spool.tell(), spool.write(packed)
                records.append(
                    (text_hash, _trigram_minhash(_unpack_slots(packed)), label, span)
                )
        for _, minhash, label, span in sorted(records):
            span_by_cluster.setdefault((minhash, label), span)
        labels = np.array([label for _, label in span_by_cluster], int)
        return train(
            _SpooledTexts(spool, [*span_by_cluster.values()]), labels, settings
        )


def score_toxicity(docs: DataFrame, network: TextCnn) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 that depends only on the row's full text."""
    apply_default_settings(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(vars(network))
    score_udf = text_udf(
        lambda texts: pa.array(TextCnn(**weights.value).score(texts)), "double", 1 << 17
    )
    return docs.withColumn("score", score_udf(text_or_empty()))


def calibrate_thresholds(scored_df: DataFrame, settings: ToxicitySettings) -> DataFrame:
    """Return the ``threshold`` with the best F1 for each ``lang`` that has enough labelled rows.

    F1 is computed from ``score`` and ``toxic``. Ties go to the threshold closest to the default.
    """
    is_toxic = col("toxic") == 1
    histogram = scored_df.groupBy(
        "lang", floor(col("score") * _THRESHOLD_STEPS).alias("bin")
    ).agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    is_flagged = (col("bin") >= col("step")).cast("int")
    true_pos, false_pos = (F.sum(col(name) * is_flagged) for name in ("toxic", "clean"))
    candidates = (
        histogram.withColumn("step", explode(lit(np.arange(1, _THRESHOLD_STEPS))))
        .groupBy("lang", (col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            try_divide(2 * true_pos, true_pos + false_pos + F.sum("toxic")).alias("f1"),
            least(F.sum("toxic"), F.sum("clean")).alias("support"),
        )
        .filter(col("support") >= settings.min_calibration_docs)
    )
    sort_key = struct(
        "f1", -F.abs(col("threshold") - settings.default_threshold), "threshold"
    )
    return candidates.groupBy("lang").agg(
        F.max(sort_key)["threshold"].alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and classify every document.

    Adds ``score``, the ``threshold`` for the row's ``lang``, and ``rejected`` (score >= threshold).
    Null is treated as a separate language, and labels other than 0 and 1 are ignored. If either
    class has no examples, every score is 0.5. A document duplicated across several languages gets
    the lowest of their thresholds.
    """
    with scratch_tables(docs.sparkSession) as stage_fn:
        sample = _sample_training_docs(docs, labels, settings)
        network = _fit_classifier(docs, sample, settings.network)
        # Wrap the language in a struct to make the join key null-safe.
        texts = with_doc_key(docs, struct("lang").alias("lang"))
        scores = stage_fn(score_toxicity(texts, network).drop("text"))
        holdout_df = _join_labels(
            scores.join(broadcast(sample), "doc", "left_anti"), labels
        )
        thresholds = stage_fn(calibrate_thresholds(holdout_df, settings))
        threshold = coalesce("threshold", lit(settings.default_threshold))
        doc_scores = stage(
            scores.join(thresholds, "lang", "left")
            .groupBy("doc")
            .agg(F.max("score").alias("score"), F.min(threshold).alias("threshold"))
        )
    output_columns = {
        "score": col("score"),
        "threshold": col("threshold"),
        "rejected": col("score") >= col("threshold"),
    }
    return annotate(docs, doc_scores, output_columns)
