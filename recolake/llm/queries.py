"""Reports that each apply one operator to a whole table in ``data_dir``.

Large values, such as deduplicated text, are reported as hex-encoded SHA-256 digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
)

from recolake.llm.bpe import BytePairCodec, round_trip
from recolake.llm.corpus import total_span_length, text_or_empty
from recolake.llm.decontamination import find_benchmark_leaks
from recolake.llm.frames import frames_sha256
from recolake.llm.html_extraction import extract_main_text
from recolake.llm.infilling import fill_in_middle, restore_text
from recolake.llm.line_dedup import drop_common_lines
from recolake.llm.mixing import assign_cyclic_weights, mix_sources, word_count
from recolake.llm.near_dedup import SimilaritySettings, group_near_duplicates
from recolake.llm.passage_dedup import remove_repeated_passages
from recolake.llm.spelling import (
    SpellingSettings,
    group_spelling_variants,
    extract_words,
)
from recolake.llm.suffix_dedup import remove_repeated_strings
from recolake.llm.suffix_tree import fit_and_score
from recolake.llm.toxicity import ToxicitySettings, classify_toxicity
from recolake.operators.partitioning import repartition_small_scan
from recolake.sources.inputs import read_table
from recolake.sources.scratch import stage


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to fold 1. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report common lines dropped per document, at thresholds of 40 characters and 5 documents."""
    return drop_common_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group at similarity 0.85, and whether it is kept."""
    grouped = group_near_duplicates(
        _documents(spark, data_dir), SimilaritySettings(threshold=0.85)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing ``benchmark`` items and report the item with the most overlap."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_leaks(_documents(spark, data_dir), benchmark).select(
        "doc_id", "contaminated", "n_items", "item_id", "overlap", "answer_found"
    )


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document when dropping all copies of repeated 200-byte strings."""
    return remove_repeated_strings(
        _documents(spark, data_dir), keep_first=False
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_span_length(col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training.

    ``predicted`` uses the default threshold, and ``rejected`` the language-specific one.
    """
    labels = read_table(spark, data_dir, "labels")
    settings = ToxicitySettings()
    scored = classify_toxicity(
        _documents(spark, data_dir), labels.filter(~_is_held_out(3)), settings
    )
    return scored.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        "score",
        (col("score") >= settings.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    tree, scored = fit_and_score(_documents(spark, data_dir), training=~_is_held_out(5))
    return scored.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text after passage deduplication, along with the removed spans."""
    return remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id",
        length(text_or_empty()).cast("bigint").alias("n_chars"),
        total_span_length(col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        "removed",
        col("kept_text").alias("text"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE tokens and decode them back to text."""
    return round_trip(
        _documents(spark, data_dir), BytePairCodec.load(), packed=True
    ).select(
        "doc_id",
        expr("octet_length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from every row of ``pages``."""
    return extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", length("text").cast("bigint").alias("n_chars"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each document to a fill-in-the-middle example and restore the text from it."""
    return fill_in_middle(_documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("output").alias("output_sha256"),
        frames_sha256(restore_text("output", "form")).alias("restored_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document when source weights cycle through 3, 1 and 2."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = stage(_documents(spark, data_dir).select("doc_id", "source", size))
    mixed = mix_sources(
        doc_sizes, assign_cyclic_weights(doc_sizes, [3, 1, 2]), size=col("size")
    )
    shards = array_distinct("pieces.shard").alias("shards")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", shards
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the words in the corpus to their more frequent spellings, if any."""
    settings = SpellingSettings()
    words = extract_words(_documents(spark, data_dir), settings.min_length)
    return group_spelling_variants(words, settings)
