"""Turn raw documents into training tokens in five stages, each reading the previous one's output.

A stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the columns of ``docs``.
Null text is treated as empty, and edge cases and empty tables follow the rules in ``recolake.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from recolake.llm.bpe import BytePairCodec, round_trip
from recolake.llm.corpus import text_or_empty
from recolake.llm.decontamination import find_benchmark_leaks
from recolake.llm.line_dedup import drop_common_lines
from recolake.llm.near_dedup import group_near_duplicates
from recolake.llm.toxicity import classify_toxicity
from recolake.operators.partitioning import repartition_small_scan
from recolake.sources.inputs import read_table
from recolake.sources.scratch import scratch_tables, stage


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs, plus a ``row`` struct that protects columns from overwrites."""
    return docs.select(
        "doc_id", "text", *extra_cols, struct(docs.drop("text")["*"]).alias("row")
    )


def _unpack_rows(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` in their original order."""
    return packed_df.select(
        *(
            "text" if name == "text" else col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on ``labels``.

    Texts are scored without truncation, null text is treated as empty, and duplicate rows are kept
    or dropped together. Nothing is dropped unless ``labels`` contains both classes.
    """
    scored_df = classify_toxicity(
        _pack_rows(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return _unpack_rows(scored_df.filter(~col("rejected")), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove common lines from each text and recompute ``n_chars``.

    All rows are kept, including duplicates and rows left empty. Null text becomes an empty string.
    """
    cleaned_df = drop_common_lines(_pack_rows(docs)).withColumn(
        "text", col("kept_text")
    )
    result_df = _unpack_rows(cleaned_df, docs)
    updated_cols = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return result_df.withColumns(updated_cols)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate cluster (0.8 similarity).

    Duplicate rows are kept once. Null and empty texts never match other texts, so they are kept.
    """
    return _unpack_rows(
        group_near_duplicates(_pack_rows(docs), distinct=True).filter("kept"), docs
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty benchmark
    items never match.
    """
    flagged_df = find_benchmark_leaks(
        _pack_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_df.filter(~col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text).

    All rows are kept. Null or empty text produces no tokens.
    """
    new_cols = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded_text") == text_or_empty(),
    }
    return (
        round_trip(docs, BytePairCodec.load())
        .withColumns(new_cols)
        .drop("decoded_text")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, apply_stage in cleaning_stages:
            docs = materialize(apply_stage(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
