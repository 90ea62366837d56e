"""Helpers for keying documents and joining operator results back to the input rows."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    size,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zip_with,
)

from recolake.session import apply_default_settings

SPANS = "array<struct<start:int,end:int>>"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    # ``lower`` is many times faster than ``translate``, but also lowercases non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _document_key() -> Column:
    # Struct field comparison is null-safe, so documents with a null id still match in joins.
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        when(col("text").isNotNull(), xxhash64("text")).alias("text_hash"),
    ).alias("doc")


def with_doc_key(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``doc`` key, which sorts by ``doc_id``, non-null ``text`` and ``extra_cols``."""
    apply_default_settings(docs.sparkSession)
    return docs.select(_document_key(), text_or_empty().alias("text"), *extra_cols)


def annotate(
    docs: DataFrame,
    annotations_df: DataFrame,
    result_cols: Mapping[str, Column],
    distinct: bool = False,
) -> DataFrame:
    """Add ``result_cols``, computed from ``doc``, ``text`` and the left-joined annotations.

    ``annotations_df`` must have at most one row per ``doc``. Input columns are temporarily aliased
    to avoid name collisions. If ``distinct`` is true, deduplicate to one row per document.
    """
    aliases = [f"input_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.select(_document_key(), "*").toDF("doc", *aliases)
    if distinct:
        keyed_df = keyed_df.dropDuplicates(["doc"])
    text_alias = aliases[[name.lower() for name in docs.columns].index("text")]
    passthrough_cols = {
        alias: name
        for alias, name in zip(aliases, docs.columns)
        if name.lower() not in result_cols
    }
    return (
        keyed_df.join(annotations_df, "doc", "left")
        .withColumn("text", text_or_empty(text_alias))
        .select(*passthrough_cols, *result_cols.values())
        .toDF(*passthrough_cols.values(), *result_cols)
    )


def remove_spans(value: Column, spans: Column) -> Column:
    """Remove sorted, disjoint, half-open ``SPANS`` from text or its bytes, returning a string."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(value))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(value, start + 1, end - start).cast("string"),
    )
    return when(size(spans) == 0, value.cast("string")).otherwise(
        array_join(segments, "")
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint ``SPANS``."""
    zero = lit(0).cast("bigint")
    return aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
