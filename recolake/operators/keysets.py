"""Keyset pagination over a table's composite key, for incremental extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by

from recolake.operators.ordering import numbered


def batch_bounds(df: DataFrame, keys: Sequence[str], batch_size: int) -> DataFrame:
    """Split the sorted distinct keys into batches; return each one's first key, last key and size."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one key")
    numbered_keys = numbered(df.select(*keys).distinct(), keys, "position", start=0)
    return numbered_keys.groupBy(
        expr(f"position div {batch_size:d}").alias("batch_no")
    ).agg(
        *(min_by(key, "position").alias(f"first_{key}") for key in keys),
        *(max_by(key, "position").alias(f"last_{key}") for key in keys),
        count("*").alias("key_count"),
    )


def get_keyset_page(
    df: DataFrame, start_key: Mapping[str, object], page_size: int
) -> DataFrame:
    """Return the next ``page_size`` distinct keys at or after ``start_key``.

    ``start_key`` maps key columns to values. The lower bound is expanded into per-column
    comparisons to allow predicate pushdown.
    """
    *leading, (name, value) = start_key.items()
    predicate = col(name) >= value
    for name, value in reversed(leading):
        predicate = (col(name) > value) | ((col(name) == value) & predicate)
    return (
        df.filter(predicate)
        .select(*start_key)
        .distinct()
        .orderBy(*start_key)
        .limit(page_size)
    )
