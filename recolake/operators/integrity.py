"""Checks and repairs for primary and foreign key constraints, which Parquet cannot enforce."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from recolake.operators.merge import anti_join


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("row_count"))


def _summarize_violations(counts: DataFrame, violation_count: Column) -> DataFrame:
    return counts.agg(
        zeroifnull(F.sum("row_count")).alias("total_rows"),
        zeroifnull(F.sum(violation_count)).alias("bad_rows"),
        count_if(violation_count > 0).alias("bad_keys"),
    )


def duplicate_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting all rows, duplicates beyond each key's first, and duplicated keys."""
    return _summarize_violations(_count_rows_per_key(df, keys), col("row_count") - 1)


def orphan_summary(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting all child rows, orphaned rows and distinct orphaned keys.

    A row is orphaned if its foreign key is non-null and missing from ``parent``.
    """
    parent_keys = parent.select(key).distinct().withColumn("known", lit(True))
    is_orphan = col(key).isNotNull() & col("known").isNull()
    counts = _count_rows_per_key(child, [key]).join(parent_keys, key, "left")
    return _summarize_violations(counts, when(is_orphan, col("row_count")))


def find_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null foreign keys missing from ``parent``, with their child ``row_count``."""
    return anti_join(
        _count_rows_per_key(child.dropna(subset=key), [key]), parent, [key]
    )


def without_orphans(child: DataFrame, missing: DataFrame, key: str) -> DataFrame:
    """Drop the rows whose foreign key is in ``missing``, the output of ``find_missing_keys``."""
    return anti_join(child, missing, [key])


def with_orphans_nulled(child: DataFrame, missing: DataFrame, key: str) -> DataFrame:
    """Null out the foreign keys listed in ``missing``, the output of ``find_missing_keys``."""
    flagged = child.join(missing.select(key, lit(True).alias("_orphan")), key, "left")
    valid_key = when(col("_orphan").isNull(), col(key))
    return flagged.withColumn(key, valid_key).select(child.columns)
