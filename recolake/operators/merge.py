"""Key-based deduplication, joins and upserts for Parquet tables, which have no native merge."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _select_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Map-side aggregation keeps hot keys cheap."""
    return _select_one_per_key(min_by, df, keys, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Map-side aggregation keeps hot keys cheap."""
    return _select_one_per_key(max_by, df, keys, order_by)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_semi").select(df.columns)


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return df.join(other.select(*keys), list(keys), "left_anti").select(df.columns)


def filter_new_or_greater(
    df: DataFrame, other: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the rows with no match in ``other``, or a greater ``value_column`` than their match."""
    joined = df.join(
        other.select(*keys, col(value_column).alias("_other")), list(keys), "left"
    )
    return joined.filter(
        col("_other").isNull() | (col(value_column) > col("_other"))
    ).drop("_other")


def insert_absent(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert the incoming rows with new keys, leaving current rows unchanged."""
    return current.unionByName(anti_join(incoming, current, keys))


def upsert(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert all incoming rows, replacing any current rows with the same key."""
    return anti_join(current, incoming, keys).unionByName(incoming)


def upsert_with_outcomes(
    current: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert and label each row with its ``outcome``: kept, inserted, same or replaced."""
    values = struct(*incoming.drop(*keys).columns)
    old, new = col("_old"), col("_new")
    outcome = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(new == old, "same")
        .otherwise("replaced")
    )
    return (
        current.select(*keys, values.alias("_old"))
        .join(incoming.select(*keys, values.alias("_new")), list(keys), "full")
        .withColumn("_row", coalesce(new, old))
        .select(*keys, "_row.*", outcome.alias("outcome"))
    )
