"""Surrogate ids from a single sequence for all raters: tags, reviewers and store accounts.

The id map assigns a ``shared_id`` to each natural key ``(rater_kind, rater_key)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from recolake.operators.merge import first_per_key, union_all
from recolake.operators.ordering import numbered
from recolake.sources.scratch import stage

REVIEWER_KIND = "reviewer"
ACCOUNT_KIND = "account"
SITE_USER_KIND = "user"
RATER_KEY = ["rater_kind", "rater_key"]


def with_rater_key(df: DataFrame, kind: Column | str, key_column: str) -> DataFrame:
    """Add the ``rater_kind`` and ``rater_key`` columns. ``kind`` is a column or a literal."""
    return df.withColumns(
        {"rater_kind": lit(kind), "rater_key": col(key_column).cast("string")}
    )


def next_free_id(*used_ids: DataFrame) -> int:
    """Return the maximum id in the single-column DataFrames plus one, or 1 if all are empty."""
    max_id = union_all(ids.toDF("id") for ids in used_ids).agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def assign_new_ids(raters: DataFrame, first_id: int = 1) -> DataFrame:
    """Build id map rows by assigning consecutive ids from ``first_id`` to distinct raters.

    Tags come first, then reviewers, then accounts. Numeric tag and account keys sort numerically.
    """
    return numbered(raters, _id_assignment_order(), "shared_id", first_id)


def _id_assignment_order() -> list[Column]:
    kind = col("rater_kind")
    key = col("rater_key")
    numeric_key = when(kind != REVIEWER_KIND, key.try_cast("bigint"))
    return [kind == ACCOUNT_KIND, kind == REVIEWER_KIND, kind, numeric_key, key]


def _is_tag() -> Column:
    return ~col("rater_kind").isin(SITE_USER_KIND, REVIEWER_KIND, ACCOUNT_KIND)


def find_id_collisions(id_map: DataFrame) -> DataFrame:
    """Return the raters whose ids collide, ranked by priority in ``claim`` (1 is the highest).

    Site users rank first because sessions and links reference them; the rest follow the order of
    ``assign_new_ids``. Each load adds at most one rater per id, so window partitions stay small.
    """
    id_window = Window.partitionBy("shared_id")
    priority_window = id_window.orderBy(
        col("rater_kind") != SITE_USER_KIND, *_id_assignment_order()
    )
    window_columns = {
        "claim": row_number().over(priority_window),
        "holders": count("*").over(id_window),
    }
    return id_map.withColumns(window_columns).filter("holders > 1").drop("holders")


def resolve_id_collisions(id_map: DataFrame) -> DataFrame:
    """Map each colliding rater's ``old_id`` to a ``new_id``.

    The highest-priority rater keeps the id, and the others are assigned unused ids.
    """
    collisions = stage(
        find_id_collisions(id_map).withColumnRenamed("shared_id", "old_id")
    )
    first_id = next_free_id(id_map.select("shared_id"))
    reassigned = numbered(
        collisions.filter("claim > 1"), ["old_id", "claim"], "new_id", first_id
    )
    return (
        collisions.filter("claim = 1")
        .withColumn("new_id", col("old_id"))
        .unionByName(reassigned)
    )


def get_id_remappings(resolved: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the id changes to apply to a table of one rater ``kind`` (tags by default).

    Its rows reference raters by id only, so they follow the highest-priority rater of that kind.
    """
    raters_of_kind = resolved.filter(col("rater_kind") == kind if kind else _is_tag())
    return first_per_key(raters_of_kind, ["old_id"], ["claim"]).filter(
        "old_id != new_id"
    )


def remap_ids(
    df: DataFrame, id_column: str, remappings: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Set ``id_column`` to ``new_id`` in rows that match on ``old_id`` and ``extra_keys``."""
    id_lookup = remappings.select(*extra_keys, col("old_id").alias(id_column), "new_id")
    joined = df.join(id_lookup, [*extra_keys, id_column], "left")
    return joined.withColumn(id_column, coalesce("new_id", id_column)).select(
        df.columns
    )


def with_user_ids(df: DataFrame, id_map: DataFrame) -> DataFrame:
    """Add each rater's shared id as ``user_id``. Rows of unmapped raters are dropped."""
    return df.join(id_map.withColumnRenamed("shared_id", "user_id"), RATER_KEY)


def account_ids(id_map: DataFrame) -> DataFrame:
    """Return the ``account_id`` and ``user_id`` of every account in the id map."""
    return id_map.filter(col("rater_kind") == ACCOUNT_KIND).select(
        col("rater_key").try_cast("bigint").alias("account_id"),
        col("shared_id").alias("user_id"),
    )


def with_shared_tag_ids(df: DataFrame, tags: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace ``tag_id`` in a tag or link DataFrame with the tag's shared id from the id map."""
    id_lookup = with_rater_key(tags, col("tag_kind"), "source_id").join(
        id_map, RATER_KEY
    )
    return (
        df.join(id_lookup.select("tag_id", "shared_id"), "tag_id")
        .withColumn("tag_id", col("shared_id"))
        .select(df.columns)
    )
