"""Streaming state for ratings, keyed by user and game.

The stored ratings seed the stream once, in its first micro-batch. After that, each key's state has
everything needed to compute its next row. A micro-batch therefore accesses only its own keys in
Spark's state store, regardless of their distribution, and never reads the ratings table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    struct,
    when,
)

from recolake.operators.ratings import RATING_KEY
from recolake.operators.site_writes import request_order

# A post or an estimate. Taking the max selects the latest request, then the lowest app_id in it.
_WRITE_SCHEMA = "struct<order:struct<requested_at:timestamp_ntz,request_id:bigint>,rank:bigint,rating:int>"


def _aggregate_state(
    stored_ratings: DataFrame, posts: DataFrame | None, rated: DataFrame | None
) -> DataFrame:
    """Aggregate the stored row, first and latest post, and latest estimate per user and game.

    All import times are retained only when both posts and imports are given, since a late-arriving
    post can change which imports precede the first post.
    """
    events = stored_ratings.select(
        *RATING_KEY, struct("rating", "estimated", "created_at").alias("row")
    )
    for name, writes, tie_break in [
        ("post", posts, "0L"),
        ("estimate", rated, "~app_id"),
    ]:
        write_struct = struct(
            request_order().alias("order"), expr(f"{tie_break} AS rank"), "rating"
        )
        if writes is None:
            events = events.withColumn(name, lit(None).cast(_WRITE_SCHEMA))
        else:
            events = events.unionByName(
                writes.select(*RATING_KEY, write_struct.alias(name)), True
            )
    has_both_sources = posts is not None and rated is not None
    imports = (
        collect_set("estimate.order")
        if has_both_sources
        else array(F.max("estimate")["order"])
    )
    return events.groupBy(*RATING_KEY).agg(
        *(F.max(name).alias(name) for name in ("row", "post", "estimate")),
        F.min("post.order").alias("first_post"),
        imports.alias("imports"),
    )


def compute_rating_updates(
    stored_ratings: DataFrame,
    posts: DataFrame | None = None,
    rated: DataFrame | None = None,
) -> DataFrame:
    """Compute ratings from valid ``posts`` and ``rated`` imports, as if in event-time order.

    In update mode, each micro-batch emits the keys it wrote to, along with their ``stored_rating``.
    Imports are ignored after a key's first post, or if its stored rating is explicit.
    """
    first_post = col("first_post")
    has_post = col("post").isNotNull()
    allows_imports = coalesce("row.estimated", lit(True))

    def is_eligible_import(order: Column) -> Column:
        return allows_imports & (first_post.isNull() | (order < first_post))

    imported_at = array_max(F.filter("imports", is_eligible_import))["requested_at"]
    first_posted_at = when(col("row").isNull(), first_post["requested_at"])
    return (
        _aggregate_state(stored_ratings, posts, rated)
        .filter(has_post | (col("estimate").isNotNull() & allows_imports))
        .select(
            *RATING_KEY,
            coalesce("post.rating", "estimate.rating").alias("rating"),
            (~has_post).alias("estimated"),
            coalesce(imported_at, "row.created_at", first_posted_at).alias(
                "created_at"
            ),
            coalesce("post.order.requested_at", imported_at).alias("updated_at"),
            col("row.rating").alias("stored_rating"),
        )
    )
