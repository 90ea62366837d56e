"""Tag autocomplete, implemented as an equi-join on name prefixes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    sequence,
    startswith,
)

AUTOCOMPLETE_KINDS = ("genre", "company", "franchise", "theme")

# Names are indexed by every prefix up to this length. Longer queries are truncated to this length
# for the join key, then compared in full.
_INDEXED_PREFIX_LENGTH = 16


def _match_prefixes(
    requests: DataFrame,
    tags: DataFrame,
    kinds: tuple[str, ...],
    name_columns: list[str],
) -> DataFrame:
    queries = (
        requests.filter(col("endpoint").isin(*(f"complete_{kind}" for kind in kinds)))
        .select("request_id", "endpoint", lower("q").alias("typed"))
        .distinct()
        .withColumn("beginning", left("typed", lit(_INDEXED_PREFIX_LENGTH)))
    )
    prefix_lengths = sequence(
        lit(0), least(length("name"), lit(_INDEXED_PREFIX_LENGTH))
    )
    prefixes = (
        tags.filter(col("tag_kind").isin(*kinds))
        .withColumn("endpoint", concat(lit("complete_"), "tag_kind"))
        .withColumn("name", explode(array_compact(array(*map(lower, name_columns)))))
        .withColumn("length", explode(prefix_lengths))
        .withColumn("beginning", left("name", "length"))
    )
    return queries.join(prefixes, ["endpoint", "beginning"]).filter(
        startswith("name", "typed")
    )


def tag_completions(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return all tags of each request's kind whose name starts with its query, ignoring case."""
    matches = _match_prefixes(requests, tags, AUTOCOMPLETE_KINDS, ["tag_name"])
    return matches.select("request_id", "tag_id", "tag_name")


def platform_completions(requests: DataFrame, tags: DataFrame) -> DataFrame:
    """Return captions of platforms whose name or abbreviation starts with each request's query."""
    matches = _match_prefixes(
        requests, tags, ("platform",), ["tag_name", "abbreviation"]
    )
    caption = concat(coalesce("abbreviation", lit("")), lit(" ("), "tag_name", lit(")"))
    return matches.select("request_id", "tag_id", caption.alias("caption")).distinct()
