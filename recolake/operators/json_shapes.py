"""Extracting key paths from JSON documents of unknown schema, entirely within the JVM.

Each document is parsed into a variant and traversed breadth-first, several levels per iteration.
Between iterations, a document is one row holding its paths so far and its unexpanded nodes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    lit,
    md5,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from recolake.operators.merge import union_all
from recolake.sources.scratch import scratch_tables, stage

INVALID_SHAPE = "(invalid)"

LEVELS_PER_ROUND = 5

# Matches a quoted string literal, or the text between two string literals.
_JSON_SEGMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"]++'


def _parse_with_sentinel(text: Column, sentinel: Column) -> Column:
    """Parse ``[document, sentinel]`` into a variant, or return null if it is invalid JSON.

    The parser ignores trailing content, so the sentinel verifies that all the text was consumed.
    It also rejects duplicate keys, so a fallback prefixes each string with its index and the
    sentinel.
    """

    def prefix_string(segment: Column, index: Column) -> Column:
        prefixed = concat(
            lit('"'), index.cast("string"), sentinel, substr(segment, lit(2))
        )
        return when(segment.startswith('"'), prefixed).otherwise(segment)

    def try_parse(document: Column) -> Column:
        return try_parse_json(
            concat(lit("["), document, lit(',"'), sentinel, lit('"]'))
        )

    segments = regexp_extract_all(text, lit(_JSON_SEGMENT_PATTERN), 0)
    return coalesce(
        try_parse(text), try_parse(array_join(transform(segments, prefix_string), ""))
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode each ``node`` into its children. Only the first child inherits ``paths``.

    A scalar or empty node yields one row with a null node. Array elements keep the array's path.
    """
    children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    is_array = try_variant_get("value", "$", "array<variant>").isNotNull()
    key_name = expr("substring_index(key, mark, -1)")
    child_path = concat(
        concat_ws(".", "path", key_name), when(is_array, "[]").otherwise("")
    )
    return (
        nodes.lateralJoin(children, how="left")
        .withColumn("own", when(col("key").isNotNull(), child_path))
        .withColumns(
            {
                "paths": expr("array_append(if(pos > 0, array(), paths), own)"),
                "path": coalesce("own", "path"),
                "node": col("value"),
            }
        )
        .select(nodes.columns)
    )


def _expand_levels(documents: DataFrame) -> DataFrame:
    """Expand the nodes in ``closed`` by several levels, then aggregate to one row per document."""
    nodes = documents.select(
        "document", "mark", "paths", posexplode_outer("closed").alias("pos", "entry")
    ).selectExpr("document", "mark", "if(pos > 0, array(), paths) AS paths", "entry.*")
    for _ in range(LEVELS_PER_ROUND):
        nodes = _explode_children(nodes)
    exploded_paths = nodes.select("*", posexplode_outer("paths").alias("pos", "found"))
    unexpanded = when(
        col("node").isNotNull() & (col("pos") == 0), struct("path", "node")
    )
    return exploded_paths.groupBy("document", "mark").agg(
        collect_set("found").alias("paths"), collect_list(unexpanded).alias("closed")
    )


def json_shapes(df: DataFrame, json_column: str, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``keys``, which must be unique, and the ``shape`` of its ``json_column``.

    A shape is the sorted, comma-separated list of a document's distinct key paths. A path is the
    dot-separated keys from the root, with ``[]`` appended to array-valued keys. JSON nulls, scalars
    and empty objects are indistinguishable. Null input and invalid JSON yield ``INVALID_SHAPE``.
    """
    is_valid = try_variant_get("pair", "$[1]", "string") == col("mark")
    root = expr("struct(string(NULL) AS path, try_variant_get(pair, '$[0]') AS node)")
    documents = (
        df.select(struct(*keys).alias("document"), col(json_column).alias("text"))
        .withColumn("mark", md5("text"))
        .withColumn("pair", _parse_with_sentinel(col("text"), col("mark")))
        .select(
            "document",
            when(is_valid, col("mark")).alias("mark"),
            array().cast("array<string>").alias("paths"),
            when(is_valid, array(root)).alias("closed"),
        )
    )
    with scratch_tables(df.sparkSession) as materialize:
        finished = []
        while not finished or not documents.isEmpty():
            expanded = materialize(_expand_levels(documents))
            finished.append(expanded.filter(size("closed") == 0))
            documents = expanded.filter(size("closed") > 0)
        joined_paths = array_join(sort_array("paths"), ",")
        shape = when(col("mark").isNull(), INVALID_SHAPE).otherwise(joined_paths)
        return stage(union_all(finished).select("document.*", shape.alias("shape")))
