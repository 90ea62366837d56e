"""Cluster near-duplicate documents using HyperMinHash LSH and exact Jaccard verification.

An LSH bucket may hold a large share of the corpus, so its pairs are never fully materialised:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is compared with the pivot (most central node) of each of its buckets, which connects
   a group of duplicates in linear time.
3. Nodes that remain unconnected are compared with the rest of their bucket in bounded-size tiles,
   which emit only edges that merge two groups. No edge that affects the result is lost.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from recolake.functions.vectors import as_list_array
from recolake.llm import hyperminhash
from recolake.llm.corpus import annotate, with_doc_key
from recolake.llm.hyperminhash import (
    BUCKETS,
    as_registers,
    may_reach_threshold,
    shingle_sets,
)
from recolake.llm.words import (
    as_binary_array,
    as_struct_array,
    list_sums,
    mix64,
    concat_ranges,
    start_offsets,
    text_udf,
)
from recolake.operators.components import connected_components
from recolake.operators.partitioning import join_summary
from recolake.sources.scratch import scratch_tables, stage


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their sets of ``shingle_words``-word shingles meet the Jaccard ``threshold``.

    ``tile_shingles`` is the approximate shingle limit per side of a tile. It does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tile_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def holds(self, overlap: Column | np.ndarray, size_sum: Column | np.ndarray):
        """Check whether sets sharing ``overlap`` shingles meet the threshold, in exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's ``n_shingles``, ``sketch`` and 128-bit shingle set ``digest``."""

    def summarise(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, similarity.shingle_words)
        digests = np.column_stack(
            [list_sums(shingles, sizes), list_sums(mix64(~shingles), sizes)]
        )
        return as_struct_array(
            n_shingles=sizes,
            digest=as_binary_array(digests, np.full(len(sizes), 2)),
            sketch=as_binary_array(
                hyperminhash.sketch(shingles, sizes), np.full(len(sizes), BUCKETS)
            ),
        )

    summary = text_udf(summarise, "n_shingles bigint, digest binary, sketch binary")(
        "text"
    )
    return (
        with_doc_key(docs)
        .select("doc", summary.alias("summary"))
        .select("doc", "summary.*")
    )


def _compute_lsh_buckets(nodes: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Hash each band of each node's sketch registers to an LSH ``bucket``."""
    band_width = hyperminhash.band_width(similarity.threshold)
    band_starts = lit(
        np.arange(BUCKETS // band_width, dtype=np.int32) * 2 * band_width + 1
    )
    bucket = xxhash64("start", substring("sketch", col("start"), 2 * band_width))
    return nodes.withColumn("start", explode(band_starts)).select(
        "node", bucket.alias("bucket")
    )


def _with_shingles(
    nodes: DataFrame, docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add each node's full set of ``shingles``, computed from a representative document."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, similarity.shingle_words)
        return as_list_array(shingles.view(np.int64), sizes)

    texts = with_doc_key(docs).join(nodes, "doc").dropDuplicates(["doc"])
    return texts.withColumn(
        "shingles", text_udf(compute_shingles, "array<bigint>")("text")
    ).drop("text")


def _verify_pairs(
    pairs: DataFrame, node_features: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Filter ``(node, pivot)`` pairs by the sketch estimate, then by exact Jaccard similarity."""

    def join_features(df: DataFrame, *columns: str) -> DataFrame:
        features = node_features.select("node", *columns)
        pivot_features = features.toDF("pivot", *(f"pivot_{name}" for name in columns))
        return df.join(features, "node").join(pivot_features, "pivot")

    @arrow_udf("boolean")
    def is_candidate(
        left: pa.Array, n_left: pa.Array, right: pa.Array, n_right: pa.Array
    ) -> pa.Array:
        sketch_args = (
            as_registers(left),
            n_left.to_numpy(),
            as_registers(right),
            n_right.to_numpy(),
        )
        return pa.array(may_reach_threshold(similarity.threshold, *sketch_args))

    candidates = join_features(pairs, "sketch", "n_shingles").where(
        is_candidate("sketch", "n_shingles", "pivot_sketch", "pivot_n_shingles")
    )
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_match = similarity.holds(overlap, col("n_shingles") + col("pivot_n_shingles"))
    return join_features(candidates, "shingles").where(is_match).select(*pairs.columns)


def _build_tiles(memberships: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Partition each multi-group bucket into a grid of tiles comparing its outliers with all its nodes.

    An outlier (``stray``) is a node outside the bucket's largest ``group`` by weight. Outliers form
    the probe side (``asks``) of one row of tiles; every node is a candidate (``answers``) in one column.
    """

    def count_blocks(weight: Column) -> Column:
        return least(ceil(weight / similarity.tile_shingles), F.sum("nodes"))

    bucket_grids = (
        memberships.groupBy("bucket", "group")
        .agg(
            F.sum(col("n_shingles") + BUCKETS).alias("weight"),
            count("*").alias("nodes"),
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "group"))["group"].alias("heaviest"),
            count_blocks(F.sum("weight") - F.max("weight")).alias("rows"),
            count_blocks(F.sum("weight")).alias("columns"),
        )
        .where(col("rows") > 0)
    )
    is_outlier = col("group") != col("heaviest")
    n_rows = col("rows")
    n_columns = col("columns")
    row_start = pmod(xxhash64("node"), n_rows) * n_columns
    column = pmod(xxhash64("node"), n_columns)
    row_tiles = when(
        is_outlier, sequence(row_start, row_start + n_columns - 1)
    ).otherwise(array())
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    tile = col("tile")
    return (
        join_summary(memberships, bucket_grids, ["bucket"])
        .withColumn("tile", explode(array_union(row_tiles, column_tiles)))
        .select(
            "bucket",
            "tile",
            "node",
            "group",
            is_outlier.alias("stray"),
            (is_outlier & (tile - tile % n_columns == row_start)).alias("asks"),
            (tile % n_columns == column).alias("answers"),
        )
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return the verified edges in a tile that each merge two previously separate groups."""
    nodes, is_outlier, is_probe, is_candidate, sizes = (
        tile[name].to_numpy()
        for name in ("node", "stray", "asks", "answers", "n_shingles")
    )
    groups = tile["group"].to_numpy().copy()
    sketches = as_registers(tile["sketch"].combine_chunks())
    shingles, unique_shingles = pd.factorize(
        tile["shingles"].combine_chunks().flatten().to_numpy()
    )
    starts = start_offsets(sizes)
    in_probe = np.zeros(len(unique_shingles), bool)
    edges = []
    for probe in np.flatnonzero(is_probe):
        # Each pair of outliers appears twice in the grid, so only probe from the lower node ID.
        others = np.flatnonzero(
            is_candidate
            & (groups != groups[probe])
            & (~is_outlier | (nodes > nodes[probe]))
        )
        sketch_args = sketches[probe], sizes[probe], sketches[others], sizes[others]
        if not len(others) or not len(
            others := others[may_reach_threshold(similarity.threshold, *sketch_args)]
        ):
            continue
        probe_shingles = shingles[starts[probe] :][: sizes[probe]]
        in_probe[probe_shingles] = True
        overlap = list_sums(
            in_probe[shingles[concat_ranges(starts[others], sizes[others])]],
            sizes[others],
        )
        in_probe[probe_shingles] = False
        matched_groups = np.unique(
            groups[others[similarity.holds(overlap, sizes[probe] + sizes[others])]]
        )
        edges += [{"a": groups[probe], "b": group} for group in matched_groups]
        groups[np.isin(groups, matched_groups)] = groups[probe]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _find_duplicate_edges(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: SimilaritySettings,
    materialise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full set of verified pairs."""
    node_buckets = _compute_lsh_buckets(nodes, similarity)
    shared_buckets = materialise(
        node_buckets.groupBy("bucket").count().where(col("count") > 1)
    )
    memberships = materialise(node_buckets.join(shared_buckets, "bucket"))
    # The node with the most bucket collisions is the most likely original among its duplicates.
    centrality = memberships.groupBy("node").agg(F.sum("count").alias("reach"))
    candidate_nodes = nodes.select("node", "doc", "n_shingles", "sketch").join(
        centrality, "node"
    )
    node_features = materialise(_with_shingles(candidate_nodes, docs, similarity))

    memberships = memberships.join(
        node_features.select("node", "reach", "n_shingles"), "node"
    )
    pivots = memberships.groupBy("bucket").agg(
        F.max(struct("reach", "node")).alias("centre")
    )
    memberships = materialise(
        join_summary(memberships, pivots, ["bucket"])
        .select(
            "bucket", "node", "n_shingles", "centre", col("centre.node").alias("pivot")
        )
        .where(col("node") != col("pivot"))
    )
    pivot_edges = materialise(
        _verify_pairs(
            memberships.select("node", "pivot", "centre").distinct(),
            node_features,
            similarity,
        )
    )

    groups = pivot_edges.groupBy("node").agg(F.max("centre")["node"].alias("group"))
    memberships = memberships.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tile_edges = (
        _build_tiles(memberships, similarity)
        .join(
            node_features.select("node", "n_shingles", "sketch", "shingles").hint(
                "merge"
            ),
            "node",
        )
        .groupBy("bucket", "tile")
        .applyInArrow(find_edges, "a bigint, b bigint")
    )
    return tile_edges.union(pivot_edges.select("node", "pivot"))


def _assign_group_ids(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return ``n_shingles`` and the group's ``lowest_id`` for each ``doc`` with at least one word."""
    with scratch_tables(docs.sparkSession) as materialise:
        sketches = materialise(_compute_sketches(docs, similarity)).where(
            col("n_shingles") > 0
        )
        nodes = materialise(
            sketches.groupBy("digest", "n_shingles")
            .agg(
                F.min("doc.doc_id").alias("lowest_id"),
                F.min("doc").alias("doc"),
                first("sketch").alias("sketch"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        components = connected_components(
            _find_duplicate_edges(docs, nodes, similarity, materialise)
        )
        nodes = nodes.join(components, "node", "left").select(
            "digest", "lowest_id", coalesce("component", "node").alias("component")
        )
        group_ids = nodes.groupBy("component").agg(
            F.min("lowest_id").alias("lowest_id")
        )
        labelled_nodes = join_summary(nodes.drop("lowest_id"), group_ids, ["component"])
        doc_groups = sketches.join(labelled_nodes, "digest").select(
            "doc", "n_shingles", "lowest_id"
        )
        return stage(doc_groups.distinct())


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    distinct: bool = False,
) -> DataFrame:
    """Group near-duplicate documents into connected components and flag one of each to keep.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts
    as one shingle, and a text with no words matches nothing.

    Adds ``n_shingles``, ``component_id`` (the group's lowest ``doc_id``; null only if all are
    null) and ``kept`` (whether the row has that ID). Duplicate rows are all returned unless
    ``distinct`` is set, which returns only one of them.
    """
    component_id = coalesce("lowest_id", "doc.doc_id")
    output_columns = {
        "n_shingles": zeroifnull("n_shingles"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(col("doc.doc_id")),
    }
    return annotate(docs, _assign_group_ids(docs, similarity), output_columns, distinct)
