"""Exact deduplication of long substrings across a corpus, using suffix arrays.

The corpus suffix array is built in independent partitions. Suffixes with a long enough common
prefix share an anchor (a minimizer hash), so each anchor's suffixes can be sorted separately. They
are shuffled as *segments*, the bytes covered by a run of adjacent suffixes, and only if their
anchor occurs more than once.

Every suffix in such a segment is treated as a duplicate unless its partition reports it as
*unmatched*. So only the first of several identical segments has to be sorted, and no results need
to be joined back to the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from recolake.functions.binding import let
from recolake.functions.vectors import positions_within_lists
from recolake.llm.corpus import SPANS, annotate, with_doc_key, remove_spans
from recolake.llm.suffix_arrays import (
    split_by_anchor,
    longest_previous_factors,
    build_suffix_array,
)
from recolake.llm.words import (
    change_mask,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    slices,
    start_offsets,
    text_udf,
)
from recolake.sources.scratch import scratch_tables, stage

# Approximate limit on the number of suffixes when a task sorts several anchors in one batch.
_SORT_BATCH_SIZE = 8_192

_RUNS_SCHEMA = "array<struct<anchor:bigint,start:int,count:int,periodic:boolean>>"


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return the earliest occurrence of each distinct segment, with its number of ``copies``."""
    return (
        segments.groupBy("anchor", "bytes")
        .agg(
            F.min(struct("doc", "start")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("anchor", "bytes", "first.*", "copies")
    )


def _split_hot_anchors(
    segments: DataFrame, hot_anchors: DataFrame, depth: int
) -> DataFrame:
    """Split the segments of ``hot_anchors`` into single suffixes, each anchored by its own hash."""
    suffix_bytes = substring("bytes", col("offset") + 1, depth)
    suffixes = (
        segments.join(hot_anchors, "anchor", "left_semi")
        .withColumn("offset", explode(sequence(lit(0), length("bytes") - depth)))
        .withColumns({"bytes": suffix_bytes, "start": col("start") + col("offset")})
        .withColumn("anchor", xxhash64("bytes"))
    )
    return segments.join(hot_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_segments(suffixes)
    )


def _rebatch_by_anchor(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into small batches, keeping each anchor in a single batch."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        starts = np.flatnonzero(change_mask(batch["anchor"].to_numpy()))
        suffix_counts = np.add.reduceat(
            flatten_bytes(batch["bytes"])[1] - depth + 1, starts
        )
        for anchors in slices(suffix_counts[:-1], _SORT_BATCH_SIZE):
            yield batch[starts[anchors.start] : starts[anchors.stop]]
        buffer = [batch[starts[-1] :]]
    yield from buffer


def _find_unmatched_runs(
    segments: pa.RecordBatch, depth: int, keep_first: bool
) -> pa.RecordBatch:
    """Find runs of suffixes with no earlier match, or none at all if ``keep_first`` is false."""
    locations = pa.Table.from_batches([segments]).select(["doc", "start"]).flatten()
    sort_keys = [(name, "ascending") for name in locations.column_names]
    segments = segments.take(
        pc.sort_indices(locations, sort_keys, null_placement="at_start")
    )
    data, lengths = flatten_bytes(segments["bytes"])
    counts = lengths - depth + 1
    segment_indices = parent_indices(counts)
    order, lcp = build_suffix_array(
        data, concat_ranges(start_offsets(lengths), counts), depth
    )

    is_unmatched = np.empty(len(order), bool)
    is_unmatched[order] = longest_previous_factors(order, lcp) < depth
    if not keep_first:
        is_unmatched[order] &= longest_previous_factors(-order, lcp) < depth
        is_unmatched &= segments["copies"].to_numpy()[segment_indices] == 1

    run_starts = np.flatnonzero(change_mask(segment_indices, is_unmatched))
    run_lengths = np.diff(run_starts, append=len(is_unmatched))[
        is_unmatched[run_starts]
    ]
    run_starts = run_starts[is_unmatched[run_starts]]
    offsets = (
        segments["start"].to_numpy()[segment_indices[run_starts]]
        + positions_within_lists(counts)[run_starts]
    )
    return pa.record_batch(
        {
            "doc": segments["doc"].take(segment_indices[run_starts]),
            "start": offsets.astype(np.int32),
            "count": run_lengths.astype(np.int32),
        }
    )


def _covered_spans(runs: DataFrame, depth: int) -> DataFrame:
    """Return each document's ``spans`` covered by suffixes that appear in an odd number of runs."""
    endpoints = explode(array("start", col("start") + col("count")))
    edges_by_doc = (
        runs.select("doc", endpoints.alias("edge"))
        .groupBy("doc", "edge")
        .count()
        .filter(col("count") % 2 == 1)
        .groupBy("doc")
        .agg(sort_array(collect_list("edge")).alias("edges"))
    )

    # Edges alternate between the start and end of a range of duplicate suffixes. The last suffix
    # covers bytes past the end of its range, so its span may merge with the next one.
    def is_span_start(edge: Column, index: Column) -> Column:
        touches_previous = edge - get("edges", index - 1) < depth
        return (index % 2 == 0) & ~coalesce(touches_previous, lit(False))

    def is_span_end(edge: Column, index: Column) -> Column:
        touches_next = get("edges", index + 1) - edge < depth
        return (index % 2 == 1) & ~coalesce(touches_next, lit(False))

    spans = zip_with(
        F.filter("edges", is_span_start),
        F.filter("edges", is_span_end),
        lambda start, end: struct(
            start.alias("start"), (end + (depth - 1)).alias("end")
        ),
    )
    return edges_by_doc.select("doc", spans.alias("spans"))


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    max_anchor_suffixes: int = 200_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs earlier in the corpus.

    Texts are treated as UTF-8 bytes and ordered by ``doc_id``, then text hash. Matches may overlap
    or fall within one document, but never cross a document boundary. If ``keep_first`` is false,
    the earliest copy is removed too, and duplicate rows count as copies. Texts shorter than
    ``min_bytes`` are unchanged.

    Adds ``removed`` (the maximal removed byte spans) and ``kept_bytes``, which may contain partial
    characters where a span boundary splits one. An anchor with more than ``max_anchor_suffixes``
    distinct suffixes is spread across all tasks to limit skew, without affecting the result.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")

    def find_unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _rebatch_by_anchor(batches, min_bytes):
            yield _find_unmatched_runs(segments, min_bytes, keep_first)

    with scratch_tables(docs.sparkSession) as stage_fn:
        with scratch_tables(docs.sparkSession) as stage_intermediate:
            split_udf = text_udf(
                lambda texts: split_by_anchor(texts, min_bytes), _RUNS_SCHEMA, 1 << 15
            )
            runs = stage_intermediate(
                with_doc_key(docs).select("doc", inline(split_udf("text")))
            )
            occurrences = when(col("periodic"), 2).otherwise(1)
            anchor_counts = runs.groupBy("anchor").agg(
                F.sum(occurrences).alias("places")
            )
            repeated_anchors = stage_intermediate(
                anchor_counts.filter(col("places") > 1).select("anchor")
            )
            candidates = stage_fn(
                runs.join(repeated_anchors, "anchor")
                .groupBy("doc")
                .agg(collect_set(struct("anchor", "start", "count")).alias("runs"))
            )

        def extract_segments(data: Column) -> Column:
            def build_segment(run: Column) -> Column:
                segment_bytes = substring(
                    data, run["start"] + 1, run["count"] + (min_bytes - 1)
                )
                return run.withField("bytes", segment_bytes)

            return transform("runs", build_segment)

        segment_cols = inline(let(col("text").cast("binary"), extract_segments))
        raw_segments = (
            with_doc_key(docs)
            .join(candidates, "doc")
            .select("doc", segment_cols, lit(1).alias("copies"))
        )
        segments = stage_fn(_deduplicate_segments(raw_segments))
        suffix_counts = segments.groupBy("anchor").agg(
            F.sum(length("bytes") - min_bytes + 1).alias("n")
        )
        hot_anchors = stage_fn(
            suffix_counts.filter(col("n") > max_anchor_suffixes).select("anchor")
        )

        candidate_runs = candidates.select("doc", inline("runs")).drop("anchor")
        unmatched_runs = (
            _split_hot_anchors(segments, hot_anchors, min_bytes)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(find_unmatched, candidate_runs.schema)
        )
        spans_by_doc = stage(
            _covered_spans(candidate_runs.unionByName(unmatched_runs), min_bytes)
        )

    spans = coalesce("spans", array().cast(SPANS))
    kept_bytes = let(col("text").cast("binary"), lambda data: remove_spans(data, spans))
    return annotate(
        docs, spans_by_doc, {"removed": spans, "kept_bytes": kept_bytes.cast("binary")}
    )
