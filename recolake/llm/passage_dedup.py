"""Corpus-wide deduplication of lines and paragraphs, keeping the first occurrence.

Each text is exactly the concatenation of its units. Unit digests are grouped across the corpus with
a partial (map-side) min aggregation, so a unit that appears in most documents causes no skew.
"""

from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    encode,
    equal_null,
    inline,
    inline_outer,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from recolake.functions.binding import let
from recolake.llm.corpus import SPANS, annotate, with_doc_key
from recolake.llm.text_units import UNITS_SCHEMA, Units, extract_units_at
from recolake.llm.words import SLICE_BYTES, flatten_bytes, slices, text_udf
from recolake.operators.merge import union_all
from recolake.sources.scratch import StageFn, scratch_tables, stage

# Start and end offsets of a text span, in code points and in words.
_SPAN_COLUMNS = ["start", "end", "word_start", "word_end"]


def _merge_spans(spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    bounds = (
        agg(name).alias(name) for agg, name in zip([F.min, F.max] * 2, _SPAN_COLUMNS)
    )
    return (
        spans.withColumn("detached", col("start") > prev_max_end)
        .withColumn("run", count_if("detached").over(window))
        .groupBy("doc", "run")
        .agg(*bounds, *extra_aggs)
        .drop("run")
    )


def _find_duplicate_runs(texts: DataFrame, unit: str, stage_fn: StageFn) -> DataFrame:
    """Find runs of consecutive units whose digests already occurred earlier in the corpus.

    A run has a ``first`` or ``last`` edge if the adjacent word on that side is also adjacent to the
    earliest occurrence. Each edge locates the adjacent unit of both the duplicate (``own``) and
    the earliest occurrence (``earlier``).
    """
    occurrence = struct("doc", "position", "before", "after")
    earliest = col("earliest")

    def build_edge(step: int, word_col: str) -> Column:
        own, earlier = (
            struct(
                side["doc"].alias("doc"), (side["position"] + step).alias("position")
            )
            for side in (occurrence, earliest)
        )
        edge = struct(
            lit(step).alias("step"), own.alias("own"), earlier.alias("earlier")
        )
        return when(col(word_col) == earliest[word_col], edge)

    with scratch_tables(texts.sparkSession) as stage_intermediate:
        with scratch_tables(texts.sparkSession) as stage_large:
            hash_units = text_udf(
                lambda batch: Units.of(batch, unit).hashed(), UNITS_SCHEMA
            )
            units = stage_large(texts.select("doc", inline(hash_units("text"))))
            first_seen = stage_large(
                units.groupBy("digest", "check")
                .agg(
                    F.min(occurrence).alias("earliest"), count("*").alias("occurrences")
                )
                .filter("occurrences > 1")
            )
            duplicates = units.join(first_seen, ["digest", "check"]).filter(
                occurrence != earliest
            )
            edges = build_edge(-1, "before").alias("first"), build_edge(
                1, "after"
            ).alias("last")
            duplicate_spans = stage_intermediate(
                duplicates.select("doc", *_SPAN_COLUMNS, *edges)
            )
        edge_aggs = min_by("first", "start").alias("first"), max_by(
            "last", "start"
        ).alias("last")
        return stage_fn(_merge_spans(duplicate_spans, *edge_aggs))


def _extend_matches(runs: DataFrame, texts: DataFrame, stage_fn: StageFn) -> DataFrame:
    """Return the spans of words past each sentence run's edges that match the earlier text."""
    edges = runs.select(
        "doc", *_SPAN_COLUMNS, inline(array_compact(array("first", "last")))
    )
    positions_by_doc = (
        edges.select(inline(array("own", "earlier")))
        .groupBy("doc")
        .agg(collect_set("position").alias("positions"))
    )

    @arrow_udf("array<string>")
    def extract_sentences(batch: pa.Array, positions: pa.Array) -> pa.Array:
        chunks = slices(flatten_bytes(batch)[1], SLICE_BYTES)
        return pa.concat_arrays(
            [
                extract_units_at(batch[rows], positions[rows], "sentence")
                for rows in chunks
            ]
        )

    units = arrays_zip("positions", extract_sentences("text", "positions"))
    sentences = stage_fn(
        texts.join(positions_by_doc, "doc")
        .select("doc", inline_outer(units).alias("position", "unit"))
        .select(struct("doc", "position").alias("place"), "unit")
        .distinct()
    )

    def split_words_from_edge(unit: str) -> Column:
        words = regexp_extract_all(unit, lit(r"\S++\s*+"), 0)
        return when(col("step") > 0, words).otherwise(reverse(words))

    def words_match(own: Column, earlier: Column) -> Column:
        return equal_null(
            *(lower(btrim(word, lit(whitespace))) for word in (own, earlier))
        )

    matches = zip_with("own", "earlier", words_match)
    n_matching_words = (array_position(array_append(matches, False), False) - 1).cast(
        "int"
    )

    def get_extension(start: str, end: str, length: str) -> tuple[Column, Column]:
        offset = when(col("step") > 0, col(end)).otherwise(col(start) - col(length))
        return offset.alias(start), (offset + col(length)).alias(end)

    return (
        edges.join(sentences.toDF("own", "own_unit"), "own")
        .join(sentences.toDF("earlier", "earlier_unit"), "earlier")
        .withColumns(
            {side: split_words_from_edge(f"{side}_unit") for side in ("own", "earlier")}
        )
        .withColumn("words", n_matching_words)
        .withColumn("chars", F.length(array_join(F.slice("own", 1, col("words")), "")))
        .select(
            "doc",
            *get_extension("start", "end", "chars"),
            *get_extension(*_SPAN_COLUMNS[2:], "words"),
        )
    )


def _remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text, using fixed-width UTF-32 to avoid scanning for offsets."""
    # The decoder strips a leading byte order mark, so prepend one to protect any in the text.
    bom = lit("\ufeff".encode("utf-32-be"))

    def concat_remaining(encoded: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = substring(encoded, 4 * start + 1, 4 * (end - start))
            return decode(concat(bom, slice_bytes), "UTF-32")

        ends = array_append(spans["start"], F.length(text))
        return array_join(
            zip_with(array_prepend(spans["end"], 0), ends, decode_slice), ""
        )

    return when(size(spans) == 0, text).otherwise(
        let(encode(text, "UTF-32"), concat_remaining)
    )


def remove_repeated_passages(
    docs: DataFrame, unit: str | None = "line", min_words: int | None = 20
) -> DataFrame:
    """Keep the earliest occurrence of every line, or other ``unit``, and remove all later ones.

    Units are compared ignoring case and ASCII whitespace, and ordered by ``doc_id``, then text
    hash, then offset. A unit is removed together with its trailing whitespace.

    Line matching misses passages pasted into the middle of a line. Unless ``min_words`` is None,
    sentences are therefore hashed too, and duplicates are extended by the adjacent words they share
    with their earliest occurrence. These partial matches are removed only if they have at least
    ``min_words`` words, which preserves common phrases. If ``unit`` is None, only these passages
    are removed.

    Adds ``removed`` (spans as code point offsets into the original text) and ``kept_text``.
    """
    if unit is None and min_words is None:
        raise ValueError("either a unit or a least number of words is needed")
    texts = with_doc_key(docs)
    with scratch_tables(docs.sparkSession) as stage_fn:
        span_dfs = (
            [_find_duplicate_runs(texts, unit, stage_fn).select("doc", *_SPAN_COLUMNS)]
            if unit
            else []
        )
        if min_words is not None:
            runs = _find_duplicate_runs(texts, "sentence", stage_fn)
            extended = _merge_spans(
                runs.select("doc", *_SPAN_COLUMNS).union(
                    _extend_matches(runs, texts, stage_fn)
                )
            )
            span_dfs.append(
                extended.filter(col("word_end") - col("word_start") >= min_words)
            )
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias("spans")
        spans_by_doc = stage(
            _merge_spans(union_all(span_dfs)).groupBy("doc").agg(sorted_spans)
        )
    spans = coalesce("spans", array().cast(SPANS))
    return annotate(
        docs,
        spans_by_doc,
        {"removed": spans, "kept_text": _remove_text_spans(col("text"), spans)},
    )
