"""Line-level deduplication across documents, to remove menus, licences and other boilerplate."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
)

from recolake.functions.binding import let
from recolake.llm.corpus import annotate, ascii_lower, with_doc_key
from recolake.sources.scratch import scratch_tables, stage


def _drop_lines_at(lines: Column, dropped_positions: Column) -> Column:
    kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_positions)
    return array_join(transform(kept_positions, lambda position: lines[position]), "\n")


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents from all but the highest ``doc_id``.

    Texts are split on line feeds. Lines are normalised by trimming ASCII whitespace and
    lowercasing A-Z; normalised lines shorter than ``min_chars`` are always kept. Documents are
    counted by distinct ``doc_id``, so duplicate rows and lines repeated within a text count only
    once. An empty text is one empty line.

    Adds ``n_lines``, ``n_dropped`` and ``kept_text``. Only digests and positions are grouped, using
    partial aggregation, and each text is shuffled once, to join it with the positions to drop.
    """
    lines = split("text", "\n")
    with scratch_tables(docs.sparkSession) as materialise:
        occurrences = materialise(
            with_doc_key(docs)
            .select("doc", posexplode(lines).alias("position", "line"))
            .withColumn("line", btrim("line", lit(whitespace)))
            .filter(length("line") >= min_chars)
            .select(
                "doc", "position", unhex(md5(ascii_lower(col("line")))).alias("digest")
            )
        )
        common_lines = materialise(
            occurrences.select("digest", "doc.doc_id")
            .distinct()
            .groupBy("digest")
            .agg(count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .filter(col("n_docs") >= min_docs)
        )
        dropped_by_doc = stage(
            occurrences.join(common_lines, "digest")
            .filter(~col("doc.doc_id").eqNullSafe(col("keeper")))
            .groupBy("doc")
            .agg(sort_array(collect_set("position")).alias("dropped"))
        )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    output_columns = {
        "n_lines": size(lines).cast("bigint"),
        "n_dropped": size(dropped_positions).cast("bigint"),
        "kept_text": let(
            lines, lambda bound_lines: _drop_lines_at(bound_lines, dropped_positions)
        ),
    }
    return annotate(docs, dropped_by_doc, output_columns)
