"""Group the spelling variants in a corpus under their most frequent forms.

Words at edit distance 1 are identical outside any gap (a masked character range) containing the
edit. The longer word's length is therefore split into a few gaps, and words are compared only if
they match outside one of them. Oversized groups have their gap split again, and each group is then
compared in tiles (pairs of blocks). No pair is missed, and none is materialized as a row: each tile
emits only a neighbour count and the best neighbour per word.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from recolake.llm.corpus import ascii_lower, text_or_empty
from recolake.llm.edit_tiles import (
    GROUP_KEY,
    NEIGHBOURS_SCHEMA,
    TILE_KEY,
    neighbours_in_tiles,
)
from recolake.operators.merge import union_all
from recolake.operators.partitioning import join_exploded
from recolake.session import apply_default_settings
from recolake.sources.scratch import StageFn, scratch_tables, stage

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Number of narrower gaps that each refinement step splits a gap into.
_GAPS = 3


@dataclass(frozen=True)
class SpellingSettings:
    """Vocabulary thresholds and the minimum frequency ratio of a form to its variant.

    The other settings affect performance only, never the result: a group is split into blocks of
    about ``block_words`` words, and its gap is narrowed if it would exceed ``max_blocks`` blocks.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2.0
    block_words: int = 128
    max_blocks: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.block_words, self.max_blocks) < 1
            or self.dominance <= 1
        ):
            raise ValueError(f"sizes must be positive, and dominance above 1: {self}")


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters.

    Only A-Z is lowercased. Null and empty texts yield no rows, and duplicate input rows yield
    duplicate words.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


def _refine_groups(members: DataFrame) -> DataFrame:
    """Split each member's gap and assign the member to one group per narrower gap."""
    width = col("high") - col("low")
    bounds = [
        (col("low") + floor(width * i / _GAPS)).cast("int") for i in range(_GAPS + 1)
    ]
    gaps = (
        struct(low.alias("low"), high.alias("high"))
        for low, high in zip(bounds, bounds[1:])
    )
    prefix = left("word", "low")
    suffix = right("word", col("length") - col("high"))
    return (
        members.select("word", "n", "length", inline(array(*gaps)))
        .filter("low < high")
        .withColumn("outside", xxhash64("length", prefix, suffix))
    )


def _build_tiles(
    vocabulary: DataFrame, settings: SpellingSettings, stage_fn: StageFn
) -> DataFrame:
    """Replicate each word to every tile (``TILE_KEY``) that includes its ``block``."""
    word_length = length("word")
    members = vocabulary.withColumn(
        "length", explode(array(word_length, word_length + 1))
    )
    members = members.withColumns({"low": lit(0), "high": col("length")})
    needs_split = (col("blocks") > settings.max_blocks) & (col("high") - col("low") > 1)
    n_blocks = ceil(count("*") / settings.block_words).cast("int").alias("blocks")
    final_groups = []
    while True:
        members = _refine_groups(members)
        large_groups = stage_fn(
            members.groupBy(*GROUP_KEY).agg(n_blocks).filter("blocks > 1")
        )
        sized_members = join_exploded(members, large_groups, GROUP_KEY, "left").fillna(
            1, "blocks"
        )
        final_groups.append(sized_members.filter(~needs_split))
        if large_groups.filter(needs_split).isEmpty():
            break
        members = stage_fn(sized_members.filter(needs_split))

    return (
        union_all(final_groups)
        .withColumn("block", pmod(F.hash("word"), "blocks"))
        .withColumn("facing", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("first_block", least("block", "facing"))
        .withColumn("second_block", greatest("block", "facing"))
        .select(*TILE_KEY, "block", "word", "n")
    )


def _find_neighbours(tiles: DataFrame) -> DataFrame:
    """For each word with neighbours, return their count and the most frequent one as ``best``."""
    # Comparison is CPU-bound, so set the partition count to stop AQE from coalescing partitions.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most_frequent = F.min(struct(-col("best_n"), "best"))
    return (
        tiles.repartition(n_partitions, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block", desc("n"), "word")
        .mapInArrow(neighbours_in_tiles, NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            most_frequent["best"].alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _resolve_canonical_forms(forms: DataFrame, stage_fn: StageFn) -> DataFrame:
    """Resolve each word that has a form to the root of its chain of forms.

    Uses pointer jumping, so each iteration doubles the distance covered. Counts grow geometrically
    along a chain, so chains are short and only a few iterations are needed.
    """
    pointers = forms.dropna(subset="form").select("word", col("form").alias("root"))
    unresolved, resolved = pointers, []
    while True:
        joined = stage_fn(
            unresolved.join(pointers.toDF("root", "further"), "root", "left")
        )
        resolved.append(joined.filter(col("further").isNull()).select("word", "root"))
        unresolved = joined.dropna(subset="further").select(
            "word", col("further").alias("root")
        )
        pointers = union_all([*resolved, unresolved])
        if unresolved.isEmpty():
            return pointers


def group_spelling_variants(
    words: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Group spelling variants, given one row per ``word`` occurrence as from ``extract_words``.

    Returns one row per word with at least ``min_length`` code points and a count ``n`` of at least
    ``min_count``. ``n_near`` counts the other such words that differ by one inserted, deleted or
    substituted code point. The most frequent of those (ties broken by code point order) is the
    word's ``form`` if its count ``form_n`` is at least ``dominance`` times ``n``; otherwise both
    are null. ``root`` is the canonical form at the end of the chain of forms. Null words and other
    columns are ignored, and empty input gives empty output.
    """
    apply_default_settings(words.sparkSession)
    with scratch_tables(words.sparkSession) as stage_fn:
        word_counts = stage_fn(words.groupBy("word").agg(count("*").alias("n")))
        vocabulary = stage_fn(
            word_counts.filter(col("n") >= settings.min_count)
            .filter(length("word") >= settings.min_length)
            .repartition(
                int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word"
            )
        )
        is_variant = col("best_n") >= settings.dominance * col("n")
        neighbours = _find_neighbours(_build_tiles(vocabulary, settings, stage_fn))
        forms = stage_fn(
            vocabulary.join(neighbours, "word", "left").select(
                "word",
                "n",
                zeroifnull("n_near").alias("n_near"),
                when(is_variant, col("best")).alias("form"),
                when(is_variant, col("best_n")).alias("form_n"),
            )
        )
        return stage(
            forms.join(
                _resolve_canonical_forms(forms, stage_fn), "word", "left"
            ).select(
                "word",
                "form",
                coalesce("root", "word").alias("root"),
                "n",
                "n_near",
                "form_n",
            )
        )
