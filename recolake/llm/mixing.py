"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in functions.

Each source's documents are concatenated in a seeded order and split into fixed-size blocks. A
*seat* is a slot for one block in the output. Seats go to the sources with the highest quotients
``votes / (2 * seats so far + 1)``, and shards are filled in that same order, so every shard
reflects the overall mix. Each source's seats are then filled with a seeded sample of its blocks.

Blocks are never materialised as rows: a document's sampled blocks are derived from its offset. This
handles both high cardinality (up to one source per document) and heavily skewed sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from recolake.functions.binding import let
from recolake.llm.corpus import text_or_empty
from recolake.operators.ordering import numbered, running_sums
from recolake.session import apply_default_settings
from recolake.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Hash bits that bucket each source into lanes, to sum offsets in parallel. Does not affect results.
_LANE_BITS = 14


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus, using each word at most ``max_repeats`` times.

    Blocks have ``block_words`` words, except the last of each source. Shards have about
    ``shard_blocks`` blocks, deviating from the mean by less than one block per source.
    """

    total_share: float = 1.5
    max_repeats: int = 2
    block_words: int = 64
    shard_blocks: int = 1 << 16
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.max_repeats, self.block_words, self.shard_blocks) < 1
            or self.total_share < 0
        ):
            raise ValueError(f"settings must be positive: {self}")


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def _source_key() -> Column:
    # Structs compare null fields as equal, which makes this join key null-safe.
    return struct(col("source").cast("string").alias("source")).alias("key")


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order, nulls last."""
    sources = numbered(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", 0
    )
    weights = lit([float(weight) for weight in cycle])
    return sources.select("source", weights[col("place") % len(cycle)].alias("weight"))


def allocate_capped_shares(sources: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` per ``key``: its share of ``total`` by ``weight``, limited to its ``cap``.

    Excess is redistributed until no target exceeds its cap (water-filling). Sources saturate in
    order of cap-to-weight ratio, so the final share per unit of weight is the maximum obtained by
    capping any prefix of that order.
    """
    weighted_sources = sources.filter("weight > 0").withColumn("all", lit(True))
    order = [(col("cap") / col("weight")).desc(), "key"]
    sum_columns = {"open_caps": col("cap"), "open_weight": col("weight")}
    total_cap = weighted_sources.agg(zeroifnull(F.sum("cap"))).first()[0]
    unit_share = (total - (total_cap - col("open_caps"))) / col("open_weight")
    running_totals = running_sums(
        weighted_sources, ["all"], order, sum_columns, split=True
    )
    max_unit_share = running_totals.agg(zeroifnull(F.max(unit_share))).first()[0]
    return sources.withColumn(
        "target", least(col("weight") * max_unit_share, "cap").cast("double")
    )


def apportion(parties: DataFrame, total_seats: int | None = None) -> DataFrame:
    """Add the ``seats`` allocated to each ``key`` in proportion to its ``votes``, up to its ``limit``.

    ``total_seats`` defaults to the rounded sum of the votes. Ties between quotients go to the
    lower key. The cutoff quotient is known to within half a seat per party, so only the seats in
    that range are enumerated and ranked.
    """
    votes = col("votes")
    exact_total = zeroifnull(F.sum(votes.cast("decimal(38,12)"))).cast("double")
    total_votes, n_parties = parties.agg(exact_total, count_if(votes > 0)).first()
    total_seats = round(total_votes) if total_seats is None else total_seats
    low, high = (
        max(total_seats + margin / 2, 0) / (total_votes or 1)
        for margin in (-n_parties, n_parties)
    )
    parties = parties.withColumns(
        {
            "sure": least(floor(votes * low), "limit"),
            "most": least(F.ceil(votes * high), "limit"),
        }
    )
    remaining_seats = total_seats - parties.agg(zeroifnull(F.sum("sure"))).first()[0]
    candidate_seats = parties.filter("most > sure").select(
        "key", "votes", explode(sequence("sure", col("most") - 1)).alias("seat")
    )
    quotient = votes / (2 * col("seat") + 1)
    ranked = numbered(candidate_seats, [quotient.desc(), "key"], "place")
    extra_seats = (
        ranked.filter(col("place") <= remaining_seats)
        .groupBy("key")
        .agg(count("*").alias("won"))
    )
    return (
        parties.join(extra_seats, "key", "left")
        .withColumn("seats", col("sure") + zeroifnull("won"))
        .drop("sure", "most", "won")
    )


def _source_quotas(
    lane_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and block ``quota``."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(nanvl("weight", lit(0))).alias("weight")
    )
    sources = stage(
        lane_sizes.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", col("source_size") * settings.max_repeats)
    )
    total_target = (
        settings.total_share * sources.agg(zeroifnull(F.sum("source_size"))).first()[0]
    )

    # Convert targets from words to blocks, allowing for the partial block that ends each full epoch.
    size = col("source_size")
    target = col("target")
    n_blocks = F.ceil(size / settings.block_words)
    full_epochs = floor(try_divide(target, size))
    target_blocks = (
        full_epochs * n_blocks + (target - full_epochs * size) / settings.block_words
    )
    is_capped = target >= col("cap")
    parties = allocate_capped_shares(sources, total_target).withColumns(
        {
            "votes": when(is_capped, 0.0).otherwise(target_blocks),
            "limit": n_blocks * settings.max_repeats,
        }
    )
    quota = when(is_capped, col("limit")).otherwise(col("seats")).alias("quota")
    return stage(apportion(parties).select("key", "source_size", "target", quota))


def _shard_for_seat(seat: Column) -> Column:
    """Return the shard for a source's seat. Each shard covers one range of quotients."""
    return floor((seat + 0.5) * col("n_shards") / col("quota"))


def shard_quotas(mixed: DataFrame) -> DataFrame:
    """Return the nonzero ``blocks`` count per ``source`` and ``shard`` for ``mix_sources`` output.

    Counts the seats whose quotients fall in the shard's range, regardless of which blocks fill them.
    """

    def count_seats_before(shard: Column) -> Column:
        return F.ceil(shard.cast("double") * col("quota") / col("n_shards") - 0.5)

    step = col("step")
    shard = when(col("quota") < col("n_shards"), _shard_for_seat(step)).otherwise(step)
    n_blocks = count_seats_before(shard + 1) - count_seats_before(shard)
    return (
        mixed.select("source", "quota", "n_shards")
        .filter("quota > 0")
        .distinct()
        .withColumn("step", explode(sequence(lit(0), least("quota", "n_shards") - 1)))
        .select("source", shard.alias("shard"), n_blocks.alias("blocks"))
    )


def _pieces(settings: MixSettings) -> Column:
    """Return the spans of a document that fall in sampled blocks, given its ``offset`` in the source."""
    block_size = settings.block_words
    offset = col("offset")
    size = col("size")
    n_full_blocks = expr(f"source_size div {block_size}")
    n_blocks = expr(f"(source_size + {block_size - 1}) div {block_size}")
    start_block = pmod(
        xxhash64(lit(settings.seed), "key"), greatest(n_full_blocks, lit(1))
    )

    def build_block_pieces(block: Column) -> Column:
        # Each epoch cycles through the full blocks from a seeded start; the partial block comes last.
        sample_rank = when(
            block < n_full_blocks, pmod(block - start_block, n_full_blocks)
        )
        sample_rank = coalesce(sample_rank, block)
        seats = when(
            sample_rank < col("quota"),
            sequence(sample_rank, col("quota") - 1, n_blocks),
        )
        start = block * block_size - offset
        return transform(
            coalesce(seats, array()),
            lambda seat: struct(
                _shard_for_seat(seat).alias("shard"),
                seat.alias("seat"),
                greatest(-start, lit(0)).alias("place"),
                greatest(start, lit(0)).alias("start"),
                least(start + block_size, size).alias("end"),
            ),
        )

    doc_blocks = expr(
        f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
    )
    return flatten(
        transform(when(size > 0, doc_blocks).otherwise(array()), build_block_pieces)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Sample word spans from each row according to the ``weight`` of its ``source``.

    Adds ``size`` (the word count of ``text`` by default); the source's ``source_size``, ``target``
    in words and ``quota`` in blocks; the overall ``n_shards``; ``taken`` (the number of sampled
    words, including repeats); and ``pieces``. Each piece is a half-open word span with its
    ``shard``, its block's ``seat`` and its offset within that block (``place``).

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weights resolve to the maximum. If the weighted sources cannot fill the total, each
    is repeated ``max_repeats`` times. Null texts and sizes count as 0. Duplicate rows each count
    and get their own offset, so they may be sampled differently. Results are deterministic.
    """
    apply_default_settings(docs.sparkSession)
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("bigint"), lit(0))
    )
    hash_columns = [name for name in docs.columns if name.lower() in ("doc_id", "text")]
    input_aliases = [f"input_{i}" for i in range(len(docs.columns))]
    rows = (
        docs.select(
            _source_key(), size, xxhash64(lit(settings.seed), *hash_columns), "*"
        )
        .toDF("key", "size", "draw", *input_aliases)
        .withColumn("lane", shiftright("draw", 64 - _LANE_BITS))
    )

    def sum_preceding(column: str, partition_by: list[str], *order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    lane_sizes = stage(rows.groupBy("key", "lane").agg(F.sum("size").alias("words")))
    quotas = _source_quotas(lane_sizes, weights, settings)
    n_shards = ceil(
        quotas.agg(zeroifnull(F.sum("quota"))).first()[0] / settings.shard_blocks
    )
    lane_ends = running_sums(
        lane_sizes, ["key"], ["lane"], {"lane_end": col("words")}, split=True
    )
    offset_in_lane = sum_preceding("size", ["key", "lane"], "draw", "size")
    mixed = (
        rows.join(stage(lane_ends.join(quotas, "key")), ["key", "lane"])
        .withColumn("offset", col("lane_end") - col("words") + offset_in_lane)
        .withColumn("n_shards", lit(n_shards).cast("bigint"))
        .withColumn("pieces", _pieces(settings))
        .withColumn(
            "taken", expr("aggregate(pieces, 0L, (sum, it) -> sum + it.end - it.start)")
        )
    )
    output_columns = [
        "size",
        "source_size",
        "target",
        "quota",
        "n_shards",
        "taken",
        "pieces",
    ]
    passthrough_columns = {
        alias: name
        for alias, name in zip(input_aliases, docs.columns)
        if name.lower() not in output_columns
    }
    return mixed.select(*passthrough_columns, *output_columns).toDF(
        *passthrough_columns.values(), *output_columns
    )


def extract_mixed_texts(mixed: DataFrame) -> DataFrame:
    """Explode ``mix_sources`` output into one row per piece with its ``text``, ready to be written.

    Pieces with the same ``source`` and ``seat``, ordered by ``place``, form one block.
    """

    def add_piece_texts(words: Column) -> Column:
        def extract_text(piece: Column) -> Column:
            positions = sequence(piece["start"], piece["end"] - 1)
            return array_join(
                transform(positions, lambda position: words[position]), " "
            )

        return transform(
            "pieces", lambda piece: piece.withField("text", extract_text(piece))
        )

    pieces = let(
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0), add_piece_texts
    )
    return mixed.select("doc_id", "source", inline(pieces))
