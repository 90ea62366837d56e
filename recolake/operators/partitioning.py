"""Partitioning and join helpers that balance task sizes and mitigate data skew."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from recolake.session import get_broadcast_threshold
from recolake.sources.folders import InputFiles
from recolake.sources.scratch import stage

# Above this input size per core, a scan has enough row groups to parallelise without a shuffle.
_BYTES_PER_CORE = 32 << 20

# Target row count per sort or aggregation task. Spark sizes tasks by compressed bytes, and narrow
# rows are many times larger in memory.
ROWS_PER_TASK = 500_000

# Approximate number of rows from each side in one block of a many-to-many join.
_TILE_SIDE = 256

_STATIC_COPIES = 16

# Number of most frequent keys to broadcast when the full lookup table is too large.
COMMON_KEYS = 131_072


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    A scan that already has enough parallelism is not shuffled.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    files = InputFiles(rows)
    is_small_scan = 0 < len(files) < cores and files.fit(cores * _BYTES_PER_CORE)
    return rows.repartition(cores) if is_small_scan else rows


def in_bounded_tasks(rows: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Repartition an estimated ``count`` rows by key, targeting ``ROWS_PER_TASK`` per partition.

    The input is returned unchanged if the default parallelism already meets that target.
    """
    num_partitions = _task_count_if_above_parallelism(rows, count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def sort_in_bounded_partitions(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Sort an estimated ``count`` rows into range partitions of up to about ``ROWS_PER_TASK``."""
    if num_partitions := _task_count_if_above_parallelism(rows, count):
        return rows.repartitionByRange(num_partitions, *keys).sortWithinPartitions(
            *keys
        )
    return rows.orderBy(*keys)


def _task_count_if_above_parallelism(rows: DataFrame, count: int) -> int | None:
    num_tasks = math.ceil(count / ROWS_PER_TASK)
    return (
        num_tasks
        if num_tasks > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed key to an aggregate grouped by that key.

    Spark's skew join optimisation applies only if both sides come directly from a shuffle, so the
    small aggregate is repartitioned first. Hash partitioning keeps task retries deterministic.
    The large side is still shuffled; to avoid that, ``stage`` the aggregate instead.
    """
    return rows.join(_repartition_by_key_hash(summary, keys), list(keys), how)


def prepare_semi_join_keys(
    rows: DataFrame, keys: Sequence[str], staged: bool = True
) -> DataFrame:
    """Prepare potentially skewed join keys for the right side of a semi or anti join.

    Spark cannot split skewed partitions on that side, so the keys are deduplicated unless the input
    is broadcastable. If they are ``staged`` and small enough, the left side avoids a shuffle.
    """
    keys_df = rows.select(*keys)
    if is_broadcastable(rows):
        return keys_df
    return (
        stage(keys_df.distinct())
        if staged
        else _repartition_by_key_hash(keys_df.distinct(), keys)
    )


def with_lookup_join_hint(table: DataFrame) -> DataFrame:
    """Prepare a table with few rows per key for the right side of a join with a much larger input.

    Hints a shuffle hash join unless the table is small enough to broadcast. The large side is then
    streamed, whereas a sort-merge join would buffer and sort each of its partitions.
    """
    return table if is_broadcastable(table) else table.hint("shuffle_hash")


def join_by_frequency(
    rows: DataFrame, staged: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Join materialised rows to a staged table with one row per key and a ``frequency_col``.

    Word frequencies are highly skewed, so the top ``COMMON_KEYS`` keys use a broadcast join and
    only the remaining rows are shuffled. If broadcasting is disabled, all rows are shuffled.
    """
    keys = list(keys)
    if is_broadcastable(staged) or get_broadcast_threshold(rows.sparkSession) < 0:
        return rows.join(with_lookup_join_hint(staged), keys)
    common_lookup = broadcast(
        stage(staged.orderBy(desc(frequency_col), *keys).limit(COMMON_KEYS))
    )
    rare_matches = rows.join(common_lookup, keys, "left_anti").join(
        with_lookup_join_hint(staged), keys
    )
    return rows.join(common_lookup, keys).unionByName(rare_matches)


def join_exploded(
    rows: DataFrame, staged: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join exploded rows to a staged table with an explicit join strategy.

    Spark estimates exploded rows at their pre-explode size and might broadcast them. Instead, the
    staged table is broadcast if its file size allows; otherwise a sort-merge join is used.
    """
    can_broadcast = InputFiles(staged).fit(get_broadcast_threshold(rows.sparkSession))
    return rows.join(
        staged.hint("broadcast" if can_broadcast else "merge"), list(keys), how
    )


def join_static_table(rows: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Join a batch or streaming DataFrame to a staged table.

    Spark does not handle join skew upstream of a stateful streaming operator. Unless the table is
    small enough to broadcast, the stream is salted and the table is replicated per salt value.
    """
    if not rows.isStreaming:
        return rows.join(staged, key)
    if is_broadcastable(staged):
        return rows.join(staged.hint("broadcast"), key)
    replicated_df = staged.withColumn(
        "_copy", explode(lit(list(range(_STATIC_COPIES))))
    )
    salted_df = rows.withColumn("_copy", pmod(F.hash("*"), _STATIC_COPIES))
    return salted_df.join(replicated_df.hint("merge"), [key, "_copy"]).drop("_copy")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame is backed by files that fit within the broadcast threshold."""
    files = InputFiles(rows)
    return len(files) > 0 and files.fit(get_broadcast_threshold(rows.sparkSession))


def salted_block_join(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str
) -> DataFrame:
    """Join two materialised tables whose join key may be skewed on both sides.

    Spark sizes tasks by their input, so one task would produce every pair for a hot key. Each side
    is therefore salted into buckets by its id, and the bucket pairs are distributed across tasks.
    """
    keys_by_side = left.select(key, lit(True).alias("left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = stage(
        keys_by_side.groupBy(key).agg(
            ceil(count_if("left") / _TILE_SIDE).alias("_rows"),
            ceil(count_if(~col("left")) / _TILE_SIDE).alias("_columns"),
        )
    ).filter("_rows > 0 AND _columns > 0")
    block_keys = [key, "_row", "_column"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_replicate(
        rows: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        return (
            rows.join(bucket_counts, key)
            .withColumn(salt_col, pmod(xxhash64(id_col), col(f"{salt_col}s")))
            .withColumn(replica_col, expr(f"explode(sequence(0, {replica_col}s - 1))"))
            .drop("_rows", "_columns")
            .repartition(num_partitions, *block_keys)
        )

    salted_right = salt_and_replicate(right, right_id, "_column", "_row").hint("merge")
    return (
        salt_and_replicate(left, left_id, "_row", "_column")
        .join(salted_right, block_keys)
        .drop("_row", "_column")
    )


def thinned(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, since streaming does no map-side deduplication."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def _repartition_by_key_hash(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summary.repartition(xxhash64(*keys))
