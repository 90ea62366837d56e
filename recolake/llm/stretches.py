"""Count and look up per-token keys across a corpus without creating a row per token.

Documents are hashed word by word and packed into chunks called *stretches*. Each stretch emits its
distinct keys to the shards that own them, as one row per shard. A hot key therefore costs its shard
only eight bytes per stretch, and nothing is broadcast, regardless of corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from recolake.llm.words import (
    Words,
    as_binary_array,
    change_mask,
    flatten_bytes,
    concat_ranges,
    slices,
    start_offsets,
)
from recolake.operators.merge import union_all
from recolake.sources.scratch import StageFn

# Sentinel token marking the start and end of each text.
BOUNDARY_TOKEN = 0

STRETCH_TOKENS = 1 << 18
KEYS_PER_SHARD = 1 << 20

# Number of buckets (lots) that stretches are stored in. A lookup processes them in separate passes,
# so it needs shuffle space for only one. For a small corpus, each pass covers several lots.
_LOTS = 8

# Maps each key to its value, or to NaN if the key is missing.
KeyExtractor = Callable[[np.ndarray], np.ndarray]

_STRETCH_SCHEMA = (
    "docs array<struct<doc_id:bigint,text_hash:bigint>>, size bigint,"
    " lengths binary, words binary, codes binary"
)


def _unpack_numbers(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.int64
) -> np.ndarray:
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return flatten_bytes(combined)[0].view(dtype)


@dataclass(frozen=True)
class Stretch:
    """Whole ``docs`` with boundary tokens, dictionary-encoded as ``codes`` into ``words``."""

    docs: pa.Array
    lengths: np.ndarray
    words: np.ndarray
    codes: np.ndarray

    @classmethod
    def all_of(
        cls, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, "Stretch"]]:
        """Yield the ID and deserialized stretch for each row of ``pack_stretches`` output."""
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            words = _unpack_numbers(row["words"])
            codes = _unpack_numbers(row["codes"], np.min_scalar_type(len(words)))
            stretch = cls(
                row["docs"].flatten(), _unpack_numbers(row["lengths"]), words, codes
            )
            yield row["stretch"][0].as_py(), stretch

    def tokens(self) -> np.ndarray:
        """Return the token hash at every position."""
        return self.words.take(self.codes)


def _hash_words_with_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with boundary tokens around each text, and the token count per text."""
    words = Words.between_spaces(texts)
    lengths = words.per_text + 2
    tokens = np.full(lengths.sum(), BOUNDARY_TOKEN, np.int64)
    tokens[concat_ranges(start_offsets(lengths) + 1, words.per_text)] = (
        words.hashes().view(np.int64)
    )
    return tokens, lengths


def pack_stretches(texts: DataFrame) -> DataFrame:
    """Pack ``doc`` and ``text`` rows into stretches. Materialize the result to get stable IDs."""
    target_size = STRETCH_TOKENS

    def build_row(
        parts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
    ) -> pa.RecordBatch:
        docs, tokens, lengths = zip(*parts)
        docs, (codes, words) = pa.concat_arrays(docs), pd.factorize(
            np.concatenate(tokens)
        )
        return pa.record_batch(
            {
                "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
                "size": [len(codes)],
                "lengths": [np.concatenate(lengths).tobytes()],
                "words": [words.tobytes()],
                "codes": [codes.astype(np.min_scalar_type(len(words))).tobytes()],
            }
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for rows in slices(flatten_bytes(batch["text"])[1] + 64, target_size):
                buffer.append(
                    (
                        batch["doc"][rows],
                        *_hash_words_with_boundaries(batch["text"][rows]),
                    )
                )
                if sum(len(tokens) for _, tokens, _ in buffer) >= target_size:
                    yield build_row(buffer)
                    buffer = []
        if buffer:
            yield build_row(buffer)

    id_columns = {
        "stretch": monotonically_increasing_id(),
        "lot": spark_partition_id() % _LOTS,
    }
    return texts.mapInArrow(pack, _STRETCH_SCHEMA).withColumns(id_columns)


def union_stretches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two materialized ``pack_stretches`` results without ID collisions."""
    return first.union(second.withColumn("stretch", bitwise_not("stretch")))


def total_size(stretches: DataFrame) -> int:
    """Return the total token count of all stretches, including boundary tokens."""
    return stretches.agg(zeroifnull(F.sum("size"))).first()[0]


def _shard_count(spark: SparkSession, keys: int) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(keys / KEYS_PER_SHARD)
    )


def _compact_partitions(results: DataFrame, key: str) -> DataFrame:
    """Rebalance to avoid many small files, as task output is far smaller than task input."""
    return results.hint("rebalance", key)


def _sort_and_find_key_starts(keys: np.ndarray) -> np.ndarray:
    """Sort the keys in place and return the start index of each distinct key."""
    keys.sort()
    return np.flatnonzero(change_mask(keys))


def _split_by_shard(
    n_shards: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Range-partition sorted keys and their columns into one row per non-empty shard."""
    bounds = (
        np.arange(n_shards, dtype=np.uint64) * np.uint64((2**64 - 1) // n_shards)
        + 2**63
    )
    sizes = np.diff(np.searchsorted(keys, bounds.view(np.int64)), append=len(keys))
    shard_ids = np.flatnonzero(sizes)
    packed = {
        name: as_binary_array(col, sizes[shard_ids])
        for name, col in {"keys": keys, **columns}.items()
    }
    return pa.record_batch({"shard": shard_ids.astype(np.int32)} | packed)


def _emit_shard_keys(
    stretches: DataFrame,
    key_fn: Callable[[Stretch], np.ndarray],
    n_shards: int,
    counted: bool,
) -> DataFrame:
    """Emit the distinct ``keys`` per ``stretch`` and ``shard``, with ``counts`` if ``counted``."""

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch_id, stretch in Stretch.all_of(batches):
            starts = _sort_and_find_key_starts(keys := key_fn(stretch))
            columns = (
                {"counts": np.diff(starts, append=len(keys)).astype(np.int32)}
                if counted
                else {}
            )
            rows = _split_by_shard(n_shards, keys.take(starts), **columns)
            yield rows.add_column(0, "stretch", pa.repeat(stretch_id, len(rows)))

    schema = "stretch bigint, shard int, keys binary" + ", counts binary" * counted
    return stretches.mapInArrow(emit_keys, schema)


def _sum_frequent_keys(
    partials: list[tuple[np.ndarray, ...]], min_count: int
) -> tuple[np.ndarray, ...]:
    """Reduce (keys, counts, stretch IDs) to each frequent key, its total and one stretch ID."""
    keys, counts, stretch_ids = map(np.concatenate, zip(*partials))
    starts = _sort_and_find_key_starts(sorted_keys := keys.copy())
    distinct = sorted_keys.take(starts)
    totals = np.diff(starts, append=len(keys))
    repeated = np.flatnonzero(counts > 1)
    np.add.at(
        totals,
        np.searchsorted(distinct, keys[repeated]),
        counts[repeated] - np.int64(1),
    )
    frequent = np.flatnonzero(totals >= min_count)
    # XOR gives each key its own ranking of stretches. The extra slot absorbs all infrequent keys.
    min_ranks = np.full(len(frequent) + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        min_ranks,
        pd.Index(frequent_keys := distinct[frequent]).get_indexer(keys),
        stretch_ids ^ keys,
    )
    return frequent_keys, totals[frequent], min_ranks[:-1] ^ frequent_keys


def count_keys(
    stretches: DataFrame,
    n_tokens: int,
    key_fn: Callable[[Stretch], np.ndarray],
    min_count: int = 1,
) -> DataFrame:
    """Return each ``key`` that occurs at least ``min_count`` times, with its ``count``.

    Each row also identifies one ``stretch`` containing the key, from which its source tokens can be
    recovered. ``n_tokens`` is the ``total_size`` of the stretches.
    """

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            counts, sizes = flatten_bytes(batch["counts"])
            stretch_ids = np.repeat(batch["stretch"].to_numpy(), sizes // 4)
            partials.append(
                (_unpack_numbers(batch["keys"]), counts.view(np.int32), stretch_ids)
            )
            if sum(len(keys) for keys, *_ in partials[1:]) > 2 * KEYS_PER_SHARD:
                partials = [_sum_frequent_keys(partials, 1)]
        yield pa.record_batch(
            [*_sum_frequent_keys(partials, min_count)], ["key", "count", "stretch"]
        )

    shard_keys = _emit_shard_keys(
        stretches, key_fn, _shard_count(stretches.sparkSession, n_tokens), counted=True
    )
    key_counts = shard_keys.groupBy("shard").applyInArrow(
        sum_counts, "key bigint, count bigint, stretch bigint"
    )
    return _compact_partitions(key_counts, "key")


def map_stretches_with_rows(
    stretches: DataFrame,
    rows: DataFrame,
    map_fn: Callable[[Stretch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup stretches with ``rows`` on ``stretch`` and apply ``map_fn`` to each group.

    The first column of the output ``schema`` is the key used to rebalance the results.
    """

    def map_group(stretch_table: pa.Table, matching_rows: pa.Table) -> pa.Table:
        ((_, stretch),) = Stretch.all_of(stretch_table.to_batches())
        return map_fn(stretch, matching_rows)

    cogrouped = stretches.groupBy("stretch").cogroup(rows.groupBy("stretch"))
    results = cogrouped.applyInArrow(map_group, schema)
    return _compact_partitions(results, results.columns[0])


def _lookup_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index a shard's entries, which must come first, then probe with each stretch's keys."""
    keys, values, index = [], [], None
    for batch in batches:
        n_entry_rows = batch["stretch"].null_count
        if index is None:
            keys.append(_unpack_numbers(batch["keys"][:n_entry_rows]))
            values.append(_unpack_numbers(batch["values"][:n_entry_rows], np.float64))
            if n_entry_rows == len(batch):
                continue
            index = pd.Index(np.concatenate(keys))
            values = np.concatenate(values)
        probe_keys, sizes = flatten_bytes(batch["keys"][n_entry_rows:])
        positions = index.get_indexer(probe_keys := probe_keys.view(np.int64))
        matches = np.flatnonzero(positions >= 0)
        counts = np.diff(np.searchsorted(matches, np.cumsum(sizes // 8)), prepend=0)
        yield pa.record_batch(
            {
                "stretch": batch["stretch"][n_entry_rows:],
                "keys": as_binary_array(probe_keys.take(matches), counts),
                "values": as_binary_array(values.take(positions.take(matches)), counts),
            }
        )


def look_up(
    stretches: DataFrame,
    entries: DataFrame,
    key_fn: Callable[[Stretch], np.ndarray],
    map_fn: Callable[[Stretch, KeyExtractor], pa.Table],
    schema: str,
    stage_fn: StageFn,
) -> DataFrame:
    """Call ``map_fn`` with each stretch and a function that looks up its keys in ``entries``.

    ``entries`` has a unique ``key`` and its ``value``. ``stage_fn`` materializes intermediate
    results.
    """
    n_shards = _shard_count(stretches.sparkSession, entries.count())

    def shard_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, 32)):
            keys, values = (
                column.to_numpy() for column in pa.concat_batches(chunk).columns
            )
            order = np.argsort(keys)
            yield _split_by_shard(n_shards, keys[order], values=values[order])

    def map_stretch(stretch: Stretch, matches: pa.Table) -> pa.Table:
        index = pd.Index(_unpack_numbers(matches["keys"]))
        values = np.append(_unpack_numbers(matches["values"], np.float64), np.nan)
        return map_fn(stretch, lambda keys: values.take(index.get_indexer(keys)))

    entry_shards = stage_fn(
        entries.mapInArrow(shard_entries, "shard int, keys binary, values binary")
    )

    def process_lots(lots: range) -> DataFrame:
        lot_stretches = stretches.where(F.col("lot").isin(*lots))
        matches = (
            _emit_shard_keys(lot_stretches, key_fn, n_shards, counted=False)
            .unionByName(entry_shards, allowMissingColumns=True)
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", asc_nulls_first("stretch"))
            .groupBy("shard")
            .applyInArrow(
                _lookup_shard_keys, "stretch bigint, keys binary, values binary"
            )
        )
        return stage_fn(
            map_stretches_with_rows(lot_stretches, matches, map_stretch, schema)
        )

    n_passes = min(
        1 << (total_size(stretches) // (4 * KEYS_PER_SHARD)).bit_length(), _LOTS
    )
    return union_all(process_lots(range(i, _LOTS, n_passes)) for i in range(n_passes))
