"""Job input and output locations, and helpers for resumable writes."""

import hashlib
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import count, groupby, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, pmod, xxhash64

from recolake.operators.merge import anti_join, filter_new_or_greater, union_all
from recolake.sources.exports import export_delimited
from recolake.sources.folders import Folder, InputFiles
from recolake.sources.inputs import locate_table, read_table
from recolake.sources.scratch import briefly_staged, new_scratch_folder
from recolake.sources.table import Table

_LOG = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Long writes commit their progress once per terabyte of input. The slice count is capped because
# every task that partitions the input writes one file per slice.
BYTES_PER_SLICE = 1 << 40
MAX_SLICES = 16


def _slice_index(key: str, slices: int) -> Column:
    return pmod(xxhash64(key), slices)


@dataclass(frozen=True)
class Slice:
    """One of ``count`` disjoint partitions of a dataset that is hash-partitioned by ``key``."""

    key: str
    index: int
    count: int
    work: str = "batch"

    @property
    def label(self) -> str:
        """The label that records this slice as committed."""
        return f"{self.work}-{self.index + 1:03d}-of-{self.count:03d}"

    def of(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to this slice."""
        if self.count == 1:
            return rows
        return rows.filter(_slice_index(self.key, self.count) == self.index)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, defaulting to a new scratch folder on shared storage."""
    return (
        Folder(spark, str(output_dir))
        if output_dir
        else new_scratch_folder(spark, "output")
    )


class Workspace:
    """A job's input tables and its output folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = resolve_output_folder(spark, output_dir)
        self._file_states: dict[tuple[str, ...], list[int]] = {}

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_table(self.spark, self.data_dir, name)

    def has_input(self, name: str) -> bool:
        """Return whether the named input table exists."""
        try:
            return locate_table(self.spark, self.data_dir, name).exists()
        except FileNotFoundError:
            return False

    def table(
        self, name: str, keys: Sequence[str] = (), initial: DataFrame | None = None
    ) -> Table:
        """Return the named output table."""
        return Table(self.output / name, keys, initial)

    def continued(self, name: str, keys: Sequence[str]) -> Table:
        """Return an output table seeded from the input table of the same name."""
        return self.table(name, keys, self.read(name))

    def build_once(
        self, name: str, label: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Overwrite an output table with ``build()``, or reuse it if ``label`` is its latest label."""
        table = self.table(name)
        label = _get_attempt_label(table, label)
        return (
            table.written(label)
            if _is_done(table, label)
            else table.replace(build(), label)
        )

    def fingerprint(self, inputs: Sequence[str], *settings: object) -> str:
        """Hash the input tables' file metadata and ``settings`` into a label for change detection."""
        if (names := tuple(inputs)) not in self._file_states:
            files_df = union_all(
                locate_table(self.spark, self.data_dir, table_name).files()
                for table_name in names
            )
            file_stats = files_df.agg(F.count("*"), bit_xor(xxhash64("*"))).first()
            active_file_counts = (len(InputFiles(self.read(name))) for name in names)
            self._file_states[names] = [*file_stats, *active_file_counts]
        return hashlib.sha256(
            repr((self._file_states[names], settings)).encode()
        ).hexdigest()[:16]

    def slice_count(
        self, inputs: Sequence[str], requested_count: int | None = None
    ) -> int:
        """Return ``requested_count`` if given, otherwise derive the slice count from input size."""
        if requested_count is None:
            return min(sum(map(self._size, inputs)) // BYTES_PER_SLICE + 1, MAX_SLICES)
        if requested_count < 1:
            raise ValueError("at least one slice is needed")
        return requested_count

    def slices(
        self,
        key: str,
        inputs: Sequence[str],
        requested_count: int | None,
        *settings: object,
    ) -> list[Slice]:
        """Return the slices for a resumable write, labelled by its inputs and settings."""
        num_slices = self.slice_count(inputs, requested_count)
        fingerprint = self.fingerprint(inputs, *settings)
        return [
            Slice(key, index, num_slices, fingerprint) for index in range(num_slices)
        ]

    def _size(self, name: str) -> int:
        return locate_table(self.spark, self.data_dir, name).size()


@contextmanager
def dealt_out(rows: DataFrame, slices: Sequence[Slice]) -> Iterator[list[DataFrame]]:
    """Partition ``rows`` into one DataFrame per slice, scanning the input only once."""
    if len(slices) <= 1:
        yield [slice_.of(rows) for slice_ in slices]
        return
    indexed_df = rows.withColumn("slice", _slice_index(slices[0].key, slices[0].count))
    selected_df = indexed_df.filter(
        col("slice").isin([slice_.index for slice_ in slices])
    )
    with briefly_staged(
        rows.sparkSession, selected_df, partition_by="slice"
    ) as partitioned_df:
        yield [
            partitioned_df.filter(col("slice") == slice_.index).drop("slice")
            for slice_ in slices
        ]


def upsert_in_slices(
    table: Table, slices: Sequence[Slice], source_df: DataFrame, transform: Transform
) -> DataFrame:
    """Transform and upsert the pending slices of ``source_df``, and return the table's rows."""
    attempt_label = _get_attempt_label(table, slices[0].work)
    pending = _get_pending_slices(
        table, [replace(slice_, work=attempt_label) for slice_ in slices]
    )
    # Slices have disjoint keys, so if the table has no other data, append to avoid merge-on-read.
    existing_attempts = {
        (version.label or "").partition("-")[0] for version in table.versions.current()
    }
    write = (
        table.append
        if table.initial is None and existing_attempts <= {attempt_label}
        else table.upsert
    )
    with dealt_out(source_df, pending) as slice_dfs:
        for slice_, slice_df in zip(pending, slice_dfs):
            write(transform(slice_df), slice_.label)
    return table.read()


def load_in_slices(
    table: Table,
    slices: Sequence[Slice],
    source_df: DataFrame,
    transform: Transform,
    export_folder: Folder,
    greatest: str | None = None,
) -> DataFrame:
    """Transform and insert the pending slices of ``source_df``, and return the table's rows.

    On a key conflict the existing row is kept, unless the new row has a higher value in the column
    named by ``greatest``. Written rows are also exported to ``export_folder`` as CSV for bulk
    loaders, where later files take precedence.
    """
    pending = _get_pending_slices(table, slices)
    with ExitStack() as stack:
        slice_dfs = stack.enter_context(dealt_out(source_df, pending))
        existing_dfs = (
            stack.enter_context(dealt_out(table.read(), pending))
            if table.exists()
            else []
        )
        for slice_, slice_df, existing_df in zip_longest(
            pending, slice_dfs, existing_dfs
        ):
            if existing_df is None:
                table.append(transform(slice_df), slice_.label)
            elif greatest:
                table.upsert(
                    filter_new_or_greater(
                        transform(slice_df), existing_df, table.keys, greatest
                    ),
                    slice_.label,
                )
            else:
                table.append(
                    anti_join(transform(slice_df), existing_df, table.keys),
                    slice_.label,
                )
    for slice_ in slices:
        export_delimited(
            table.written(slice_.label), export_folder, ",", label=slice_.label
        )
    return table.read()


def _get_pending_slices(table: Table, slices: Sequence[Slice]) -> list[Slice]:
    return [slice_ for slice_ in slices if not _is_done(table, slice_.label)]


def _get_attempt_label(table: Table, base_label: str) -> str:
    """Suffix ``base_label`` with the first attempt number that no other run has overwritten."""
    attempt_labels = (label.partition("-")[0] for label in table.versions.labels())
    overwritten = [name for name, _ in groupby(attempt_labels)][:-1]
    candidates = (f"{base_label}.{number}" for number in count(1))
    return next(name for name in candidates if name not in overwritten)


def _is_done(table: Table, label: str) -> bool:
    if is_committed := table.has(label):
        _LOG.info(
            "skipping %s of %s, which is finished", label, table.versions.folder.path
        )
    return is_committed
