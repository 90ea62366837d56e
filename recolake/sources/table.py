"""Parquet output tables that support replace, append and upsert by key."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from recolake.operators import merge
from recolake.sources.folders import Folder
from recolake.sources.versions import (
    ADDED,
    CHANGED,
    FULL,
    PARTITION_COLUMN,
    Version,
    Versions,
)


class Table:
    """A merge-on-read Parquet table in which each write appends only its own rows as a version.

    Reads return the latest row per key across the last full snapshot and later committed versions.
    ``initial`` provides the table's contents before its first write. Labeled writes are idempotent:
    writing with an already committed label is a no-op.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        initial: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.versions = Versions(folder)
        self.keys = list(keys)
        self.initial = initial
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether the table has initial data or a committed version."""
        return self.initial is not None or self.versions.newest() is not None

    def has(self, label: str | None) -> bool:
        """Return whether a version with this label has been committed."""
        return self.versions.labelled(label) is not None

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current rows, applying ``key_filter`` before versions are merged."""
        if not (versions := self.versions.current()):
            if self.initial is None:
                raise FileNotFoundError(f"no table at {self.versions.folder.path}")
            return key_filter(self.initial)
        base_df = key_filter(
            self._scan([v for v in versions if v.kind != CHANGED])
        ).drop(PARTITION_COLUMN)
        if not (upsert_versions := [v for v in versions if v.kind == CHANGED]):
            return base_df
        keys = json.loads(upsert_versions[-1].note())["keys"]
        updates_df = key_filter(self._scan(upsert_versions))
        latest_df = (
            merge.last_per_key(updates_df, keys, [PARTITION_COLUMN])
            if upsert_versions[1:]
            else updates_df
        )
        return merge.upsert(base_df, latest_df.drop(PARTITION_COLUMN), keys)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``keys_df``."""
        return self.read(lambda df: merge.semi_join(df, keys_df, self.keys))

    def written(self, label: str) -> DataFrame:
        """Return the rows of the committed version with this label."""
        return self._scan([self.versions.labelled(label)]).drop(PARTITION_COLUMN)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._scan([self._write(df, FULL, label)]).drop(PARTITION_COLUMN)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must have one row per key."""
        self._write(df, CHANGED if self._started() else FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. The caller must ensure that its keys are not already in the table."""
        self._write(df, ADDED if self._started() else FULL, label)

    def insert_absent(self, df: DataFrame, label: str | None = None) -> None:
        """Insert the rows whose key is not in the table yet. ``df`` must have one row per key."""
        self.append(
            merge.anti_join(df, self.read(), self.keys) if self.exists() else df, label
        )

    def compact(self, max_versions: int = 1) -> None:
        """Write a full snapshot if reads have to merge more than ``max_versions`` versions."""
        if len(versions := self.versions.current()) > max_versions:
            self.partition_by = json.loads(versions[-1].note())["partition_by"]
            self.replace(self.read())

    def _started(self) -> bool:
        if self.initial is not None and not self.versions.newest():
            self.replace(self.initial)
        return self.exists()

    def _write(self, df: DataFrame, kind: str, label: str | None) -> Version:
        def write_version(folder: Folder) -> str:
            df.write.parquet(folder.path, partitionBy=self.partition_by or None)
            layout = {"keys": self.keys, "partition_by": self.partition_by}
            return json.dumps({"schema": df.schema.jsonValue(), **layout})

        return self.versions.add(write_version, kind, label)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        root = self.versions.folder
        schema = StructType.fromJson(json.loads(versions[0].note())["schema"])
        reader = root.spark.read.schema(schema.add(PARTITION_COLUMN, "string"))
        paths = (version.folder.path for version in versions)
        return reader.option("basePath", root.path).parquet(*paths).select(schema.names)
