"""Numbered version folders that make output writes immutable and atomic.

A version is committed once its marker file exists. An interrupted write leaves a folder without
a marker, which readers ignore. A version may have a label, and each label is committed only once,
so a restarted job or a replayed batch can skip writes that already completed.
"""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from recolake.sources.folders import Folder

_LOG = logging.getLogger(__name__)

# Version kinds: a full snapshot, appended rows with new keys, or rows upserted by key.
FULL, ADDED, CHANGED = "full", "added", "changed"
COMMIT_MARKER = "_FINISHED"

# Spark reads each version folder as a partition of this column, whose values sort in write order.
PARTITION_COLUMN = "table_version"

_VERSION_NAME_PATTERN = re.compile(
    rf"{PARTITION_COLUMN}=(?P<number>\d+)-(?P<kind>[a-z]+)(?:-(?P<label>.+))?"
)


@dataclass(frozen=True)
class Version:
    """Metadata for a single write, as encoded in its folder name."""

    number: int
    kind: str
    label: str | None
    folder: Folder

    def is_finished(self) -> bool:
        """Return whether this version has been committed."""
        return (self.folder / COMMIT_MARKER).exists()

    def note(self) -> str:
        """Return the metadata stored in the commit marker."""
        return self.folder.read_note(COMMIT_MARKER)


class Versions:
    """The version history of a folder. Supports one writer at a time and any number of readers."""

    def __init__(self, folder: Folder):
        self.folder = folder
        # Cached after a write: this instance is then the only writer and need not list again.
        self._known: list[Version] = []

    def _started(self) -> list[Version]:
        if self._known:
            return self._known
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        versions = (
            Version(
                int(match["number"]),
                match["kind"],
                match["label"],
                self.folder / match[0],
            )
            for match in matches
        )
        return sorted(versions, key=lambda version: version.number)

    def newest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(filter(Version.is_finished, reversed(self._started())), None)

    def current(self) -> list[Version]:
        """Return the committed versions starting at the last full snapshot, oldest first."""
        versions = []
        for version in filter(Version.is_finished, reversed(self._started())):
            versions.append(version)
            if version.kind == FULL:
                break
        return versions[::-1]

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, oldest first."""
        return [v.label for v in self._started() if v.label and v.is_finished()]

    def labelled(self, label: str | None) -> Version | None:
        """Return the committed version with this label, if any."""
        if label is None:
            return None
        attempts = (version for version in self._started() if version.label == label)
        return next(filter(Version.is_finished, attempts), None)

    def add(
        self,
        write_fn: Callable[[Folder], str | None],
        kind: str = FULL,
        label: str | None = None,
    ) -> Version:
        """Write and commit a new version with ``write_fn``, unless ``label`` is already committed.

        The string returned by ``write_fn`` is stored as metadata in the commit marker.
        """
        if committed := self.labelled(label):
            _LOG.info("keeping %s, which is finished", committed.folder.path)
            return committed
        versions, self._known = self._started(), []
        number = versions[-1].number + 1 if versions else 1
        folder = self.folder / "-".join(
            filter(None, [f"{PARTITION_COLUMN}={number:09d}", kind, label])
        )
        if folder.exists():
            return self.add(write_fn, kind, label)
        folder.write_note(COMMIT_MARKER, write_fn(folder) or "")
        _LOG.info("wrote %s", folder.path)
        self._known = [*versions, Version(number, kind, label, folder)]
        return self._known[-1]
