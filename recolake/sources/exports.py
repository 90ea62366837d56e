"""Text exports: delimited files, JSON Lines, and single-pass writes to multiple named folders."""

import logging
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from recolake.session import pickle_module_by_value
from recolake.sources.folders import Folder
from recolake.sources.versions import ADDED, FULL, Versions

_LOG = logging.getLogger(__name__)

# Characters that are invalid in folder names or make Spark treat a path as a glob or as hidden.
_RESERVED_CHARS_PATTERN = re.compile(r"[%/:\\*?\[\]{}]|^[_.]")


def export_delimited(
    df: DataFrame,
    folder: Folder,
    sep: str,
    header: bool = False,
    label: str | None = None,
) -> Folder:
    """Write ``df`` as delimited text to a new version of ``folder`` and return the version folder.

    With a ``label``, the rows are appended to the export and the write is idempotent.
    """

    def write(version_folder: Folder) -> None:
        df.write.csv(
            version_folder.path,
            sep=sep,
            header=header,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    return Versions(folder).add(write, ADDED if label else FULL, label).folder


def export_json_lines(df: DataFrame, folder: Folder) -> Folder:
    """Write one JSON object per row to a new version of ``folder``, omitting null fields."""

    def write(version_folder: Folder) -> str:
        df.write.json(version_folder.path, ignoreNullFields=True)
        return df.schema.json()

    return Versions(folder).add(write).folder


def to_tsv_line(*fields: Column | str) -> Column:
    """Concatenate fields into a tab-separated line, replacing nulls with empty strings."""
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    return concat_ws(
        "\t", *(coalesce(field.cast("string"), lit("")) for field in columns)
    )


def escape_folder_name(name: str) -> str:
    """Percent-encode reserved characters in a folder name. Decode with ``unquote``."""
    return _RESERVED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def write_folders(
    df: DataFrame,
    root: Folder,
    resolve_target: Callable[[str], Folder] | None = None,
    file_format: str = "text",
) -> list[str]:
    """Write ``df`` partitioned by its ``folder`` column, one folder per value, in a single job.

    Output is staged in a hidden folder under ``root`` and then renamed into place, so partially
    written folders are never visible. ``resolve_target`` maps a partition value to its target,
    which defaults to the folder of that name under ``root``. Existing targets are moved to
    ``_superseded``. Returns the partition values written.
    """
    attempt_id = uuid.uuid4().hex
    staging_folder = root / f"_writing-{attempt_id}"
    df.write.partitionBy("folder").format(file_format).save(staging_folder.path)
    written_names = []
    for entry in staging_folder.names():
        name = unquote(entry.removeprefix("folder="))
        target = (
            resolve_target(name) if resolve_target else root / escape_folder_name(name)
        )
        if target.exists():
            target.move_to(root / "_superseded" / attempt_id / escape_folder_name(name))
        (staging_folder / entry).move_to(target)
        written_names.append(name)
    _LOG.info("wrote %d folders under %s", len(written_names), root.path)
    return written_names


def list_committed_folders(root: Folder) -> list[str]:
    """Return the decoded names of the folders that ``write_folders`` committed under ``root``."""
    return [unquote(entry) for entry in root.names()]


pickle_module_by_value(__name__)
