"""Batch and streaming readers for input tables, and a reader for folders of raw files."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, try_url_decode

from recolake.operators.ordering import numbered
from recolake.sources import schemas
from recolake.sources.folders import Folder
from recolake.sources.table import Table


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Locate a table stored as ``<name>.parquet`` or as an upstream job's output ``<name>``.

    ``data_dir`` may be a comma-separated list of folders, which are searched in order.
    """
    for root in str(data_dir).split(","):
        for entry in (f"{name}.parquet", name):
            if (location := Folder(spark, root) / entry).exists():
                return location
    raise FileNotFoundError(f"no table {name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    location = locate_table(spark, data_dir, name)
    if not location.path.endswith(".parquet"):
        return Table(location).read()
    if name not in schemas.TABLE_SCHEMAS:
        return spark.read.parquet(location.path)
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(location.path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files of an input table as a stream."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    parent, _, entry = locate_table(spark, data_dir, name).path.rpartition("/")
    if entry == name:
        raise ValueError(
            f"{parent}/{entry} is a job's output table, which cannot be streamed"
        )
    # A file stream requires a directory or a glob. Use a glob so that a single file also works.
    return reader.parquet(f"{parent}/{{{entry}}}")


@dataclass(frozen=True)
class RatingSource:
    """Source configuration and column mapping for ratings.

    Reads the input table ``table`` by default. If ``source_format`` names a Spark connector, such
    as one for a wide-column store, reads from that connector with ``source_options`` instead.
    """

    table: str = "ratings"
    user_column: str = "user_id"
    game_column: str = "game_id"
    rating_column: str = "rating"
    source_format: str | None = None
    source_options: Mapping[str, str] | None = None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the ratings as ``user_id``, ``game_id`` and ``rating``."""
        if self.source_format:
            df = spark.read.load(
                format=self.source_format, **(self.source_options or {})
            )
        else:
            df = read_table(spark, data_dir, self.table)
        return df.select(
            col(self.user_column).cast("bigint").alias("user_id"),
            col(self.game_column).cast("bigint").alias("game_id"),
            col(self.rating_column).cast("int").alias("rating"),
        )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, returning it unchanged if the encoding is invalid."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def source_path() -> Column:
    """Return the percent-decoded path of each row's source file."""
    return percent_decode(col("_metadata.file_path"))


def with_file_ids(df: DataFrame) -> DataFrame:
    """Add a ``file_id`` that numbers the files from 1 in the order of their ``file_path``."""
    file_ids = numbered(df.select("file_path").distinct(), ["file_path"], "file_id")
    return df.join(file_ids, "file_path")


def read_saved_files(spark: SparkSession, folder: str, file_kind: str) -> DataFrame:
    """Read a folder recursively into one row per file, with the columns of ``saved_files``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        lit(file_kind).alias("file_kind"),
        source_path().alias("file_path"),
        col("_metadata.file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        col("value").alias("file_text"),
    )
    return with_file_ids(files)
