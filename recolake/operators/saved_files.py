"""Filter and profile raw files, stored as one file per row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from recolake.operators.json_shapes import json_shapes
from recolake.operators.partitioning import repartition_small_scan

JSON_KINDS = ("game", "tag", "staff_reviews")


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Return files of the given kinds, repartitioning small scans for parallel parsing."""
    return repartition_small_scan(files.filter(col("file_kind").isin(*kinds)))


def count_json_shapes(files: DataFrame) -> DataFrame:
    """Count JSON files by file kind and key structure."""
    shapes = json_shapes(
        filter_by_kind(files, *JSON_KINDS), "file_text", ["file_id", "file_kind"]
    )
    return shapes.groupBy("file_kind", "shape").agg(count("*").alias("file_count"))
