"""Jobs that load staff and user reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recolake.operators import reviews
from recolake.plans.workspace import resolve_output_folder
from recolake.registry import job
from recolake.session import run_concurrently
from recolake.sources.folders import Folder
from recolake.sources.inputs import read_saved_files, read_table
from recolake.sources.scratch import stage
from recolake.sources.table import Table


@job
def load_staff_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the saved JSON pages of staff reviews into a review table.

    Also writes the game and release dimensions, and a table of malformed pages and rejected reviews.
    """
    files_df = read_table(spark, data_dir, "saved_files")
    return _load_staff_pages(files_df, resolve_output_folder(spark, output_dir))


@job
def load_staff_review_folder(
    spark: SparkSession, pages_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load staff reviews from a folder of JSON pages. See ``load_staff_reviews``."""
    files_df = read_saved_files(spark, pages_dir, "staff_reviews")
    return _load_staff_pages(files_df, resolve_output_folder(spark, output_dir))


@job
def review_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the distinct games and releases in staff reviews into separate dimension tables.

    Attributes come from each entity's first occurrence, even if that review is rejected.
    """
    entries_df = reviews.parse_staff_reviews(read_table(spark, data_dir, "saved_files"))
    return _write_dimensions(
        stage(entries_df), resolve_output_folder(spark, output_dir)
    )


@job
def load_user_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load saved CSV exports of user reviews into a typed table, writing rejects separately.

    A valid record has five fields, a score from 0 to 255, a valid timestamp, a game and a reviewer.
    Values are not trimmed and records are not deduplicated.
    """
    records_df = reviews.parse_user_review_csv(
        read_table(spark, data_dir, "saved_files")
    )
    return _load_user_records(records_df, resolve_output_folder(spark, output_dir))


@job
def load_user_review_csv(
    spark: SparkSession, csv_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load user reviews from a CSV file or a folder of CSV files. See ``load_user_reviews``."""
    records_df = reviews.parse_user_review_csv(
        read_saved_files(spark, csv_path, "user_reviews")
    )
    return _load_user_records(records_df, resolve_output_folder(spark, output_dir))


def _load_staff_pages(files_df: DataFrame, output: Folder) -> DataFrame:
    entries_df = stage(reviews.parse_staff_reviews(files_df))
    reviews_df, *_ = run_concurrently(
        output.spark,
        lambda: Table(output / "staff_reviews").replace(
            reviews.staff_reviews(entries_df)
        ),
        lambda: _write_dimensions(entries_df, output),
        lambda: _write_rejects(
            entries_df, "entry_no", output / "rejected_staff_reviews"
        ),
    )
    return reviews_df


def _load_user_records(records_df: DataFrame, output: Folder) -> DataFrame:
    entries_df = stage(reviews.parse_user_reviews(records_df))
    reviews_df, _ = run_concurrently(
        output.spark,
        lambda: Table(output / "user_reviews").replace(
            reviews.user_reviews(entries_df)
        ),
        lambda: _write_rejects(entries_df, "fields", output / "rejected_user_reviews"),
    )
    return reviews_df


def _write_dimensions(entries_df: DataFrame, output: Folder) -> DataFrame:
    entities_df = reviews.extract_reviewed_entities(entries_df)

    def write_dimension(entity: str) -> DataFrame:
        dimension_df = entities_df.filter(col("entity") == entity)
        return Table(output / f"reviewed_{entity}s").replace(dimension_df)

    games_df, releases_df = run_concurrently(
        output.spark,
        lambda: write_dimension("game"),
        lambda: write_dimension("release"),
    )
    return games_df.unionByName(releases_df)


def _write_rejects(entries_df: DataFrame, detail_col: str, folder: Folder) -> None:
    rejected_df = entries_df.dropna(subset="rejection")
    Table(folder).replace(
        rejected_df.select("file_id", "file_path", detail_col, "rejection")
    )
