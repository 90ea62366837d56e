"""Model storage as Parquet tables of ``side``, ``entity_id`` (original id) and ``features``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    size,
    when,
)

from recolake.functions.run_names import run_name, run_name_column
from recolake.operators.merge import union_all
from recolake.sources.experiment_files import Run
from recolake.sources.exports import (
    list_committed_folders,
    escape_folder_name,
    write_folders,
)
from recolake.sources.folders import Folder
from recolake.sources.inputs import read_table
from recolake.sources.table import Table

MODEL_SCHEMA = "side string, entity_id bigint, features array<float>"


def save_model(model: DataFrame, folder: Folder) -> DataFrame:
    """Save a model, replacing any existing one, and return the saved copy."""
    return Table(folder).replace(model)


def load_model(folder: Folder) -> DataFrame:
    """Load a single model written by ``save_model`` or ``save_fold_models``."""
    table = Table(folder)
    if table.exists():
        return table.read()
    return folder.spark.read.schema(MODEL_SCHEMA).parquet(folder.path)


def read_mllib_model(folder: Folder, id_mapping: DataFrame | None = None) -> DataFrame:
    """Read a saved MLlib ``ALSModel`` as a model DataFrame.

    Its 32-bit ids are used as is, unless ``id_mapping`` maps each ``side`` and ``id`` to an
    ``entity_id``. Fails on a missing subfolder, an unmapped id or a vector of the wrong length.
    """
    spark = folder.spark
    factor_dirs = {"user": "userFactors", "game": "itemFactors"}
    if missing := [
        name
        for name in ("metadata", *factor_dirs.values())
        if not (folder / name).names()
    ]:
        raise FileNotFoundError(
            f"the model in {folder.path} has no {' or '.join(missing)}"
        )
    (rank,) = spark.read.schema("rank int").json((folder / "metadata").path).first()
    reader = spark.read.schema("id int, features array<float>")
    vectors = union_all(
        reader.parquet((folder / name).path).withColumn("side", lit(side))
        for side, name in factor_dirs.items()
    )
    if id_mapping is None:
        vectors = vectors.withColumn("entity_id", col("id"))
    else:
        vectors = vectors.join(id_mapping, ["side", "id"], "left")
    is_valid = col("entity_id").isNotNull() & (size("features") == lit(rank))
    error_message = format_string(
        f"%s %d has no real id, or not {rank} numbers", "side", "id"
    )
    features = when(is_valid, col("features")).otherwise(raise_error(error_message))
    return vectors.select(
        "side", col("entity_id").cast("bigint"), features.alias("features")
    )


def resolve_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    """Load the model from ``model_dir`` if given, otherwise from the ``model_factors`` table."""
    if model_dir:
        return load_model(Folder(spark, str(model_dir)))
    return read_table(spark, data_dir, "model_factors").select(
        when(col("user_id").isNull(), "game").otherwise("user").alias("side"),
        coalesce("user_id", "game_id").alias("entity_id"),
        "features",
    )


def find_unsaved_runs(root: Folder, runs: Sequence[Run]) -> list[Run]:
    """Return the runs that have no committed model under ``root``."""
    saved_names = set(list_committed_folders(root))
    return [run for run in runs if run_name(*run) not in saved_names]


def save_fold_models(models: DataFrame, root: Folder, runs: Sequence[Run]) -> None:
    """Save each run's model, keyed by ``model_name`` and ``fold``, to ``<model>-fold<n>``."""
    models_with_folder = models.withColumn("folder", run_name_column())
    write_folders(
        models_with_folder.hint("rebalance", "folder"), root, file_format="parquet"
    )
    for run_without_ratings in find_unsaved_runs(root, runs):
        (root / escape_folder_name(run_name(*run_without_ratings))).make()


def load_fold_models(root: Folder, runs: Sequence[Run]) -> DataFrame:
    """Load the runs' models into one DataFrame with ``model_name`` and ``fold`` columns."""
    paths = [(root / escape_folder_name(run_name(*run))).path for run in runs]
    return root.spark.read.schema(
        f"model_name string, fold int, {MODEL_SCHEMA}"
    ).parquet(*paths)
