"""Intermediate tables in the cluster's shared checkpoint folder."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recolake.session import run_concurrently
from recolake.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Materializes a DataFrame to a staging table and returns a DataFrame that reads from it.
StageFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a folder in the warehouse directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        path = (
            Folder(spark, spark.conf.get("spark.sql.warehouse.dir")) / "checkpoints"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under this application's subfolder of the checkpoint folder."""
    app_dir = f"recolake-{spark.sparkContext.applicationId}"
    return get_checkpoint_folder(spark) / app_dir / f"{prefix}-{uuid.uuid4().hex}"


class _ScratchFolder(Folder):
    """A temporary folder created by this run. No other kind of folder is ever deleted."""

    @classmethod
    def holding(
        cls, rows: DataFrame, partition_by: str | None = None
    ) -> "_ScratchFolder":
        folder = cls(
            rows.sparkSession, new_scratch_folder(rows.sparkSession, "stage").path
        )
        rows.write.parquet(folder.path, mode="errorifexists", partitionBy=partition_by)
        return folder

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a Parquet table on shared storage and read it back.

    The table survives executor loss and truncates the lineage. Unlike a checkpoint, it has accurate
    size statistics, so Spark broadcasts it only if it is small, and it supports column pruning.
    It is deleted when the application exits.
    """
    folder = _ScratchFolder.holding(rows)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def stage_all(*dfs: DataFrame, stage_fn: StageFn = stage) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage_fn, df) for df in dfs))


@contextmanager
def briefly_staged(
    spark: SparkSession, rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Stage ``rows`` until the context exits, so long-running applications don't leak storage."""
    folder = _ScratchFolder.holding(rows, partition_by)
    try:
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a staging function for multi-step operators, and delete its tables on exit.

    Each step's shuffle files are deleted once its table is written, since nothing reads them again.
    Peak shuffle disk usage is therefore that of the largest step rather than the sum of all steps.
    """
    with ExitStack() as cleanup:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            cleanup.callback(spark.conf.unset, _SHUFFLE_CLEANUP_CONF)
        yield lambda rows: cleanup.enter_context(briefly_staged(spark, rows))
