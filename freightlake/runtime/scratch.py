"""Checkpointing of intermediate results to shared storage, so they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from tempfile import gettempdir

from pyspark.sql import DataFrame, SparkSession

from freightlake.runtime.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else as long as the application.
    """
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside a ``with`` block when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and return a scan of the result.

    Unlike caching, this truncates the lineage, lets later reads prune columns, and gives the
    optimizer accurate size statistics for choosing broadcast joins.
    """
    return _materialize_to_folder(df, _create_temp_folder(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next iteration. The previous one is deleted and can no longer be read."""
        previous, self._latest = self._latest, _create_temp_folder(df.sparkSession)
        checkpointed = _materialize_to_folder(df, self._latest)
        if previous:
            previous.discard()
        return checkpointed


def _materialize_to_folder(df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    df.write.parquet(folder.child("rows"))
    return df.sparkSession.read.schema(df.schema).parquet(folder.child("rows"))


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    _scope.get([]).append(folder)
    return folder


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )
