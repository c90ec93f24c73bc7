"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

A scratch folder belongs to the innermost ``staging`` scope active at its creation and is deleted
when that scope exits. Outside any scope, it is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from brokerpulse.sources.paths import OwnedFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Staging:
    """Tracks the scratch folders of one ``staging`` scope and their materialized DataFrames."""

    def __init__(self, outer: "Staging | None"):
        self._outer = outer
        self._held: dict[OwnedFolder, DataFrame | None] = {}

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Let a frame that was materialized in this block outlive it, as part of the outer one."""
        folder = self._folder_of(materialized_df)
        del self._held[folder]
        if self._outer:
            self._outer._held[folder] = materialized_df
        return materialized_df

    def sweep(self, *retained_dfs: DataFrame) -> None:
        """Delete this scope's scratch folders, except those backing ``retained_dfs``."""
        for folder in self._held.keys() - set(map(self._folder_of, retained_dfs)):
            folder.remove()
            del self._held[folder]

    def _folder_of(self, materialized_df: DataFrame) -> OwnedFolder:
        for folder, df in self._held.items():
            if df is materialized_df:
                return folder
        raise ValueError("expected a frame just as it was materialized in this block")


_active_staging: ContextVar[Staging | None] = ContextVar("staging", default=None)


@contextmanager
def staging() -> Iterator[Staging]:
    """Open a scope that deletes its scratch folders on exit, even after an error.

    Works as a context manager or decorator. DataFrames backed by those folders are unreadable
    afterwards, so write the result or ``keep`` it. Each thread has its own scopes.
    """
    scope = Staging(_active_staging.get())
    token = _active_staging.set(scope)
    try:
        yield scope
    finally:
        _active_staging.reset(token)
        scope.sweep()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return str(_create_folder(spark, label))


def parquet_copy(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(
    rows: DataFrame,
    label: str,
    copy: Callable[[DataFrame, str], DataFrame] = parquet_copy,
) -> DataFrame:
    """Write ``rows`` to a scratch folder as Parquet using ``copy``, and read the result back.

    Unlike a cache, the copy survives executor loss. It also truncates the lineage, allows column
    pruning per consumer and gives the optimizer accurate size statistics for join planning.
    """
    folder = _create_folder(rows.sparkSession, label)
    materialized_df = copy(rows, f"{folder}/rows")
    if scope := _active_staging.get():
        scope._held[folder] = materialized_df
    return materialized_df


def _create_folder(spark: SparkSession, label: str) -> OwnedFolder:
    folder = SharedPath(spark, _get_shared_folder(spark)).new_folder(
        f"brokerpulse-{label}"
    )
    folder.make_temporary()
    if scope := _active_staging.get():
        scope._held[folder] = None
    return folder


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )
