"""Materialize intermediate tables in the cluster's shared checkpoint folder so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from plyflow.filesystem import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="plyflow-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is removed when the enclosing ``scratch_scope`` or the application exits."""
    return _new_folder(spark).uri


def _new_folder(spark: SparkSession) -> UniqueFolder:
    folder = UniqueFolder(spark, get_checkpoint_folder(spark), "plyflow")
    folder.remove_on_exit()
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in the block on exit, so they don't accumulate in streaming jobs."""
    scope_folders: list[UniqueFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows and read them back to truncate lineage and give the planner size statistics."""
    return _write(rows, create_scratch_folder(rows.sparkSession))


def _write(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize_by(rows: DataFrame, column: str) -> DataFrame:
    """Materialize the rows partitioned by ``column`` to allow partition pruning."""
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute whole-table aggregates in the same pass."""
    return _write_with_metrics(rows, create_scratch_folder(rows.sparkSession), figures)


def _write_with_metrics(
    rows: DataFrame, folder: str, figures: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    stored_df = _write(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in figures.items()]
        ),
        folder,
    )
    return stored_df, observation.get


class Iteration:
    """Checkpoints for an iterative algorithm, retaining only the latest ``keep`` states."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[UniqueFolder] = []

    def advance(self, state_df: DataFrame, **figures: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with its metrics, as in ``materialize_and_measure``."""
        self._folders.append(_new_folder(state_df.sparkSession))
        result = _write_with_metrics(state_df, self._folders[-1].uri, figures)
        if len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return result

    def step_back(self) -> None:
        """Roll back to the previous state by removing the latest checkpoint."""
        self._folders.pop().remove()
