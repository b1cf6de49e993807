"""Staging of intermediate tables on the cluster's shared storage.

Materializing an intermediate result truncates its lineage, protects it from executor loss and
gives the planner accurate size statistics. All data is written under ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.session import is_local

# Identifies this process's output. All its workspaces share a parent folder named after this ID.
RUN_ID = uuid.uuid4().hex
_OWN_FOLDER = f"peerlake-{RUN_ID}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise PreflightError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peerlake-"))
    return spark.sparkContext.getCheckpointDir()


def clean_up(spark: SparkSession) -> None:
    """Delete all of this process's workspaces. Call only after their results have been consumed."""
    file_system, path = files.resolve_hadoop_path(
        spark, f"{shared_folder(spark)}/{_OWN_FOLDER}"
    )
    file_system.delete(path, True)


class Workspace:
    """A new, uniquely named staging folder for intermediate tables.

    Closing the workspace deletes only that folder. Keep it open for as long as a DataFrame
    staged in it may still be read.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{shared_folder(spark)}/{_OWN_FOLDER}/{uuid.uuid4().hex[:12]}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        file_system, path = files.resolve_hadoop_path(self.spark, self._folder)
        file_system.delete(path, True)

    def new_path(self, label: str) -> str:
        return f"{self._folder}/{label}-{uuid.uuid4().hex[:12]}"

    def stage(self, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
        path = self.new_path("stage")
        rows.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage_and_measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage ``rows`` and compute table-level aggregate metrics in the same pass."""
        if not metrics:
            return self.stage(rows), {}
        observation = Observation()
        metric_columns = [metric.alias(name) for name, metric in metrics.items()]
        return self.stage(rows.observe(observation, *metric_columns)), observation.get


def stage(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` in a workspace that stays open, so a returned DataFrame can depend on them."""
    return Workspace(rows.sparkSession).stage(rows)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, keeping only the latest checkpoint on disk."""

    def __init__(self, spark: SparkSession):
        self._current = Workspace(spark)

    def advance(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        previous, self._current = self._current, Workspace(rows.sparkSession)
        staged = self._current.stage_and_measure(rows, **metrics)
        previous.close()
        return staged
