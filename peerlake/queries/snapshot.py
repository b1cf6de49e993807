"""A Parquet snapshot of the source tables and of the targets written by previous runs."""

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlake.plans.targets import Targets
from peerlake.schemas import (
    BUCKET_OBJECTS,
    COMMENT_LABELS,
    SYNC_STATE,
    WAREHOUSE,
    TableSpec,
)
from peerlake.session import run_concurrently, apply_session_defaults
from peerlake.sources.bucket import Bucket
from peerlake.sources.object_stores import DataFrameStore
from peerlake.sources.review_data import Sources, parquet_sources, read_table
from peerlake.sources.tables import ParquetTable
from peerlake.workspace import Workspace

# Defaults for the end of the lookback window and the timestamp recorded for each run.
AS_OF = datetime(2025, 3, 31, 12)
RUN_TIME = datetime(2025, 3, 31, 12, 0, 5, 250_000)


class Snapshot:
    """Reads ``<folder>/<table>.parquet`` and creates writable copies for jobs to modify."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_session_defaults(spark)
        self.folder = folder

    @cached_property
    def sources(self) -> Sources:
        return parquet_sources(self.spark, self.folder, check=False)

    @cached_property
    def checked_sources(self) -> Sources:
        return parquet_sources(self.spark, self.folder)

    @cached_property
    def warehouse(self) -> DataFrame:
        return self._read("warehouse_comments", WAREHOUSE.schema)

    @cached_property
    def state(self) -> DataFrame:
        return self._read("course_sync_state", SYNC_STATE.schema)

    @cached_property
    def bucket(self) -> DataFrameStore:
        return DataFrameStore(self._read("bucket_objects", BUCKET_OBJECTS))

    @cached_property
    def labels(self) -> DataFrame:
        return self._read("comment_labels", COMMENT_LABELS)

    def new_path(self, label: str) -> str:
        return Workspace(self.spark).new_path(label)

    def new_table(self, spec: TableSpec) -> ParquetTable:
        """Return a handle to a table at a new path, without creating the table."""
        return ParquetTable(self.spark, self.new_path("table"), spec)

    def empty_warehouse(self) -> ParquetTable:
        return self.new_table(WAREHOUSE).create()

    def copy_warehouse(self) -> ParquetTable:
        return self.new_table(WAREHOUSE).create(self.warehouse)

    def copy_state(self) -> ParquetTable:
        return self.new_table(SYNC_STATE).create(self.state)

    def copy_targets(self) -> Targets:
        return Targets(
            *run_concurrently(self.spark, self.copy_warehouse, self.copy_state)
        )

    def copy_targets_to_catalog(self) -> tuple[str, str]:
        """Copy the warehouse and state tables to a new catalog database and return their names."""
        database = f"peerlake_{uuid.uuid4().hex[:12]}"
        sql_args = {"location": self.new_path("database")}
        self.spark.sql(f"CREATE DATABASE {database} LOCATION :location", sql_args)
        table_names = f"{database}.warehouse_comments", f"{database}.course_sync_state"
        targets = Targets.in_catalog(self.spark, *table_names)
        targets.warehouse.create(self.warehouse)
        targets.state.create(self.state)
        return table_names

    def empty_bucket(self) -> Bucket:
        return Bucket(self.spark, self.new_path("bucket")).create()

    def copy_bucket(self) -> Bucket:
        bucket = self.empty_bucket()
        if failure := bucket.put_whole(self.bucket.rows).first():
            raise OSError(
                f"could not copy the object {failure.object_name}: {failure.error}"
            )
        return bucket

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.folder, table_name, schema)
