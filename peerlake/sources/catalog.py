"""Target tables in the session catalog, for warehouses that other jobs query by table name."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.operators.rows import anti_join_keys
from peerlake.schemas import TableSpec
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace, shared_folder

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
# Inserts read the overwrite mode only from the session config, so changes to it need a lock.
_OVERWRITE_MODE_LOCK = Lock()


class CatalogTable(Table):
    """A table accessed by name. Writes preserve its format, partitioning and any extra columns.

    If the table is partitioned by its key, an update rewrites only the affected partitions.
    Otherwise it requires a full rewrite. ``create`` does not partition the table: partitioning by
    course means a small file and a catalog entry per course, which must be processed one by one.
    """

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.location)

    def stored_schema(self) -> StructType:
        return self._stored().schema

    def create(self, df: DataFrame | None = None) -> Self:
        if self.exists():
            raise PreflightError(f"table {self.location} already exists")
        self._typed(self.no_rows() if df is None else df).write.saveAsTable(
            self.location
        )
        return self

    def read(self) -> DataFrame:
        return self._typed(self._stored())

    def append(self, df: DataFrame) -> None:
        self._as_stored(df).write.insertInto(self.location)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        key, existing_df = self.spec.key, self._stored()
        columns = self.spark.catalog.listColumns(self.location)
        partitioned_by_key = [
            column.name.lower() for column in columns if column.isPartition
        ] == [key]
        with Workspace(self.spark) as workspace:
            keys_df = workspace.stage(keys_df)
            if partitioned_by_key:
                existing_df = self._of_keys(
                    existing_df.filter(self._key_range(keys_df)), keys_df
                )
            merged_df = self._as_stored(df).unionByName(
                anti_join_keys(existing_df, keys_df)
            )
            if not partitioned_by_key:
                self._rewrite(merged_df)
                return
            # Stage first: the table cannot be read during an overwrite and must survive a source failure.
            merged_df = workspace.stage(merged_df)
            old_keys_df, new_keys_df = (
                side.select(key).distinct() for side in (existing_df, merged_df)
            )
            deleted_keys_df = workspace.stage(
                old_keys_df.join(new_keys_df, key, "left_anti")
            )
            self._overwrite(merged_df.hint("rebalance", key), "dynamic")
            for (value,) in deleted_keys_df.toLocalIterator():
                self._empty_partition(value, merged_df.drop(key).limit(0))

    def overwrite(self, df: DataFrame) -> None:
        if not self.exists():
            self.create(df)
            return
        with Workspace(self.spark) as workspace:
            self._overwrite(workspace.stage(self._as_stored(df)), "static")

    def sibling(self, suffix: str, spec: TableSpec) -> "CatalogTable":
        return CatalogTable(self.spark, f"{self.location}_{suffix}", spec)

    @property
    def _copy(self) -> str:
        return f"{self.location}_unfinished_write"

    def _stored(self) -> DataFrame:
        """Return the table, or raise if an unfinished rewrite may have left it without its rows."""
        if self.spark.catalog.tableExists(self._copy):
            raise PreflightError(
                f"a write to {self.location} is unfinished; if it has died, overwrite the table"
                f" with the rows of {self._copy}, drop the latter, and run the job again"
            )
        return self.spark.table(self.location)

    def _rewrite(self, df: DataFrame) -> None:
        """Rewrite the table, keeping a recovery copy until done because Spark truncates it first."""
        folder = f"{shared_folder(self.spark)}/unfinished-write-{uuid.uuid4().hex}"
        file_system, path = files.resolve_hadoop_path(self.spark, folder)
        try:
            qualified_path = file_system.makeQualified(path).toString()
            df.write.saveAsTable(self._copy, "parquet", path=qualified_path)
            self._overwrite(self.spark.table(self._copy), "static")
            self.spark.sql(f"DROP TABLE {self._copy}")
        finally:
            if not self.spark.catalog.tableExists(self._copy):
                file_system.delete(path, True)

    def _around(self, keys_df: DataFrame) -> DataFrame:
        return self.read().filter(self._key_range(keys_df))

    def _key_range(self, keys_df: DataFrame) -> str:
        """Build a predicate on the range of the keys to enable partition pruning."""
        min_key, max_key = keys_df.selectExpr(
            f"min({self.spec.key})", f"max({self.spec.key})"
        ).first()
        return (
            "false"
            if min_key is None
            else f"{self.spec.key} BETWEEN {min_key} AND {max_key}"
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Align the columns with the stored schema, since inserts resolve columns by position."""
        empty_df = self.spark.createDataFrame([], self.stored_schema()).limit(0)
        return empty_df.unionByName(self._typed(df), allowMissingColumns=True)

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        with self._overwrite_mode(mode):
            df.write.insertInto(self.location, overwrite=True)

    def _empty_partition(self, value: int, empty_df: DataFrame) -> None:
        statement = (
            f"INSERT OVERWRITE {self.location} PARTITION ({self.spec.key} = {value:d})"
        )
        with self._overwrite_mode("static"):
            self.spark.sql(statement + " SELECT * FROM {no_rows}", no_rows=empty_df)

    @contextmanager
    def _overwrite_mode(self, mode: str) -> Iterator[None]:
        with _OVERWRITE_MODE_LOCK:
            previous_mode = self.spark.conf.get(_OVERWRITE_MODE)
            self.spark.conf.set(_OVERWRITE_MODE, mode)
            try:
                yield
            finally:
                self.spark.conf.set(_OVERWRITE_MODE, previous_mode)
