"""The target table interface used by the jobs, and its Parquet implementation."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.operators.rows import join_ids, join_summary, anti_join_keys
from peerlake.schemas import TEXT, TableSpec, no_rows, find_schema_mismatches
from peerlake.session import run_concurrently
from peerlake.sources.blocks import (
    BLOCK_COLUMN,
    MIN_KEY,
    MAX_BLOCKS,
    BlockLayout,
    folder_of,
)

# Smaller blocks make updates cheaper; larger blocks make full scans cheaper.
BLOCK_BYTES = 1 << 20
# Estimated on-disk row size, used for data that has not been written yet.
_ROW_BYTES = 64


class Table(ABC):
    """A persisted table with a declared schema.

    A DataFrame from ``read`` can be the input to the table's next write, but is stale afterwards.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def stored_schema(self) -> StructType: ...

    @abstractmethod
    def create(self, df: DataFrame | None = None) -> Self:
        """Create the table, empty or from ``df``. Fail if its location is already in use."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def append(self, df: DataFrame) -> None: ...

    @abstractmethod
    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the existing rows that match ``keys_df`` and insert ``df``.

        ``keys_df`` contains the table's key column and may contain others; every new row must match
        one of its rows. The operation is idempotent, and a failed job leaves the table unchanged.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, creating the table if needed."""

    @abstractmethod
    def sibling(self, suffix: str, spec: TableSpec) -> Self:
        """Return a table of the same type whose name is this table's name plus ``suffix``."""

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``keys_df``."""
        return self._of_keys(self._around(keys_df), keys_df).select(*self.spec.columns)

    def expecting(self, counts_df: DataFrame) -> Self:
        """Return this table with a size hint for an upcoming write, given as (key, row count) rows.

        The hint only affects the layout. Inaccurate counts do not affect correctness.
        """
        return self

    def merge(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Upsert using ``replace``, or create the table from ``df`` if it does not exist."""
        if self.exists():
            self.replace(keys_df, df)
        else:
            self.create(df)

    def delete(self, keys_df: DataFrame) -> None:
        self.replace(keys_df, self.no_rows())

    def truncate(self) -> None:
        self.overwrite(self.no_rows())

    def no_rows(self) -> DataFrame:
        return no_rows(self.spark, self.spec.schema)

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else self.no_rows()

    def problems(self) -> list[str]:
        """Return the validation errors that prevent writing to the table, if any."""
        if not self.exists():
            return [f"table {self.location} is missing"]
        return find_schema_mismatches(
            self.location, self.stored_schema(), self.spec.schema
        )

    def check_writable(self) -> None:
        """Raise unless the table passes validation and accepts an empty append."""
        if errors := self.problems():
            raise OSError("; ".join(errors))
        self.append(self.no_rows())

    def _of_keys(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_ids(df, keys_df.select(self.spec.key), self.spec.key, "left_semi")

    def _around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``keys_df``. Subclasses may prune partitions."""
        return self.read()

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(self.spec.schema)


class ParquetTable(Table):
    """A Parquet directory, range-partitioned by ``BlockLayout`` into blocks of about ``block_bytes``.

    Partitioning by course would create too many small files. An update rewrites only the affected
    blocks. Blocks that exceed twice the target size are split, and a large course gets a dedicated
    block, so update cost does not grow with the table. Updates use Spark's dynamic partition
    overwrite, which commits partitions only after all tasks have succeeded. Concurrent writes to
    the same table are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        block_bytes: int = BLOCK_BYTES,
    ):
        super().__init__(spark, location.rstrip("/"), spec)
        self.block_bytes = block_bytes
        self._expected: DataFrame | None = None
        self._refuse_interrupted_swap()

    def exists(self) -> bool:
        return any(self._folders())

    def stored_schema(self) -> StructType:
        return self.spark.read.parquet(self._path(next(self._folders()))).schema

    def create(
        self, df: DataFrame | None = None, *, sized_for: DataFrame | None = None
    ) -> Self:
        """Create the table, deriving block boundaries from the keys in ``sized_for`` or else ``df``."""
        if any(
            name[0] not in "._" for name in files.children(self.spark, self.location)
        ):
            raise PreflightError(
                f"cannot create a table in {self.location}, which is not empty"
            )
        if df is not None:
            layout = BlockLayout(self.spec.key)
            keys_df = df if sized_for is None else sized_for
            if (
                layout.key
                and (num_blocks := keys_df.count() * _ROW_BYTES // self.block_bytes) > 1
            ):
                layout = layout.cut_evenly(keys_df, min(num_blocks, MAX_BLOCKS // 4))
            self._writer(df, layout).parquet(self.location, mode="append")
        if self.exists():
            self._split_outgrown()
        else:
            self.no_rows().write.parquet(self._path(folder_of(MIN_KEY)))
        return self

    def read(self) -> DataFrame:
        self._require()
        return self._scan(self.location).drop(BLOCK_COLUMN)

    def append(self, df: DataFrame) -> None:
        self._writer(df, self._blocks()).parquet(self.location, mode="append")
        self._split_outgrown()

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the blocks covering ``keys_df`` and write the result back."""
        layout = self._blocks()
        if affected_blocks := layout.holding(keys_df):
            partitions = self._partitions(affected_blocks)
            new_layout = self._fitted(
                self._weighed(layout, affected_blocks), affected_blocks
            )
            affected_blocks = [
                *affected_blocks,
                *set(new_layout.starts).difference(layout.starts),
            ]
            self._swap(
                partitions,
                self._writer(
                    transform(self._scan(*partitions)), new_layout, affected_blocks
                ),
            )
            if new_layout.starts != layout.starts:
                self._mark_absent(new_layout)
            self._split_outgrown(affected_blocks)

    def expecting(self, counts_df: DataFrame) -> Self:
        table = copy(self)
        table._expected = counts_df.toDF(self.spec.key, "rows")
        return table

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        def replace_matching_rows(existing_df: DataFrame) -> DataFrame:
            if self.spec.key:
                unmatched_df = anti_join_keys(existing_df, keys_df)
            else:
                unmatched_df = join_summary(
                    existing_df, keys_df, keys_df.columns, "left_anti"
                )
            return unmatched_df.unionByName(self._typed(df))

        self.rewrite(keys_df, replace_matching_rows)

    def merge(self, keys_df: DataFrame, df: DataFrame) -> None:
        if self.exists():
            self.replace(keys_df, df)
        else:
            self.create(df, sized_for=keys_df)

    def overwrite(self, df: DataFrame) -> None:
        if self.exists():
            self._swap(
                list(map(self._path, self._folders())), self._writer(df, self._blocks())
            )
            self._split_outgrown()
        else:
            self.create(df)

    def truncate(self) -> None:
        self._empty(list(map(self._path, self._folders())))

    def sibling(self, suffix: str, spec: TableSpec) -> "ParquetTable":
        return ParquetTable(
            self.spark, f"{self.location}_{suffix}", spec, self.block_bytes
        )

    def _path(self, folder: str) -> str:
        return f"{self.location}/{folder}"

    def _folders(self) -> Iterator[str]:
        return files.children(self.spark, self.location, BLOCK_COLUMN)

    def _require(self) -> None:
        if not self.exists():
            raise PreflightError(f"table {self.location} is missing")

    def _blocks(self) -> BlockLayout:
        self._require()
        return BlockLayout.of_folders(self.spec.key, self._folders())

    def _partitions(self, block_starts: Iterable[int]) -> list[str]:
        """Return the partition paths of the given blocks, skipping any that do not exist."""
        requested_folders = set(map(folder_of, block_starts))
        return [
            self._path(folder)
            for folder in self._folders()
            if folder in requested_folders
        ]

    def _around(self, keys_df: DataFrame) -> DataFrame:
        return self._scan(*self._partitions(self._blocks().holding(keys_df)))

    def _weighed(self, layout: BlockLayout, affected_blocks: list[int]) -> BlockLayout:
        """Annotate the layout with the on-disk size of each affected single-key block."""
        single_key_blocks = (set(affected_blocks) - {MIN_KEY}) & {
            start - 1 for start in layout.starts
        }
        sizes = {
            key: files.size(self.spark, self._path(folder_of(key)))
            for key in single_key_blocks
        }
        return layout.with_hot(
            {key: size // self.block_bytes for key, size in sizes.items()}
        )

    def _fitted(self, layout: BlockLayout, affected_blocks: list[int]) -> BlockLayout:
        """Pre-split blocks that the expected rows would overfill, to avoid writing them twice."""
        if self._expected is None:
            return layout
        return layout.cut_for(
            self._expected, affected_blocks, max(self.block_bytes // _ROW_BYTES, 1)
        )

    def _split_outgrown(self, affected_blocks: list[int] | None = None) -> None:
        """Split oversized multi-key blocks among ``affected_blocks`` (default: all blocks)."""
        if self.spec.key is None:
            return
        layout = self._blocks()
        splittable_blocks = set(affected_blocks or layout.starts) - {
            start - 1 for start in layout.starts
        }
        sizes = {
            path: files.size(self.spark, path)
            for path in self._partitions(splittable_blocks)
        }
        oversized_paths = [
            path for path, size in sizes.items() if size > 2 * self.block_bytes
        ]
        if (
            num_blocks := min(
                sum(map(sizes.get, oversized_paths)) // self.block_bytes, layout.room
            )
        ) > 1:
            df = self._scan(*oversized_paths)
            layout = layout.cut_evenly(df, num_blocks)
            self._swap(oversized_paths, self._writer(df, layout))
            self._mark_absent(layout)

    def _mark_absent(self, layout: BlockLayout) -> None:
        """Write missing blocks as empty partitions, to bound hot keys that no key follows yet."""
        missing_folders = set(map(folder_of, layout.starts)).difference(self._folders())
        self._empty(list(map(self._path, missing_folders)))

    def _scan(self, *paths: str) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.schema).parquet(*paths)
            if paths
            else self.no_rows()
        )

    def _writer(
        self,
        df: DataFrame,
        layout: BlockLayout,
        candidate_blocks: list[int] | None = None,
    ) -> DataFrameWriter:
        df = self._typed(df).withColumn(BLOCK_COLUMN, layout.start(candidate_blocks))
        if layout.key:
            # Rebalancing coalesces small blocks into one task. It cannot split a single map task's
            # output for a skewed block, so those blocks are salted with a shard column.
            df = df.withColumn("_shard", layout.shard(self.spec.columns))
            df = df.hint("rebalance", BLOCK_COLUMN, "_shard").drop("_shard")
            df = df.sortWithinPartitions(BLOCK_COLUMN, layout.key)
        writer = df.write.partitionBy(BLOCK_COLUMN)
        # Use Zstandard only for text. Numbers compress so well that updates rewrite too many rows.
        has_text = any(column.dataType == TEXT for column in self.spec.schema)
        return writer.option("compression", "zstd") if has_text else writer

    def _swap(self, partitions: list[str], writer: DataFrameWriter) -> None:
        """Overwrite the partitions, including those for which the writer has no rows.

        Dynamic overwrite skips the latter, so detect them by a leftover file and truncate them.
        """
        old_files = {
            p: next(files.children(self.spark, p, "part-"), None) for p in partitions
        }
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location, mode="overwrite"
        )
        self._empty(
            [
                p
                for p, name in old_files.items()
                if name and files.exists(self.spark, f"{p}/{name}")
            ]
        )

    def _empty(self, partitions: list[str]) -> None:
        """Overwrite the partitions with an empty DataFrame, keeping the table's schema readable."""

        def truncate_partition(partition: str) -> None:
            self.no_rows().write.parquet(partition, mode="overwrite")

        run_concurrently(
            self.spark,
            *[partial(truncate_partition, partition) for partition in partitions],
        )

    def _refuse_interrupted_swap(self) -> None:
        """Raise on a partial commit. Spark moves staged partitions one by one and may be killed."""
        for staging_dir in map(
            self._path, files.children(self.spark, self.location, ".spark-staging")
        ):
            is_staged = files.exists(self.spark, f"{staging_dir}/_SUCCESS")
            if is_staged and (
                uncommitted := sorted(
                    files.children(self.spark, staging_dir, BLOCK_COLUMN)
                )
            ):
                raise PreflightError(
                    f"a write to {self.location} is unfinished; if it has died, move"
                    f" {staging_dir}/{uncommitted[0]} and the folders beside it there, each in the place"
                    " of any that has its name, and run the job again"
                )
