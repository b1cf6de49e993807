"""Sync targets: the warehouse table, state table and export bucket."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from peerlake.errors import PreflightError
from peerlake.operators.rows import filter_by_courses
from peerlake.schemas import SYNC_STATE, WAREHOUSE, TableSpec
from peerlake.sources.bucket import Bucket
from peerlake.sources.catalog import CatalogTable
from peerlake.sources.jdbc import Database, JdbcTable
from peerlake.sources.tables import ParquetTable, Table


class AppendJournal:
    """Journal of each course's pre-append rows. Empty after a successful run.

    Retrying a plain append would duplicate rows, so the sync instead replaces a course with its
    previous rows plus the new ones. A restarted run reads the previous rows from this journal.
    """

    def __init__(self, warehouse: Table):
        self.warehouse = warehouse
        self.table = warehouse.sibling("journal", TableSpec(WAREHOUSE.schema))

    def earlier_rows(self, courses: DataFrame) -> DataFrame:
        """Journal and return the courses' rows from before this run or an interrupted one."""
        journal_df = self.table.read_or_empty()
        # A marker row (course ID only) shows that a course was journalled, even if it had no rows.
        markers = journal_df.filter("comment_id IS NULL")
        entries = self.warehouse.read_keys(courses).unionByName(
            courses.select("course_id"), allowMissingColumns=True
        )
        entries = entries.join(markers, "course_id", "left_anti")
        self.table.overwrite(
            filter_by_courses(journal_df, courses).unionByName(entries)
        )
        return self.table.read().filter("comment_id IS NOT NULL")

    def clear(self, unfinished_ids: Sequence[int] = ()) -> None:
        """Remove all courses except ``unfinished_ids``. Call once the state is up to date."""
        if not self.table.exists():
            return
        if unfinished_ids:
            self.table.overwrite(
                self.table.read().filter(col("course_id").isin(*unfinished_ids))
            )
        else:
            self.table.truncate()


@dataclass(frozen=True)
class Targets:
    """Output destinations for a sync. The bucket is required only for uploads."""

    warehouse: Table
    state: Table
    bucket: Bucket | None = None

    @classmethod
    def in_folders(cls, spark: SparkSession, warehouse: str, state: str) -> Self:
        return cls(
            ParquetTable(spark, warehouse, WAREHOUSE),
            ParquetTable(spark, state, SYNC_STATE),
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, warehouse: str, state: str) -> Self:
        return cls(
            CatalogTable(spark, warehouse, WAREHOUSE),
            CatalogTable(spark, state, SYNC_STATE),
        )

    @classmethod
    def in_database(cls, database: Database, warehouse: str, state: str) -> Self:
        return cls(
            JdbcTable(database, warehouse, WAREHOUSE),
            JdbcTable(database, state, SYNC_STATE),
        )

    def with_bucket(self, bucket: Bucket) -> "Targets":
        return Targets(self.warehouse, self.state, bucket)

    @property
    def journal(self) -> AppendJournal:
        return AppendJournal(self.warehouse)

    def check(self, *, upload: bool = False, first_run: bool = False) -> None:
        """Raise a single ``PreflightError`` listing any missing or malformed targets."""
        problems = self.warehouse.problems()
        if not first_run or self.state.exists():
            problems += self.state.problems()
        if upload:
            problems += (
                self.bucket.problems() if self.bucket else ["no bucket is given"]
            )
        if problems:
            raise PreflightError("the targets cannot be used: " + "; ".join(problems))
