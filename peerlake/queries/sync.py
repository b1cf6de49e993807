"""Queries that run the variants of the scheduled sync."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from peerlake.operators.compare import stored_totals, with_stored_rows
from peerlake.operators.extract import TableExtractor
from peerlake.operators.records import record_counts
from peerlake.operators.window import DEFAULT_MONTHS, CourseWindow
from peerlake.plans.history import replay_schedule
from peerlake.plans.sync import run_content_sync, run_sync
from peerlake.plans.targets import Targets
from peerlake.queries.snapshot import AS_OF, RUN_TIME, Snapshot
from peerlake.schemas import SYNC_STATE

YEAR_OF_RUNS = (
    datetime(2024, 4, 30, 12),
    datetime(2024, 9, 30, 12),
    datetime(2024, 12, 31, 12),
    AS_OF,
)


def _sync_target_copies(
    spark: SparkSession,
    folder: str,
    window: CourseWindow,
    run_time: datetime,
    **options: bool
) -> Targets:
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.checked_sources)
    targets = snapshot.copy_targets()
    run_sync(extractor, targets, window.as_of, window.months, run_time, **options)
    return targets


def warehouse_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = DEFAULT_MONTHS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync and return the warehouse: append new courses, replace changed ones, keep the rest."""
    return _sync_target_copies(
        spark, folder, CourseWindow(as_of, months), run_time
    ).warehouse.read()


def catalog_table_sync(
    spark: SparkSession,
    folder: str,
    as_of: datetime = AS_OF,
    months: int = DEFAULT_MONTHS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync into two catalog tables that other jobs can query by name, and return the warehouse."""
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.checked_sources)
    targets = Targets.in_catalog(spark, *snapshot.copy_targets_to_catalog())
    run_sync(extractor, targets, as_of, months, run_time)
    return targets.warehouse.read()


def sync_state_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post-sync state, which drives the next run's change detection and scoring."""
    return _sync_target_copies(
        spark, folder, CourseWindow(AS_OF), RUN_TIME
    ).state.read()


def warehouse_sync_replace_returning(spark: SparkSession, folder: str) -> DataFrame:
    """Sync and return the warehouse, replacing the rows of courses that re-enter the window."""
    targets = _sync_target_copies(
        spark, folder, CourseWindow(AS_OF), RUN_TIME, replace_returning=True
    )
    return targets.warehouse.read()


def warehouse_sync_with_export(spark: SparkSession, folder: str) -> DataFrame:
    """Sync with uploads enabled and report each course's export status and row counts."""
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.checked_sources)
    targets = snapshot.copy_targets().with_bucket(snapshot.empty_bucket())
    export = run_sync(extractor, targets, AS_OF, run_time=RUN_TIME, upload=True).export

    courses = export.courses.join(
        record_counts(targets.bucket.parts()), "object_name", "left"
    )
    return with_stored_rows(courses, targets.warehouse.read()).select(
        "course_id",
        "object_name",
        expr("coalesce(records - 1, 0) AS exported_rows"),
        "saved",
        lit(export.all_saved).alias("all_saved"),
        "action",
        "warehouse_rows",
    )


def warehouse_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load and return the sync state joined with per-course warehouse totals."""
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.checked_sources)
    targets = Targets(snapshot.empty_warehouse(), snapshot.new_table(SYNC_STATE))
    run_sync(extractor, targets, AS_OF, run_time=RUN_TIME, first_run=True)
    warehouse_totals = stored_totals(targets.warehouse.read())
    return (
        targets.state.read_or_empty()
        .join(warehouse_totals, "course_id", "left")
        .fillna(0)
    )


def scheduled_sync_replay(
    spark: SparkSession, folder: str, schedule: tuple[datetime, ...] = YEAR_OF_RUNS
) -> DataFrame:
    """Replay a schedule of syncs (one year by default), starting from empty targets.

    Across the runs, courses enter the window, gain comments, leave and re-enter.
    """
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    targets = Targets(
        snapshot.empty_warehouse(), snapshot.new_table(SYNC_STATE).create()
    )
    return replay_schedule(sources, targets, schedule)


def warehouse_content_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync by comparing content instead of row counts, and report the result per active course."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    targets = snapshot.copy_targets()
    plan = run_content_sync(sources, targets, AS_OF, run_time=RUN_TIME)
    courses = plan.selectExpr("course_id", "action", "warehouse_rows AS rows_before")
    prediction_flags = targets.state.read().select("course_id", "is_predicted")
    courses = with_stored_rows(courses, targets.warehouse.read(), "rows_after")
    return courses.join(prediction_flags, "course_id")
