"""Read-only audits of the sources, the sync and its lookback window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from peerlake.operators.extract import TableExtractor
from peerlake.operators.window import CourseWindow
from peerlake.queries.snapshot import AS_OF, Snapshot
from peerlake.reports import drift, lookback, quality

FIRST_RUN = datetime(2023, 1, 1, 12)


def source_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count referential integrity violations. Raises if a source has an invalid schema."""
    return quality.check_referential_integrity(Snapshot(spark, folder).checked_sources)


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments dropped from the extract because they cannot be joined to a course."""
    return quality.orphan_comments(Snapshot(spark, folder).sources)


def rubric_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report the join fan-out caused by multiple rubrics, per prompt."""
    return quality.rubric_fanout(Snapshot(spark, folder).sources)


def missing_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments with no matching author, reviewer or criterion, per course."""
    return quality.missing_lookups(Snapshot(spark, folder).sources)


def late_arriving_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays of out-of-order comments, per course."""
    return quality.compute_arrival_delays(Snapshot(spark, folder).sources)


def sync_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the sync: return each active course's action and row counts to delete and write."""
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.sources)
    return drift.dry_run(
        extractor, snapshot.warehouse, snapshot.state, CourseWindow(AS_OF)
    )


def sync_state_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state rows that the next sync will prune, with the reason for each."""
    snapshot = Snapshot(spark, folder)
    return drift.find_pruned_state_rows(
        snapshot.sources, snapshot.state, CourseWindow(AS_OF)
    )


def warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile source, state and warehouse per course, flagging drift that row counts miss."""
    snapshot = Snapshot(spark, folder)
    window = CourseWindow(AS_OF)
    return drift.reconcile_warehouse(
        snapshot.sources, snapshot.warehouse, snapshot.state, window
    )


def warehouse_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes needed for the warehouse to match the source."""
    snapshot = Snapshot(spark, folder)
    return drift.build_change_feed(
        snapshot.sources, snapshot.warehouse, CourseWindow(AS_OF)
    )


def prediction_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scoring job's backlog after the next sync."""
    snapshot = Snapshot(spark, folder)
    window = CourseWindow(AS_OF)
    return drift.prediction_backlog(
        snapshot.sources, snapshot.warehouse, snapshot.state, window
    )


def course_window_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each course's active periods under a daily schedule, including reactivations."""
    return lookback.find_active_periods(
        Snapshot(spark, folder).sources, FIRST_RUN, CourseWindow(AS_OF)
    )


def lookback_sizing(
    spark: SparkSession, folder: str, max_months: int = 24
) -> DataFrame:
    """Count the courses and rows a sync would process for each lookback window length."""
    max_window = CourseWindow(AS_OF, max_months)
    return lookback.compute_sizes_by_lookback(
        Snapshot(spark, folder).sources, max_window
    )


def comments_missed_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments written after their course permanently left the lookback window."""
    return lookback.find_missed_comments(Snapshot(spark, folder).sources)
