"""Queries for warehouse maintenance and bulk loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from peerlake.operators.compare import with_stored_rows
from peerlake.operators.records import good_records
from peerlake.operators.window import CourseWindow
from peerlake.plans import erasure, maintenance
from peerlake.plans.history import backfill
from peerlake.queries.snapshot import AS_OF, RUN_TIME, Snapshot
from peerlake.schemas import WAREHOUSE
from peerlake.sources.tables import Table

ARCHIVE_CUTOFF = datetime(2024, 9, 30, 12)


def single_course_refresh(
    spark: SparkSession, folder: str, course_id: int | None = None
) -> DataFrame:
    """Return the warehouse after force-reloading one course (its largest by default)."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    warehouse = snapshot.copy_warehouse()
    if course_id is None:
        largest_course = min_by("course_id", struct(-col("count"), "course_id"))
        course_id = (
            snapshot.warehouse.groupBy("course_id")
            .count()
            .agg(largest_course)
            .first()[0]
        )
    if course_id is not None:
        maintenance.refresh_course(sources, warehouse, course_id)
    return warehouse.read()


def warehouse_comment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse after upserting comments, keeping those deleted from the source."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    warehouse = snapshot.copy_warehouse()
    maintenance.upsert_comments(sources, warehouse, CourseWindow(AS_OF))
    return warehouse.read()


def warehouse_duplicate_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse without duplicates from repeated loads, preserving rubric fan-out."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.copy_warehouse()
    maintenance.repair_duplicates(snapshot.sources, warehouse)
    return warehouse.read()


def warehouse_name_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse after refreshing course, prompt, student and criterion names."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.copy_warehouse()
    maintenance.refresh_names(snapshot.sources, warehouse)
    return warehouse.read()


def removed_student_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid bucket records and warehouse rows after erasing removed students."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    warehouse = snapshot.copy_warehouse()
    bucket = snapshot.copy_bucket()
    erasure.erase_from_warehouse(sources, warehouse)
    erasure.erase_from_bucket(sources, bucket)
    bucket_records = good_records(bucket).drop("row_index")
    return bucket_records.unionByName(warehouse.read(), allowMissingColumns=True)


def warehouse_full_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-course statistics after stopping a full backfill halfway and resuming it."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    warehouse = snapshot.empty_warehouse()
    backfill(sources, warehouse, batches=2, stop_after=1)
    backfill(sources, warehouse, batches=1)

    prompt_stats = (
        warehouse.read()
        .groupBy("course_id", "course", "prompt_id")
        .agg(
            expr("count(*) AS stored"),
            expr("count(DISTINCT comment_id) AS comments"),
            expr("min(comment_time_utc) AS first"),
            expr("max(comment_time_utc) AS last"),
        )
    )
    return prompt_stats.groupBy("course_id", "course").agg(
        expr("sum(stored) AS warehouse_rows"),
        expr("sum(comments) AS distinct_comments"),
        expr("count(*) AS distinct_prompts"),
        expr("min(first) AS first_comment_utc"),
        expr("max(last) AS last_comment_utc"),
    )


def warehouse_course_archive(
    spark: SparkSession, folder: str, cutoff: datetime = ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive courses that ended before ``cutoff`` and count each course's rows in both tables."""
    snapshot = Snapshot(spark, folder)
    warehouse = snapshot.copy_warehouse()
    archive = snapshot.new_table(WAREHOUSE)
    courses = maintenance.archive_courses(snapshot.sources, warehouse, archive, cutoff)
    courses = with_stored_rows(courses, warehouse.read())
    return with_stored_rows(courses, archive.read(), "archive_rows")


def sync_state_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state rebuilt from the warehouse, which lets the next sync detect bad loads."""
    targets = Snapshot(spark, folder).copy_targets()
    maintenance.rebuild_state(targets, RUN_TIME)
    return targets.state.read()


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate both target tables and return their deleted and remaining row counts."""
    targets = Snapshot(spark, folder).copy_targets()
    warehouse_count, state_count = maintenance.reset_targets(targets)

    def summarise_table(name: str, table: Table, rows_deleted: int) -> DataFrame:
        return table.read().agg(
            lit(name).alias("table_name"),
            lit(rows_deleted).cast("long").alias("rows_deleted"),
            count("*").alias("rows_left"),
            lit(len(table.stored_schema())).alias("column_count"),
        )

    return summarise_table(
        "warehouse_comments", targets.warehouse, warehouse_count
    ).union(summarise_table("course_sync_state", targets.state, state_count))
