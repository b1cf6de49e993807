"""Jobs that export course objects to the bucket, clean it up, and load the warehouse from it."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, expr, isnull, lit, when

from peerlake.errors import PreflightError
from peerlake.functions import tsv
from peerlake.functions.object_names import object_name
from peerlake.functions.times import time_literal
from peerlake.operators import extract, records
from peerlake.operators.ordering import with_preceding_aggregates
from peerlake.operators.rows import join_summary
from peerlake.operators.window import CourseWindow, get_active_courses
from peerlake.schemas import WAREHOUSE
from peerlake.sources.bucket import Bucket
from peerlake.sources.object_stores import ObjectStore
from peerlake.sources.review_data import Sources
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Export results. ``courses`` has one row per course, with ``object_name`` and ``saved``."""

    courses: DataFrame
    unsaved: int

    @property
    def all_saved(self) -> bool:
        return not self.unsaved

    def warn_of_unsaved(self) -> None:
        if self.unsaved:
            name, error = (
                self.courses.filter("NOT saved").select("object_name", "error").first()
            )
            log.warning(
                "%d objects were not saved, such as %s: %s", self.unsaved, name, error
            )


def empty_export_report(courses: DataFrame) -> ExportReport:
    """Return the report for an export with no courses to write."""
    status_exprs = [
        "string(NULL) AS object_name",
        "string(NULL) AS error",
        "true AS saved",
    ]
    return ExportReport(courses.limit(0).selectExpr("*", *status_exprs), 0)


def _require(bucket: Bucket) -> None:
    if problems := bucket.problems():
        raise PreflightError("; ".join(problems))


def write_objects(
    bucket: Bucket, courses: DataFrame, rows: DataFrame, written_at: datetime
) -> ExportReport:
    """Write one object per course, containing a header and its ``build_indexed_rows`` output.

    Each write can fail independently.
    """
    courses = courses.withColumn("object_name", object_name())
    objects = courses.select(
        col("course_id").alias("key"),
        "object_name",
        lit(tsv.CONTENT_TYPE).alias("content_type"),
        time_literal(written_at).alias("updated_at_utc"),
    )
    # The export order keeps each prompt's rows contiguous, so no second sort by course is needed.
    lines = rows.select(
        "course_id", "row_index", concat(tsv.format_record(), lit("\n"))
    )
    headers = courses.select("course_id", lit(-1), lit(tsv.HEADER + "\n"))
    failed = bucket.put_records(
        objects, lines.union(headers).toDF("key", "line_no", "text")
    )
    courses = courses.join(failed, "object_name", "left")
    return ExportReport(courses.withColumn("saved", isnull("error")), failed.count())


def export_courses(
    extractor: extract.Extractor,
    bucket: Bucket,
    window: CourseWindow,
    written_at: datetime,
) -> ExportReport:
    """Write one object for every active course, whether or not it has changed."""
    _require(bucket)
    courses = stage(extractor.courses(window))
    with Workspace(bucket.spark) as workspace:
        rows = extract.build_indexed_rows(
            extractor.comments(courses, workspace), workspace
        )
        report = write_objects(bucket, courses, rows, written_at)
    report.warn_of_unsaved()
    return report


def export_changed_courses(
    sources: Sources, bucket: Bucket, window: CourseWindow, written_at: datetime
) -> ExportReport:
    """Write only the objects that are missing, misnamed, unreadable or differ in row count.

    Once a course's object is saved, its objects under previous names are deleted.
    """
    _require(bucket)
    with Workspace(bucket.spark) as workspace:
        courses = get_active_courses(sources, window)
        prompt_counts = extract.count_flat_rows(
            sources, courses, "course_id", "prompt_id"
        )
        prompt_counts = workspace.stage(prompt_counts)
        counts = prompt_counts.groupBy("course_id").agg(
            F.sum("comment_count").alias("comment_count")
        )
        plan = workspace.stage(
            _plan_export(extract.with_row_counts(courses, counts), bucket)
        )

        to_write = plan.filter("action != 'skip'")
        rows = extract.build_indexed_rows(
            extract.get_course_comments(sources, to_write, workspace), workspace
        )
        rows = _offset_row_indexes(rows, prompt_counts, plan)
        write_report = write_objects(bucket, to_write, rows, written_at)

        skipped = plan.filter("action = 'skip'").withColumn("saved", lit(True))
        courses = write_report.courses.unionByName(skipped, allowMissingColumns=True)
        report = ExportReport(
            _delete_renamed_objects(bucket, courses), write_report.unsaved
        )
    report.warn_of_unsaved()
    return report


def _delete_renamed_objects(bucket: Bucket, courses: DataFrame) -> DataFrame:
    """Delete saved courses' objects with outdated names, counting them as ``objects_deleted``."""
    current_names = courses.filter("saved").selectExpr(
        "course_id", "object_name AS present_name"
    )
    stale_objects = records.course_objects(bucket.objects()).join(
        current_names, "course_id"
    )
    stale_objects = stale_objects.filter("object_name != present_name")
    delete_counts = stale_objects.groupBy("course_id").agg(
        count("*").alias("objects_deleted")
    )
    courses, metrics = Workspace(bucket.spark).stage_and_measure(
        courses.join(delete_counts, "course_id", "left").fillna(0, ["objects_deleted"]),
        deleted=F.sum("objects_deleted"),
    )
    if metrics["deleted"]:
        bucket.delete(stale_objects)
    return courses


def _plan_export(courses: DataFrame, bucket: Bucket) -> DataFrame:
    """Add ``object_name`` and ``action``: create, rewrite or skip."""
    latest = records.kept_objects(bucket.objects())
    latest = latest.selectExpr("course_id", "object_name AS kept_name")
    courses = courses.withColumn("object_name", object_name()).join(
        latest, "course_id", "left"
    )
    record_counts = records.good_record_counts(
        bucket.parts(courses.filter("object_name = kept_name"))
    )
    action = (
        when(col("kept_name").isNull(), "create")
        .when(col("good_records") == col("comment_count"), "skip")
        .otherwise("rewrite")
    )
    return courses.join(record_counts, "object_name", "left").select(
        "course_id", "course", "comment_count", "object_name", action.alias("action")
    )


def _offset_row_indexes(
    rows: DataFrame, prompt_counts: DataFrame, plan: DataFrame
) -> DataFrame:
    """Offset row indexes to match a full export, without extracting skipped courses.

    Rows sort by prompt first, so the offset is the number of skipped rows in preceding prompts.
    """
    prompt_counts = prompt_counts.join(plan.select("course_id", "action"), "course_id")
    skipped_count = when(col("action") == "skip", col("comment_count"))
    offsets = with_preceding_aggregates(
        prompt_counts, [], ["prompt_id"], gap=(F.sum, skipped_count)
    ).filter("action != 'skip'")
    joined = join_summary(rows, offsets.select("prompt_id", "gap"), "prompt_id")
    return joined.withColumn("row_index", expr("row_index + coalesce(gap, 0)")).drop(
        "gap"
    )


def delete_superseded(sources: Sources, bucket: Bucket) -> DataFrame:
    """Delete all but the latest object of each course. Return one report row per course object."""
    _require(bucket)
    objects = bucket.objects()
    latest = records.kept_objects(objects).join(sources.courses, "course_id", "left")
    latest = latest.select(
        "course_id",
        col("object_name").alias("kept_name"),
        object_name().alias("present_name"),
    )
    report = stage(
        join_summary(records.course_objects(objects), latest, "course_id").selectExpr(
            "object_name",
            "course_id",
            "object_name = kept_name AS kept",
            "kept_name",
            "object_name = present_name AS name_is_current",
        )
    )
    bucket.delete(report.filter("NOT kept"))
    return report


def quarantine_rejected(store: ObjectStore, quarantine: Table) -> None:
    """Overwrite the quarantine table with the unreadable objects and records."""
    quarantine.overwrite(records.rejected_records(store))


@dataclass(frozen=True)
class MigrationReport:
    """The courses whose objects were read, with counts of appended and skipped records."""

    courses: DataFrame
    appended: int
    skipped: int


def load_from_bucket(store: ObjectStore, warehouse: Table) -> MigrationReport:
    """Backfill courses that have no warehouse rows from their latest object.

    Records are skipped if they are invalid or their course id does not match the object name.
    """
    existing = warehouse.read().select("course_id").distinct()
    courses = stage(
        records.kept_objects(store.objects()).join(existing, "course_id", "left_anti")
    )
    is_valid = expr("reason IS NULL AND course_id = object_course_id")
    parsed = records.course_records(store, courses)
    with Workspace(warehouse.spark) as workspace:
        parsed, counts = workspace.stage_and_measure(
            parsed.select(*WAREHOUSE.columns, is_valid.alias("usable")),
            appended=count_if("usable"),
            skipped=count_if(~col("usable")),
        )
        warehouse.append(parsed.filter("usable"))
    log.info(
        "appended %(appended)d records from the bucket and skipped %(skipped)d", counts
    )
    return MigrationReport(courses, **counts)
