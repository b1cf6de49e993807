"""Erase students who were deleted from the source from all previously stored data.

A sync only detects changed row counts, so a removed student's name and id would otherwise remain
in the warehouse and the exported objects indefinitely.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    when,
)

from peerlake.functions import tsv
from peerlake.operators import records
from peerlake.sources.bucket import Bucket
from peerlake.sources.object_stores import filter_by_name
from peerlake.sources.review_data import Sources
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace

log = logging.getLogger(__name__)

ROLES = ("author", "reviewer")


@dataclass(frozen=True)
class ErasureReport:
    """The ``unreadable`` records and ``unsaved`` objects that may still name a removed student."""

    unreadable: DataFrame
    unsaved: DataFrame
    complete: bool


def erase_from_warehouse(sources: Sources, warehouse: Table) -> None:
    """Set the id and name of removed students to null, rewriting only the affected courses."""
    with Workspace(warehouse.spark) as workspace:
        removed_refs = workspace.stage(
            _find_removed_students(warehouse.read(), "course_id", sources)
        )
        courses = removed_refs.select("course_id").distinct()
        flagged = _add_removed_flags(
            warehouse.read_keys(courses), removed_refs, workspace
        )
        redacted = {
            name: when(~flag, col(name))
            for name, flag in _removed_flags_by_column().items()
        }
        warehouse.replace(courses, flagged.withColumns(redacted))


def erase_from_bucket(sources: Sources, bucket: Bucket) -> ErasureReport:
    """Clear removed students' ids and names in valid records, and rewrite the affected objects.

    All other bytes are preserved, as is each object's last-modified time, which determines whether
    it has been superseded. Unreadable records cannot be redacted and are reported instead.
    """
    unreadable, metrics = Workspace(bucket.spark).stage_and_measure(
        records.rejected_records(bucket), count=count("*")
    )
    with Workspace(bucket.spark) as workspace:
        removed_refs = _find_removed_students(
            records.good_records(bucket), "object_name", sources
        )
        removed_refs = workspace.stage(removed_refs)
        flagged = _add_removed_flags(
            records.all_records(bucket.parts(removed_refs)), removed_refs, workspace
        )
        redacted = tsv.clear_fields(col("raw"), _removed_flags_by_column())
        text = when(isnull("reason"), redacted).otherwise(col("raw"))
        lines = flagged.select(
            col("object_name").alias("key"),
            col("record_no").alias("line_no"),
            concat(text, when(col("terminated"), "\n").otherwise("")).alias("text"),
        )
        objects = filter_by_name(bucket.objects(), removed_refs).withColumn(
            "key", col("object_name")
        )
        unsaved = bucket.put_records(
            objects, workspace.stage(lines).orderBy("key", "line_no")
        )
    failure_counts = metrics["count"], unsaved.count()
    if any(failure_counts):
        log.warning(
            "not cleaned: %d unreadable objects or records, %d unsaved objects",
            *failure_counts,
        )
    return ErasureReport(unreadable, unsaved, not any(failure_counts))


def _find_removed_students(
    df: DataFrame, location_col: str, sources: Sources
) -> DataFrame:
    """Return distinct (``location_col``, ``student_id``) pairs for students not in the source."""
    ids = explode(array_compact(array(*[f"{role}_id" for role in ROLES])))
    student_refs = df.select(location_col, ids.alias("student_id")).distinct()
    return student_refs.join(sources.students, "student_id", "left_anti")


def _add_removed_flags(
    df: DataFrame, removed_refs: DataFrame, workspace: Workspace
) -> DataFrame:
    """Add ``<role>_removed``: true if the student is in ``removed_refs``, otherwise null."""
    removed_ids = workspace.stage(removed_refs.select("student_id").distinct())
    for role in ROLES:
        flags = removed_ids.selectExpr(
            f"student_id AS {role}_id", f"true AS {role}_removed"
        )
        df = df.join(flags, f"{role}_id", "left")
    return df


def _removed_flags_by_column() -> dict[str, Column]:
    return {
        name: isnotnull(f"{role}_removed")
        for role in ROLES
        for name in (role, f"{role}_id")
    }
