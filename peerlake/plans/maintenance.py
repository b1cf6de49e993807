"""One-off maintenance jobs for the warehouse and sync state. All are idempotent."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit

from peerlake.functions.times import time_literal
from peerlake.operators.extract import get_course_comments, flat_rows
from peerlake.operators.links import count_rubrics
from peerlake.operators.rows import join_summary, repeat_rows
from peerlake.operators.state import (
    classify_courses,
    get_current_state,
    build_next_state,
)
from peerlake.operators.window import (
    CourseWindow,
    get_latest_deadlines,
    get_review_deadlines,
)
from peerlake.plans.history import get_backfill_progress_table
from peerlake.plans.targets import Targets
from peerlake.schemas import WAREHOUSE
from peerlake.sources.review_data import Sources
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace, stage


def refresh_course(sources: Sources, warehouse: Table, course_id: int) -> None:
    """Reload one course regardless of the lookback window or state. Does not update the state."""
    course = warehouse.spark.sql(
        "VALUES bigint(:id) AS course(course_id)", {"id": course_id}
    )
    with Workspace(warehouse.spark) as workspace:
        warehouse.replace(
            course, flat_rows(get_course_comments(sources, course, workspace))
        )


def upsert_comments(sources: Sources, warehouse: Table, window: CourseWindow) -> None:
    """Upsert active courses' comments by ``comment_id``, keeping those deleted from the source."""
    key_cols = ["course_id", "comment_id"]
    with Workspace(warehouse.spark) as workspace:
        comments = workspace.stage(
            get_course_comments(
                sources, get_latest_deadlines(sources, window), workspace
            )
        )
        # A comment may have moved to a different course since it was loaded.
        current = comments.selectExpr("comment_id", "course_id AS present_course")
        moved = (
            warehouse.read()
            .join(current, "comment_id")
            .filter("course_id != present_course")
        )
        keys = comments.select(*key_cols).union(
            workspace.stage(moved.select(*key_cols).distinct())
        )
        warehouse.replace(keys, flat_rows(comments))


def repair_duplicates(sources: Sources, warehouse: Table) -> None:
    """Remove duplicate rows beyond those expected from each prompt's rubric fan-out."""

    def count_copies(df: DataFrame, group_cols: list[str]) -> DataFrame:
        counts = df.groupBy(*group_cols).agg(count("*").alias("stored"))
        counts = join_summary(counts, count_rubrics(sources), "prompt_id", "left")
        return counts.withColumn("allowed", coalesce("rubric_count", lit(1)))

    warehouse_df = warehouse.read()
    with Workspace(warehouse.spark) as workspace:
        # Checking IDs first rules out most courses without comparing their text columns.
        key_counts = count_copies(
            warehouse_df, ["course_id", "prompt_id", "comment_id"]
        )
        duplicate_keys = key_counts.filter("stored > allowed")
        courses = workspace.stage(duplicate_keys.select("course_id").distinct())
        row_counts = count_copies(warehouse.read_keys(courses), WAREHOUSE.columns)
        warehouse.replace(courses, repeat_rows(row_counts, least("stored", "allowed")))


def refresh_names(sources: Sources, warehouse: Table) -> None:
    """Update denormalised names from the source, rewriting only courses with stale names.

    The wide rows are joined only to the changed names rather than to all five full lookup tables.
    """
    lookups = {
        "course": sources.courses,
        "prompt": sources.assignments.select("prompt_id", "prompt"),
        "author": sources.students,
        "reviewer": sources.students,
        "criterion": sources.criteria,
    }
    source_names = reduce(
        DataFrame.union,
        [
            df.toDF("id", "name").withColumn("role", lit(role))
            for role, df in lookups.items()
        ],
    )
    warehouse_df = warehouse.read()
    stack_args = ", ".join(f"'{role}', {role}_id, {role}" for role in lookups)
    stored_names = warehouse_df.selectExpr(
        "course_id", f"stack({len(lookups)}, {stack_args}) AS (role, id, old_name)"
    )

    with Workspace(warehouse.spark) as workspace:
        stale = (
            stored_names.distinct()
            .join(source_names, ["role", "id"])
            .filter("NOT old_name <=> name")
        )
        stale = workspace.stage(stale.drop("old_name"))
        courses = workspace.stage(stale.select("course_id").distinct())
        name_updates = workspace.stage(stale.drop("course_id").distinct())
        df = warehouse.read_keys(courses)
        for role in lookups:
            role_updates = name_updates.filter(col("role") == role).selectExpr(
                f"id AS {role}_id", "struct(name) AS renamed"
            )
            df = df.join(role_updates, f"{role}_id", "left")
            df = df.withColumn(role, expr(f"IF(renamed IS NULL, {role}, renamed.name)"))
            df = df.drop("renamed")
        warehouse.replace(courses, df)


def archive_courses(
    sources: Sources, warehouse: Table, archive: Table, cutoff: datetime
) -> DataFrame:
    """Move courses with no review deadline at or after ``cutoff`` to the archive.

    Rows are upserted into the archive by comment before they are deleted, so retrying an
    interrupted run creates no duplicates and re-archiving a course loses no data. Returns every
    course that was in the warehouse, with an ``archived`` flag.
    """
    warehouse_df = warehouse.read()
    ongoing = get_review_deadlines(sources).filter(
        col("due_utc") >= time_literal(cutoff)
    )
    ongoing = ongoing.select("course_id").distinct().withColumn("archived", lit(False))
    courses = (
        warehouse_df.select("course_id").distinct().join(ongoing, "course_id", "left")
    )
    courses = stage(courses.fillna(True, ["archived"]))

    ended_courses = courses.filter("archived").select("course_id")
    rows_to_archive = warehouse.read_keys(ended_courses)
    archive.merge(
        rows_to_archive.select("course_id", "comment_id").distinct(), rows_to_archive
    )
    warehouse.delete(ended_courses)
    return courses


def rebuild_state(targets: Targets, run_time: datetime) -> None:
    """Rebuild the sync state from the warehouse. A missing state table is treated as empty."""
    counts_by_name = targets.warehouse.read().groupBy("course_id", "course").count()
    courses = counts_by_name.groupBy("course_id").agg(
        F.max("course").alias("course"), F.sum("count").alias("comment_count")
    )
    plan = classify_courses(courses, get_current_state(targets.state.read_or_empty()))
    targets.state.overwrite(build_next_state(plan, run_time))
    targets.journal.clear()


def reset_targets(targets: Targets) -> tuple[int, int]:
    """Truncate the warehouse and state tables and return their previous row counts.

    Tracking tables are cleared first: if they outlived the data, later jobs would skip courses.
    """
    targets.check()
    row_counts = targets.warehouse.read().count(), targets.state.read().count()
    targets.journal.clear()
    for table in (
        get_backfill_progress_table(targets.warehouse),
        targets.state,
        targets.warehouse,
    ):
        if table.exists():
            table.truncate()
    return row_counts
