"""Jobs that load historical data into the warehouse: full backfill and sync replay."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, percentile_approx, when

from peerlake.functions.times import naive_utc, time_literal
from peerlake.operators.compare import with_stored_rows
from peerlake.operators.extract import (
    TableExtractor,
    get_course_comments,
    count_flat_rows,
    flat_rows,
    materialise_linked_reviews,
)
from peerlake.operators.ordering import range_bucket_index
from peerlake.operators.window import DEFAULT_MONTHS, CourseWindow, get_review_deadlines
from peerlake.plans.sync import run_sync
from peerlake.plans.targets import Targets
from peerlake.schemas import LONG, TableSpec, struct
from peerlake.sources.review_data import Sources
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace, stage


def get_backfill_progress_table(warehouse: Table) -> Table:
    """Return the table that tracks which courses have been backfilled."""
    return warehouse.sibling("backfilled", TableSpec(struct(course_id=LONG)))


def backfill(
    sources: Sources,
    warehouse: Table,
    *,
    batches: int = 8,
    stop_after: int | None = None,
) -> bool:
    """Load all courses, batched by course ID range, ignoring the lookback window.

    Completed courses are tracked in a progress table, so a later call loads only the remaining
    ones. ``stop_after`` limits the number of batches per call. Returns whether all courses are
    loaded. Rebuild the state afterwards, or the next sync will treat the active courses as new.
    """
    if batches < 1:
        raise ValueError(f"batches must be at least 1, not {batches}")
    progress_table = get_backfill_progress_table(warehouse)
    if not progress_table.exists():
        progress_table.create()

    with Workspace(warehouse.spark) as workspace:
        pending, metrics = workspace.stage_and_measure(
            sources.courses.select("course_id").join(
                progress_table.read(), "course_id", "left_anti"
            ),
            ends=percentile_approx(
                "course_id", [(n + 1) / batches for n in range(batches)]
            ),
        )
        if metrics["ends"] is None:
            return True
        bounds = sorted(set(metrics["ends"]))[:-1]
        batch_col = range_bucket_index(col("course_id"), bounds)
        batches_to_run = (
            len(bounds) + 1 if stop_after is None else min(stop_after, len(bounds) + 1)
        )

        comments = get_course_comments(
            sources, pending.filter(batch_col < batches_to_run), workspace
        )
        comments = comments.withColumn("batch", batch_col)
        if batches_to_run > 1:
            # Join the sources once for all batches; each batch then reads only its own partition.
            comments = workspace.stage(comments, partition_by=("batch",))
        for batch_id in range(batches_to_run):
            courses = pending.filter(batch_col == batch_id)
            warehouse.replace(
                courses, flat_rows(comments.filter(col("batch") == batch_id))
            )
            progress_table.append(courses)
    return batches_to_run > len(bounds)


def replay_schedule(
    sources: Sources,
    targets: Targets,
    schedule: Iterable[datetime],
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """Replay the sync at each scheduled timestamp, using the comments that existed at that time.

    Review joins and comment counts are computed once for the whole schedule.

    Returns the action, comment count and post-run warehouse row count per run and active course.
    """
    comments = sources.table("peer_review_comments")
    time_col = col("commented_at_utc")
    schedule, run_results = list(schedule), []
    courses = _get_ever_active_courses(sources, schedule, months)
    with Workspace(targets.warehouse.spark) as workspace:
        reviews = materialise_linked_reviews(sources, courses, workspace)
        increments = workspace.stage(
            _count_new_rows_by_run(sources, courses, reviews, schedule)
        )
        for as_of in schedule:
            increments_as_of = increments.filter(
                col("first_seen") <= time_literal(as_of)
            )
            counts = increments_as_of.groupBy("course_id").agg(
                F.sum("comment_count").alias("comment_count")
            )
            comments_as_of = comments.filter(
                time_col.isNull() | (time_col <= time_literal(as_of))
            )
            extractor = TableExtractor(
                sources.with_tables(peer_review_comments=comments_as_of),
                reviews,
                counts,
            )
            plan = run_sync(extractor, targets, as_of, months, run_time=as_of).plan
            plan = plan.withColumn("as_of", time_literal(as_of))
            run_results.append(stage(with_stored_rows(plan, targets.warehouse.read())))
    return reduce(DataFrame.unionByName, run_results).select(
        "as_of", "course_id", "action", "comment_count", "warehouse_rows"
    )


def _get_ever_active_courses(
    sources: Sources, schedule: list[datetime], months: int
) -> DataFrame:
    """Return the courses that fall within the lookback window of at least one run."""
    in_window = [
        CourseWindow(as_of, months).contains(col("due_utc")) for as_of in schedule
    ]
    return (
        get_review_deadlines(sources)
        .filter(reduce(or_, in_window))
        .select("course_id")
        .distinct()
    )


def _count_new_rows_by_run(
    sources: Sources, courses: DataFrame, reviews: DataFrame, schedule: list[datetime]
) -> DataFrame:
    """Count flattened rows by course and ``first_seen``, the first run at or after the comment.

    Comments with a null timestamp are assigned to the earliest run. Comments written after the
    last run have a null ``first_seen``.
    """
    run_times = map(time_literal, sorted(schedule, key=naive_utc))
    candidates = [
        when(col("comment_time_utc") > as_of, None).otherwise(as_of)
        for as_of in run_times
    ]
    first_seen = coalesce(*candidates).alias("first_seen")
    return count_flat_rows(
        sources,
        courses,
        "course_id",
        "first_seen",
        traits=(first_seen,),
        reviews=reviews,
    )
