"""Drift reports across the source, sync state and warehouse, and previews of the next sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from peerlake.functions.text import has_text
from peerlake.operators import links
from peerlake.operators.compare import DRIFT_COUNTS, content_drift, with_stored_rows
from peerlake.operators.extract import (
    Extractor,
    denormalise_comments,
    get_reviews_with_copy_counts,
)
from peerlake.operators.rows import (
    join_summary,
    filter_by_courses,
    possible_matches,
    repeat_rows,
)
from peerlake.operators.state import (
    CHANGED,
    STATE_ORDER_COLUMNS,
    UNCHANGED,
    classify_courses,
    get_current_state,
    plan_sync,
)
from peerlake.operators.window import CourseWindow, get_latest_deadlines
from peerlake.schemas import SYNC_STATE, WAREHOUSE
from peerlake.sources.review_data import Sources


def _get_active_flags(sources: Sources, window: CourseWindow) -> DataFrame:
    return get_latest_deadlines(sources, window).selectExpr(
        "course_id", "true AS active"
    )


def dry_run(
    extractor: Extractor, warehouse: DataFrame, state: DataFrame, window: CourseWindow
) -> DataFrame:
    """Return the planned sync action and the delete and write row counts for each active course."""
    return with_stored_rows(plan_sync(extractor, window, state), warehouse).selectExpr(
        "course_id",
        "course",
        "comment_count",
        "recorded.comment_count AS recorded_count",
        "action",
        f"IF(action = '{CHANGED}', warehouse_rows, 0) AS rows_to_delete",
        f"IF(action = '{UNCHANGED}', 0, comment_count) AS rows_to_write",
    )


def find_pruned_state_rows(
    sources: Sources, state: DataFrame, window: CourseWindow
) -> DataFrame:
    """Return the state rows the next sync will prune, labelled ``inactive`` or ``superseded``."""
    retained_state = get_current_state(state).join(
        _get_active_flags(sources, window), "course_id"
    )
    state_counts = join_summary(
        state.groupBy(*SYNC_STATE.columns).count(), retained_state, "course_id", "left"
    )
    is_retained = struct(*STATE_ORDER_COLUMNS).eqNullSafe(col("recorded"))
    return repeat_rows(state_counts, col("count") - is_retained.cast("int")).selectExpr(
        *SYNC_STATE.columns, "IF(active, 'superseded', 'inactive') AS reason"
    )


def reconcile_warehouse(
    sources: Sources, warehouse: DataFrame, state: DataFrame, window: CourseWindow
) -> DataFrame:
    """Reconcile the source, sync state and warehouse for every course that any of them tracks.

    ``undetected`` flags an active course that has drifted although its source row count matches
    the state, so a count-based sync will never repair it.
    """
    drift = content_drift(denormalise_comments(sources), warehouse)
    courses = (
        _get_active_flags(sources, window)
        .join(get_current_state(state), "course_id", "full")
        .join(drift, "course_id", "full")
        .fillna({"active": False} | dict.fromkeys(DRIFT_COUNTS, 0))
        .filter("active OR recorded IS NOT NULL OR warehouse_rows > 0")
    )
    return courses.selectExpr(
        "course_id",
        "active",
        "source_rows",
        "recorded.comment_count AS recorded_count",
        "warehouse_rows",
        "missing_rows",
        "extra_rows",
        "active AND recorded.comment_count <=> source_rows AND missing_rows + extra_rows > 0"
        " AS undetected",
    )


def build_change_feed(
    sources: Sources, warehouse: DataFrame, window: CourseWindow
) -> DataFrame:
    """Return the comment-level differences between the source and warehouse for active courses.

    ``change`` is ``insert``, ``delete``, ``update``, or ``copies`` if only the row count differs.
    """
    key_columns = ["course_id", "comment_id"]
    value_columns = sorted(set(WAREHOUSE.columns) - set(key_columns))
    courses = get_latest_deadlines(sources, window)
    source_rows = denormalise_comments(sources, courses)
    # Defer the course join until the text is dropped, or one task sorts all of a large course's text.
    stored_rows = possible_matches(warehouse, courses.select("course_id"))

    # Bit i of the mask is set when value column i of a stored row differs from the source.
    bit_exprs = [
        f"IF(old.{name} <=> new.{name}, 0, {1 << i})"
        for i, name in enumerate(value_columns)
    ]
    stored_rows = stored_rows.alias("old").join(
        source_rows.alias("new"), key_columns, "left"
    )
    mask_expr = " | ".join(bit_exprs)
    stored_rows = stored_rows.selectExpr(
        *key_columns, "1 AS old_rows", "0 AS new_rows", f"{mask_expr} AS mask"
    )
    source_counts = sources.comments.join(
        get_reviews_with_copy_counts(sources, courses), "review_id"
    )
    source_counts = source_counts.selectExpr(
        *key_columns, "0 AS old_rows", "copies AS new_rows", "0 AS mask"
    )
    comment_diffs = (
        stored_rows.unionByName(source_counts)
        .groupBy(*key_columns)
        .agg(
            expr("sum(old_rows) AS old_rows"),
            expr("sum(new_rows) AS new_rows"),
            expr("bit_or(mask) AS mask"),
        )
    )

    change_type = (
        when(col("old_rows") == 0, "insert")
        .when(col("new_rows") == 0, "delete")
        .when(col("mask") != 0, "update")
        .otherwise("copies")
    )
    changed_columns_sql = ", ".join(
        f"IF(mask & {1 << i} = 0, NULL, '{name}')"
        for i, name in enumerate(value_columns)
    )
    return (
        filter_by_courses(
            comment_diffs.filter("mask != 0 OR old_rows != new_rows"), courses
        )
        .withColumn("change", change_type)
        .selectExpr(
            *key_columns,
            "change",
            "old_rows",
            "new_rows",
            f"IF(change = 'update', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        )
    )


def prediction_backlog(
    sources: Sources, warehouse: DataFrame, state: DataFrame, window: CourseWindow
) -> DataFrame:
    """Return the courses that need scoring after the next sync, with reasons and comment counts."""
    stored_comment_ids = (
        warehouse.select("comment_id").distinct().withColumn("seen", lit(True))
    )
    comments = sources.comments.withColumn("written", has_text("comment"))
    counts_by_review = links.aggregate_by_review(
        comments.join(stored_comment_ids, "comment_id", "left"),
        expr("count_if(written) AS written"),
        expr("count_if(written AND seen IS NULL) AS unseen"),
    )
    courses = get_latest_deadlines(sources, window)
    counts_by_course = (
        counts_by_review.join(
            get_reviews_with_copy_counts(sources, courses), "review_id"
        )
        .groupBy("course_id")
        .agg(
            expr("sum(comment_count * copies) AS comment_count"),
            expr("sum(written) AS written"),
            expr("sum(unseen) AS unseen"),
        )
    )
    plan = classify_courses(
        courses.join(counts_by_course, "course_id", "left").fillna(0),
        get_current_state(state),
    )
    return plan.filter(
        f"action != '{UNCHANGED}' OR recorded.is_predicted IS NOT TRUE"
    ).selectExpr(
        "course_id",
        f"IF(action = '{UNCHANGED}', 'waiting', action) AS reason",
        "written AS comment_count",
        "unseen AS unseen_comments",
    )
