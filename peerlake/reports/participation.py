"""Reports on peer review participation, completion and timeliness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    struct,
    when,
)

from peerlake.functions.text import has_text
from peerlake.functions.times import truncate_to_month, floor_to_seconds
from peerlake.operators import links
from peerlake.operators.ordering import with_preceding_aggregates
from peerlake.operators.rows import join_summary, with_null_row
from peerlake.sources.review_data import Sources


def _get_written_reviews(sources: Sources) -> DataFrame:
    """Return linked reviews that have non-blank comments, with their count and total ``chars``."""
    non_blank_comments = sources.comments.filter(has_text("comment"))
    return links.join_linked_reviews(
        sources,
        links.aggregate_by_review(
            non_blank_comments, expr("sum(length(comment)) AS chars")
        ),
    )


def summarise_courses(sources: Sources) -> DataFrame:
    """Count submissions, reviews, comments and students per course, including empty courses."""
    submissions = sources.submissions.join(sources.assignments, "prompt_id")
    submission_counts = submissions.groupBy("course_id").agg(
        expr("count(*) AS submission_count"),
        expr("count(DISTINCT author_id) AS author_count"),
    )
    review_counts = (
        sources.reviews.join(
            links.aggregate_by_review(sources.comments), "review_id", "left"
        )
        .join(submissions, "submission_id")
        .groupBy("course_id")
        .agg(
            expr("count(DISTINCT prompt_id) AS prompt_count"),
            expr("count(*) AS review_count"),
            expr("count(comment_count) AS commented_reviews"),
            expr("sum(comment_count) AS comment_count"),
            expr("count(DISTINCT reviewer_id) AS reviewer_count"),
        )
    )
    counts = submission_counts.join(review_counts, "course_id", "left")
    courses = sources.courses.join(counts, "course_id", "left")
    return courses.fillna(0).select(
        "course_id",
        "course",
        "prompt_count",
        "submission_count",
        "review_count",
        "commented_reviews",
        "comment_count",
        "author_count",
        "reviewer_count",
    )


def compute_feedback_coverage(sources: Sources) -> DataFrame:
    """Count submissions with feedback from zero, one or multiple peers for each reviewed prompt."""
    non_blank_counts = links.aggregate_by_review(
        sources.comments.filter(has_text("comment"))
    )
    peer_id_expr = (
        "IF(comment_count > 0 AND NOT reviewer_id <=> author_id, reviewer_id, NULL)"
    )
    # Comparing min and max peer ids separates zero, one and multiple peers without a distinct count.
    coverage_counts = (
        sources.reviews.join(non_blank_counts, "review_id", "left")
        .join(sources.submissions, "submission_id")
        .groupBy("prompt_id", "submission_id")
        .agg(expr(f"min({peer_id_expr}) < max({peer_id_expr}) AS several"))
        .groupBy("prompt_id")
        .agg(
            expr("count_if(NOT several) AS one_peer"),
            expr("count_if(several) AS several_peers"),
        )
    )
    submission_counts = sources.submissions.groupBy("prompt_id").agg(
        count("*").alias("submission_count")
    )
    return (
        coverage_counts.join(submission_counts, "prompt_id")
        .join(sources.assignments, "prompt_id")
        .selectExpr(
            "prompt_id",
            "course_id",
            "submission_count",
            "submission_count - one_peer - several_peers AS no_peer",
            "one_peer",
            "several_peers",
            "(one_peer + several_peers) / submission_count AS coverage",
        )
    )


def classify_review_completion(sources: Sources) -> DataFrame:
    """Classify each review as empty, partial or complete by the criteria used on its prompt."""
    reviews = links.get_linked_reviews(sources, sources.assignments)
    comments = sources.comments.filter("criterion_id IS NOT NULL")
    criterion_count = count_distinct("criterion_id")
    linked_comments = comments.join(reviews, "review_id")
    expected_counts = linked_comments.groupBy("prompt_id").agg(
        criterion_count.alias("expected")
    )
    non_blank_comments = comments.filter(has_text("comment"))
    answered_counts = non_blank_comments.groupBy("review_id").agg(
        criterion_count.alias("answered")
    )
    status = (
        when(col("answered") == 0, "empty")
        .when(col("answered") == col("expected"), "complete")
        .otherwise("partial")
    )
    return (
        join_summary(reviews, expected_counts, "prompt_id", "left")
        .join(answered_counts, "review_id", "left")
        .fillna(0, ["expected", "answered"])
        .select("review_id", "prompt_id", "reviewer_id", "expected", "answered")
        .withColumn("status", status)
    )


def get_prompt_deadlines(sources: Sources) -> DataFrame:
    """Match each linked prompt to its course's first review deadline at or after its due date."""
    prompts = links.get_linked_prompts(sources).drop("course", "prompt")
    own_deadline = when(col("is_deadline"), col("due_utc"))
    # In descending due date order, the next deadline is the running minimum of the preceding ones.
    latest_first = [desc("due_utc"), desc("is_deadline"), "prompt_id"]
    prompts = with_preceding_aggregates(
        prompts, ["course_id"], latest_first, passed=(F.min, own_deadline)
    )
    deadline = when(col("due_utc").isNotNull(), coalesce(own_deadline, "passed"))
    return prompts.select("course_id", "prompt_id", deadline.alias("deadline_utc"))


def compute_review_timeliness(sources: Sources) -> DataFrame:
    """Compute how long before or after its deadline each review's last comment was written."""
    finish_times = links.aggregate_by_review(
        sources.comments.filter("comment_time_utc IS NOT NULL"),
        F.max("comment_time_utc").alias("finished_utc"),
    )
    reviews = links.get_linked_reviews(sources, get_prompt_deadlines(sources))
    reviews = finish_times.join(reviews, "review_id")
    return reviews.select(
        "review_id",
        "course_id",
        "prompt_id",
        "finished_utc",
        "deadline_utc",
        floor_to_seconds(col("finished_utc") - col("deadline_utc")).alias(
            "seconds_late"
        ),
        (col("finished_utc") > col("deadline_utc")).alias("late"),
    )


def compute_effort_trend(sources: Sources) -> DataFrame:
    """Compare each reviewer's mean comment length across their consecutive prompts in a course."""
    prompt_stats = (
        _get_written_reviews(sources)
        .filter("reviewer_id IS NOT NULL")
        .groupBy("course_id", "reviewer_id", "prompt_id", "due_utc")
        .agg(
            expr("sum(comment_count) AS comment_count"),
            expr("sum(chars) / sum(comment_count) AS mean_length"),
        )
        .withColumn("undated", col("due_utc").isNull())
    )
    order_columns = ["undated", "due_utc", "prompt_id"]
    prompt_stats = with_preceding_aggregates(
        prompt_stats,
        ["course_id", "reviewer_id"],
        order_columns,
        prompts_before=(F.sum, lit(1)),
        previous=(F.max, struct(*order_columns, "mean_length")),
    )
    return prompt_stats.selectExpr(
        "reviewer_id",
        "prompt_id",
        "course_id",
        "int(coalesce(prompts_before, 0) + 1) AS round_no",
        "comment_count",
        "mean_length",
        "previous.mean_length AS previous_mean",
        "mean_length / previous.mean_length AS ratio",
    )


def compute_feedback_balance(sources: Sources) -> DataFrame:
    """Total the feedback given and received per course and student."""
    metric_columns = [
        "comments_given",
        "comments_received",
        "chars_given",
        "chars_received",
    ]
    unpivoted = _get_written_reviews(sources).selectExpr(
        "course_id",
        "stack(2, reviewer_id, comment_count, 0L, chars, 0L,"
        " author_id, 0L, comment_count, 0L, chars)"
        f" AS (student_id, {', '.join(metric_columns)})",
    )
    return (
        unpivoted.filter("student_id IS NOT NULL")
        .groupBy("course_id", "student_id")
        .agg(*[F.sum(name).alias(name) for name in metric_columns])
        .join(sources.students, "student_id", "left")
        .select("course_id", "student_id", "student", *metric_columns)
    )


def compute_volume_totals(sources: Sources) -> DataFrame:
    """Count comments and distinct reviewers by course and month, with subtotals and grand total."""
    month = truncate_to_month("comment_time_utc").alias("month")
    monthly_counts = sources.comments.groupBy("review_id", month).count()
    monthly_counts = links.join_linked_reviews(sources, monthly_counts).select(
        "course_id", "month", "reviewer_id", "count"
    )
    grouping_level = lit(["course_month", "course", "month", "all"])[
        grouping_id().cast("int")
    ]
    return (
        with_null_row(monthly_counts)
        .cube("course_id", "month")
        .agg(
            grouping_level.alias("level"),
            expr("coalesce(sum(count), 0) AS comment_count"),
            expr("count(DISTINCT reviewer_id) AS reviewer_count"),
        )
        .filter("comment_count > 0 OR level = 'all'")
        .select("level", "course_id", "month", "comment_count", "reviewer_count")
    )
