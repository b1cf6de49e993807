"""Reports on source data quality issues and the data loss or duplication they cause on extract."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, greatest, lit

from peerlake.functions.times import floor_to_seconds
from peerlake.operators import links
from peerlake.operators.ordering import with_preceding_aggregates
from peerlake.sources.review_data import Sources

# For each table, its foreign key columns and the table that each one references.
FOREIGN_KEYS = {
    "canvas_assignments": {"course_id": "canvas_courses"},
    "canvas_submissions": {
        "assignment_id": "canvas_assignments",
        "author_id": "canvas_students",
    },
    "rubrics": {"reviewed_assignment_id": "canvas_assignments"},
    "peer_reviews": {
        "submission_id": "canvas_submissions",
        "student_id": "canvas_students",
    },
    "peer_review_comments": {
        "peer_review_id": "peer_reviews",
        "criterion_id": "criteria",
    },
}


def check_referential_integrity(sources: Sources) -> DataFrame:
    """Count the null and dangling references for each foreign key."""
    reference_dfs = []
    foreign_key_names = []
    target_tables = set()
    for table, foreign_keys in FOREIGN_KEYS.items():
        stack_args = ", ".join(
            f"'{table}.{key}', '{target}', {key}"
            for key, target in foreign_keys.items()
        )
        stack_expr = f"stack({len(foreign_keys)}, {stack_args}) AS (link, target, id)"
        reference_dfs.append(sources.table(table).selectExpr(stack_expr))
        foreign_key_names += [f"{table}.{key}" for key in foreign_keys]
        target_tables.update(foreign_keys.values())
    target_id_dfs = [
        sources.table(target).selectExpr(f"'{target}' AS target", "id", "1 AS found")
        for target in sorted(target_tables)
    ]

    reference_counts = (
        reduce(DataFrame.union, reference_dfs).groupBy("link", "target", "id").count()
    )
    reference_counts = reference_counts.join(
        reduce(DataFrame.union, target_id_dfs), ["target", "id"], "left"
    )
    # Add a placeholder row per foreign key so those of empty tables still appear in the report.
    placeholder_rows = reference_counts.sparkSession.range(1).select(
        explode(lit(foreign_key_names)).alias("link")
    )
    is_dangling = "id IS NOT NULL AND found IS NULL"
    return (
        reference_counts.unionByName(
            placeholder_rows.withColumn("count", lit(0)), allowMissingColumns=True
        )
        .groupBy("link")
        .agg(
            expr("sum(count) AS total_rows"),
            expr("sum(IF(id IS NULL, count, 0)) AS null_refs"),
            expr(f"sum(IF({is_dangling}, count, 0)) AS dangling_refs"),
            expr(f"count_if({is_dangling}) AS missing_ids"),
        )
    )


def orphan_comments(sources: Sources) -> DataFrame:
    """Find comments that cannot be joined to a course, with the first missing parent of each."""
    relationships = {
        "course": (sources.assignments, "course_id"),
        "assignment": (sources.submissions, "prompt_id"),
        "submission": (sources.reviews, "submission_id"),
        "review": (sources.comments, "review_id"),
    }
    parents = sources.courses.withColumn("gap", lit(None))
    for parent_name, (children, join_key) in relationships.items():
        missing_parent_expr = (
            f"named_struct('broken_at', '{parent_name}', 'missing_id', {join_key})"
        )
        joined = children.join(
            parents.selectExpr(join_key, "gap", "true AS found"), join_key, "left"
        )
        parents = joined.withColumn(
            "gap", expr(f"IF(found, gap, {missing_parent_expr})")
        )
    return parents.filter("gap IS NOT NULL").selectExpr(
        "comment_id", "gap.*", "comment_time_utc AS commented_at_utc"
    )


def rubric_fanout(sources: Sources) -> DataFrame:
    """Count the extra rows that rubric fan-out adds to the extract for each prompt."""
    reviews = links.join_linked_reviews(
        sources, links.aggregate_by_review(sources.comments)
    )
    prompts = reviews.groupBy("prompt_id", "course_id").agg(
        F.sum("comment_count").alias("comment_count")
    )
    return links.with_copy_counts(sources, prompts).selectExpr(
        "prompt_id",
        "course_id",
        "rubric_count",
        "comment_count",
        "comment_count * copies AS flat_rows",
        "comment_count * (copies - 1) AS extra_rows",
    )


def missing_lookups(sources: Sources) -> DataFrame:
    """Count the comments per course whose author, reviewer or criterion lookup has no match."""

    def flag_missing_lookup(df: DataFrame, lookup: DataFrame, role: str) -> DataFrame:
        lookup_keys = lookup.selectExpr(
            f"{lookup.columns[0]} AS {role}_id", f"false AS no_{role}"
        )
        return df.join(lookup_keys, f"{role}_id", "left").fillna(True, [f"no_{role}"])

    comments = flag_missing_lookup(sources.comments, sources.criteria, "criterion")
    missing_criterion_count = count_if("no_criterion").alias("gaps")
    reviews = links.join_linked_reviews(
        sources, links.aggregate_by_review(comments, missing_criterion_count)
    )
    reviews = flag_missing_lookup(
        flag_missing_lookup(reviews, sources.students, "author"),
        sources.students,
        "reviewer",
    )
    return reviews.groupBy("course_id").agg(
        expr("sum(comment_count) AS comment_count"),
        expr("sum(IF(no_author, comment_count, 0)) AS no_author"),
        expr("sum(IF(no_reviewer, comment_count, 0)) AS no_reviewer"),
        expr("sum(gaps) AS no_criterion"),
        expr("sum(IF(no_author OR no_reviewer, 0, comment_count - gaps)) AS complete"),
    )


def compute_arrival_delays(sources: Sources) -> DataFrame:
    """Summarise the delays of late-arriving comments per course.

    Ids give the arrival order. A comment's delay is how far its timestamp lags behind the latest
    one already seen for its prompt. A timestamp-based incremental load would miss every comment
    whose delay exceeds the allowed lateness.
    """
    comments = links.join_linked_reviews(
        sources, sources.comments.filter("comment_time_utc IS NOT NULL")
    )
    comments = comments.select(
        "course_id", "prompt_id", "comment_id", "comment_time_utc"
    )
    event_time = col("comment_time_utc")
    comments = with_preceding_aggregates(
        comments, ["prompt_id"], ["comment_id"], latest=(F.max, event_time)
    )
    delay = greatest(floor_to_seconds(col("latest") - event_time), lit(0))
    return (
        comments.select("course_id", delay.alias("delay"))
        .groupBy("course_id")
        .agg(
            expr("count(*) AS comment_count"),
            expr("count_if(delay > 3600) AS over_hour"),
            expr("count_if(delay > 86400) AS over_day"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
