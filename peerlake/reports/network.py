"""Graph reports on the network of reviewers and authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from peerlake.operators import links
from peerlake.operators.graph import connected_components
from peerlake.operators.rank import page_rank
from peerlake.operators.rows import join_summary
from peerlake.sources.review_data import Sources


def find_reciprocal_pairs(sources: Sources) -> DataFrame:
    """Find pairs of students who reviewed each other in a course.

    Both directions are grouped under the same ordered pair, which avoids a self-join on reviews.
    """
    pair_columns = ["course_id", "student_a", "student_b"]
    reviews = links.get_linked_reviews(sources).filter("reviewer_id != author_id")
    reviews = reviews.selectExpr(
        "course_id",
        "prompt_id",
        "least(reviewer_id, author_id) AS student_a",
        "greatest(reviewer_id, author_id) AS student_b",
        "reviewer_id < author_id AS by_a",
    )
    return (
        reviews.groupBy(*pair_columns, "prompt_id")
        .agg(expr("count_if(by_a) AS by_a"), expr("count_if(NOT by_a) AS by_b"))
        .groupBy(*pair_columns)
        .agg(
            expr("sum(by_a) AS a_reviews_b"),
            expr("sum(by_b) AS b_reviews_a"),
            expr("count_if(by_a > 0 AND by_b > 0) AS mutual_prompts"),
        )
        .filter("a_reviews_b > 0 AND b_reviews_a > 0")
    )


def find_review_groups(sources: Sources) -> DataFrame:
    """Group students by connected component of each course's review graph."""
    edges = links.get_linked_reviews(sources).filter(
        "reviewer_id IS NOT NULL AND author_id IS NOT NULL"
    )
    edges = edges.selectExpr("course_id", "reviewer_id AS a", "author_id AS b")
    components = connected_components(edges, within="course_id")
    component_sizes = components.groupBy("course_id", "component").count()
    return join_summary(
        components, component_sizes, ["course_id", "component"]
    ).selectExpr(
        "course_id",
        "node AS student_id",
        "component AS group_id",
        "count AS group_size",
    )


def compute_feedback_pagerank(sources: Sources, iterations: int = 20) -> DataFrame:
    """Compute PageRank across all courses on author-to-reviewer edges weighted by comment count."""
    edges = (
        links.join_linked_reviews(sources, links.aggregate_by_review(sources.comments))
        .filter("reviewer_id != author_id")
        .groupBy(col("author_id").alias("source"), col("reviewer_id").alias("target"))
        .agg(F.sum("comment_count").alias("weight"))
    )
    return page_rank(edges, iterations).toDF("student_id", "score", "comments_given")
