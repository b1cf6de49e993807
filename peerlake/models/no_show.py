"""Predict the risk that an assigned review is never written, based on the reviewer's history."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, isnull, lit, ln, to_date

from peerlake.functions.times import time_literal
from peerlake.operators import links
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace

# Smoothing pseudocounts added to each student's written and missed review counts.
PRIOR_WRITTEN, PRIOR_MISSED = 4.0, 0.5


def with_review_history(reviews: DataFrame) -> DataFrame:
    """Add the student's ``written`` and ``missed`` review counts prior to each review's due date.

    To prevent data leakage, a review counts from the day after its prompt was due, and as written
    only from the day after its first comment. Events are aggregated by day, which limits each
    student's window partition to one row per day.
    """
    reviews = reviews.withColumn("day", to_date("due_utc"))
    written_date = (
        "IF(first_comment_utc IS NULL, NULL, greatest(day, date(first_comment_utc)))"
    )
    events = f"stack(2, day, 1, 0, {written_date}, 0, 1) AS (day, due, done)"
    daily_counts = (
        reviews.selectExpr("reviewer_id", events)
        .filter("day IS NOT NULL")
        .groupBy("reviewer_id", "day")
        .agg(F.sum("due").alias("due"), F.sum("done").alias("done"))
    )
    cumulative_window = Window.partitionBy("reviewer_id").orderBy("day")
    due, done = (
        F.sum(name).over(cumulative_window) - col(name) for name in ("due", "done")
    )
    history = daily_counts.select(
        "reviewer_id", "day", done.alias("written"), (due - done).alias("missed")
    )
    return reviews.join(history, ["reviewer_id", "day"]).drop("day")


def predict_no_show_risk(
    sources: Sources, split_time: datetime, end_time: datetime
) -> DataFrame:
    """Train on reviews due before ``split_time`` and score the rest due before ``end_time``."""
    first_comment = F.min("comment_time_utc").alias("first_comment_utc")
    comment_stats = links.aggregate_by_review(sources.comments, first_comment)
    prompts = sources.assignments.filter(
        col("due_utc") < time_literal(max(split_time, end_time))
    )
    reviews = (
        links.get_linked_reviews(sources, prompts)
        .filter("reviewer_id IS NOT NULL")
        .join(comment_stats, "review_id", "left")
        .withColumn("unwritten", isnull("comment_count"))
        .select("review_id", "reviewer_id", "due_utc", "first_comment_utc", "unwritten")
    )
    is_train = col("due_utc") < time_literal(split_time)
    with Workspace(reviews.sparkSession) as workspace:
        reviews, class_counts = Workspace(reviews.sparkSession).stage_and_measure(
            with_review_history(workspace.stage(reviews)),
            unwritten=count_if(is_train & col("unwritten")),
            written=count_if(is_train & ~col("unwritten")),
        )

    features = [ln(col("missed") + PRIOR_MISSED), ln(col("written") + PRIOR_WRITTEN)]
    # Fitting needs both classes in the training data; otherwise use the smoothed no-show rate.
    intercept, weights = 0.0, [1.0, -1.0]
    if all(class_counts.values()):
        examples = reviews.filter(is_train).select(
            array_to_vector(array(*features)).alias("features"),
            col("unwritten").cast("int").alias("label"),
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(examples)
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()
    log_odds = sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )
    risk = 1 / (1 + exp(-log_odds))
    return reviews.filter(~is_train).select(
        "review_id", "reviewer_id", "unwritten", risk.alias("risk")
    )
