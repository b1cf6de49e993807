"""Classify comments by feedback level: praise only (1), problem named (2) or fix suggested (3)."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr, greatest

from peerlake.functions.times import time_literal
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace

log = logging.getLogger(__name__)

LEVELS = (1, 2, 3)
# Terms are hashed into this many features, so the model's size does not depend on the data.
NUM_FEATURES = 1 << 15

# Extracts unigrams and bigrams. Saved with the model, so scoring cannot drift from training.
_TERMS_SQL = r"""
    SELECT * EXCEPT (words),
           concat(words, transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1))))
             AS terms
    FROM (SELECT *, regexp_extract_all(lower(comment), r'\p{L}+', 0) AS words FROM __THIS__)
"""


def get_labelled_comments(sources: Sources, labels: DataFrame) -> DataFrame:
    """Return non-null annotated comments with their most frequent ``label`` (lowest on ties)."""
    vote_counts = [
        expr(f"struct(count_if(feedback_level = {level}) AS votes, {-level} AS key)")
        for level in LEVELS
    ]
    majority_labels = (
        labels.filter(col("feedback_level").isin(*LEVELS))
        .groupBy("comment_id")
        .agg((-greatest(*vote_counts)["key"]).alias("label"))
    )
    comments = sources.comments.filter("comment IS NOT NULL").join(
        majority_labels, "comment_id"
    )
    return comments.select("comment_id", "comment", "comment_time_utc", "label")


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to rows with a ``comment`` and a ``label``."""
    # Add-one smoothing: one empty text per level ensures every class exists, even with few labels.
    smoothing_rows = examples.sparkSession.range(
        LEVELS[0], LEVELS[-1] + 1, 1, 1
    ).selectExpr("''", "int(id)")
    examples = examples.select("comment", "label").union(smoothing_rows)
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            labelCol="class",
            family="multinomial",
            regParam=0.01,
            standardization=False,
            tol=1e-3,
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("class", col("label") - LEVELS[0])
    )


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add ``predicted_level`` and its ``confidence``. The ``comment`` column must not be null."""
    return model.transform(comments).select(
        *comments.columns,
        (col("prediction").cast("int") + LEVELS[0]).alias("predicted_level"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def train_and_test(
    sources: Sources, labels: DataFrame, split_time: datetime, model_path: str
) -> tuple[DataFrame, float | None]:
    """Train on comments written before ``split_time``, save the model, and evaluate on the rest.

    Returns the held-out predictions and their accuracy, which is None if the test set is empty.
    ``model_path`` must not exist yet; load the saved model with ``PipelineModel.load``.
    """
    is_train = col("comment_time_utc") < time_literal(split_time)
    with Workspace(labels.sparkSession) as workspace:
        examples = workspace.stage(get_labelled_comments(sources, labels))
        model = train(examples.filter(is_train))
        model.save(model_path)
        predictions, metrics = Workspace(labels.sparkSession).stage_and_measure(
            predict(model, examples.filter(~is_train)).drop(
                "comment", "comment_time_utc"
            ),
            accuracy=expr("avg(int(predicted_level = label))"),
        )
    log.info("held-out accuracy: %s", metrics["accuracy"])
    return predictions, metrics["accuracy"]
