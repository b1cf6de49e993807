"""Batch scoring job for synced courses. Sets the ``is_predicted`` flag in the sync state."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from peerlake.functions.text import has_text
from peerlake.models.feedback_level import predict
from peerlake.operators.state import get_current_state
from peerlake.plans.targets import Targets
from peerlake.schemas import INT, LONG, TEXT, TableSpec, struct
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace

PREDICTIONS = TableSpec(
    struct(course_id=LONG, comment_id=LONG, comment=TEXT, predicted_level=INT),
    key="course_id",
)


def score_pending_courses(
    model: PipelineModel, targets: Targets, predictions: Table
) -> int:
    """Replace the predictions for each course not flagged ``is_predicted``, then set the flag.

    A failure between the two steps leaves the courses pending. Returns the scored course count.
    """
    targets.check()
    state = targets.state.read()
    with Workspace(predictions.spark) as workspace:
        pending, metrics = workspace.stage_and_measure(
            get_current_state(state)
            .filter("recorded.is_predicted IS NOT TRUE")
            .select("course_id"),
            courses=count("*"),
        )
        if not metrics["courses"]:
            return 0
        # Deduplicate rows from rubric fan-out and repeated loads; if texts differ, take the max.
        comments = (
            targets.warehouse.read_keys(pending)
            .filter(has_text("comment"))
            .groupBy("course_id", "comment_id")
            .agg(F.max("comment").alias("comment"))
        )
        predictions.merge(pending, predict(model, comments))

        flagged_state = state.join(
            pending.withColumn("scored", lit(True)), "course_id", "left"
        )
        is_predicted = coalesce("scored", "is_predicted")
        targets.state.overwrite(flagged_state.withColumn("is_predicted", is_predicted))
    return metrics["courses"]
