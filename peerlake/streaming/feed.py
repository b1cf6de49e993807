"""Append streaming comments to a denormalised table, buffering those that arrive early.

Students comment before the deadline that makes their course active, and a comment can arrive
before its review. These comments are held in a separate table until they become eligible.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from peerlake import files
from peerlake.operators import extract
from peerlake.operators.window import CourseWindow, get_latest_deadlines
from peerlake.schemas import WAREHOUSE, no_rows
from peerlake.session import run_concurrently
from peerlake.sources.review_data import Sources
from peerlake.streaming.arrivals import claim_output_folder
from peerlake.workspace import Workspace

# Both tables are partitioned by load ID, which identifies either a micro-batch or a release.
_LOAD, _RELEASE = "load=", "load=release-"


class CommentFeed:
    """A single scheduled run of the feed. Run ``job`` to completion before calling ``release``.

    ``sources`` must have a streaming comments table. Its other tables and the window are read once,
    so create a new feed for each run.
    """

    def __init__(self, sources: Sources, window: CourseWindow, folder: str):
        self.comments = sources.comments
        self.spark = sources.comments.sparkSession
        self.folder = folder.rstrip("/")
        self.held_folder = f"{self.folder}_held"
        courses_df = get_latest_deadlines(sources, window)
        self._reviews = extract.StagedReviews(
            sources, courses_df, Workspace(self.spark)
        )

    def job(self) -> DataStreamWriter:
        """Return a writer routing comments to the output or held table. Retries are idempotent."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            claim_output_folder(self.spark, self.folder)
            matched_df = self._flat(batch_df)
            unmatched_df = self._reviews.unmatched(batch_df)
            run_concurrently(
                self.spark,
                lambda: matched_df.write.parquet(
                    f"{self.folder}/{_LOAD}{batch_id}", "overwrite"
                ),
                lambda: unmatched_df.write.parquet(
                    f"{self.held_folder}/{_LOAD}{batch_id}", "overwrite"
                ),
            )

        return self.comments.writeStream.foreachBatch(process_batch)

    def release(self) -> None:
        """Append held comments that are now eligible and have not already been released."""
        held_df = self._loads(self.held_folder, _LOAD, self.comments.schema)
        released_ids_df = self._loads(self.folder, _RELEASE, WAREHOUSE.schema).select(
            "comment_id"
        )
        eligible_df = self._flat(
            held_df.join(released_ids_df.distinct(), "comment_id", "left_anti")
        )
        if not eligible_df.select(lit(True)).isEmpty():
            eligible_df.write.parquet(f"{self.folder}/{_RELEASE}{uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        """Return all denormalised rows written so far."""
        return self._loads(self.folder, _LOAD, WAREHOUSE.schema)

    def _flat(self, comments_df: DataFrame) -> DataFrame:
        return extract.flat_rows(self._reviews.flatten(comments_df))

    def _loads(self, folder: str, prefix: str, schema: StructType) -> DataFrame:
        if not any(files.children(self.spark, folder, prefix)):
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{folder}/{prefix}*")
