"""Helpers for reading file streams and running streaming jobs over the available data."""

import re

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.operators.ordering import range_bucket_index
from peerlake.workspace import Workspace

_OWNER_MARKER_PREFIX = "_stream-"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``folder`` recursively as a stream.

    Each micro-batch processes all available files unless limited by ``max_batch_bytes``.
    """
    reader = spark.readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder, recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        # Exceptions raised inside a micro-batch are only available as message text.
        if preflight_match := re.search(f"{PreflightError.__name__}: (.+)", str(exc)):
            raise PreflightError(preflight_match[1]) from exc
        raise
    finally:
        query.stop()


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Mark an output directory as owned by the current query, or raise if another query owns it.

    Must be called inside a micro-batch. Batch IDs restart with a new checkpoint, so they are only
    meaningful together with the query ID, which is stored in the checkpoint.
    """
    owner_marker = _OWNER_MARKER_PREFIX + spark.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if set(files.children(spark, folder, _OWNER_MARKER_PREFIX)) - {owner_marker}:
        raise PreflightError(
            f"table {folder} belongs to another checkpoint; use that one"
        )
    files.make_folder(spark, f"{folder}/{owner_marker}")


class Replay:
    """Replays entire tables through a streaming job to backfill its output.

    Rows are split into several deliveries of similar size. The job stops after each delivery and
    resumes from its checkpoint for the next, as it does when it runs on a schedule.
    """

    def __init__(self, spark: SparkSession, num_deliveries: int = 3):
        self.spark = spark
        self.deliveries = num_deliveries
        self._workspace = Workspace(spark)
        self._routes: list[tuple[str, str]] = []

    def stream_of(self, df: DataFrame, arrival_order: Column) -> DataFrame:
        """Return ``df`` as a stream, with deliveries ordered by the numeric ``arrival_order``."""
        percentiles = [(n + 1) / self.deliveries for n in range(self.deliveries)]
        upper_bounds = (
            df.agg(percentile_approx(arrival_order, percentiles, 100)).first()[0] or []
        )
        staging_dir = self._workspace.new_path("waiting")
        landing_dir = self._workspace.new_path("landed")
        bucketed_df = df.withColumn(
            "delivery", range_bucket_index(arrival_order, upper_bounds[:-1])
        )
        bucketed_df.write.partitionBy("delivery").parquet(staging_dir)
        files.make_folder(self.spark, landing_dir)
        self._routes.append((staging_dir, landing_dir))
        return read_file_stream(self.spark, landing_dir, df.schema)

    def run(self, writer: DataStreamWriter) -> None:
        checkpoint_dir = self._workspace.new_path("checkpoint")
        for delivery_id in range(self.deliveries):
            for staging_dir, landing_dir in self._routes:
                file_system, source = files.resolve_hadoop_path(
                    self.spark, f"{staging_dir}/delivery={delivery_id}"
                )
                _, target = files.resolve_hadoop_path(
                    self.spark, f"{landing_dir}/{delivery_id}"
                )
                if file_system.exists(source) and not file_system.rename(
                    source, target
                ):
                    raise OSError(f"could not deliver {source} to {target}")
            run_available_now(writer, checkpoint_dir)
