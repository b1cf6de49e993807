"""Running totals of a stream, persisted in a table.

Comments may arrive months late and must still be counted, so no watermark could ever evict
anything from Spark's state store. The totals are stored in the table instead: each micro-batch is
aggregated independently and then merged with the existing rows for its keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from peerlake.operators.rows import join_summary
from peerlake.schemas import LONG, TableSpec, struct
from peerlake.sources.tables import ParquetTable
from peerlake.streaming.arrivals import claim_output_folder
from peerlake.workspace import Workspace

Transform = Callable[[DataFrame], DataFrame]

# Column holding the ID of the last batch merged for the row's key.
LAST_BATCH = "last_batch"


def totals_spec(**columns: DataType) -> TableSpec:
    """Build a table spec for ``maintain_totals``, partitioned by its first column."""
    return TableSpec(struct(**columns, **{LAST_BATCH: LONG}), key=next(iter(columns)))


def read_totals(table: ParquetTable) -> DataFrame:
    """Return the current totals, or an empty DataFrame before the first batch."""
    return table.read_or_empty().drop(LAST_BATCH)


def merge_batch(
    table: ParquetTable, updates: DataFrame, batch_id: int, combine: Transform
) -> None:
    """Idempotently merge ``updates`` into the stored totals using ``combine``.

    A batch is replayed after a failure. All rows for a key are written together and record their
    last batch ID, so a retry only updates the keys that the failed attempt did not write.
    """
    key = table.spec.key

    def compute_totals(existing: DataFrame, pending: DataFrame) -> DataFrame:
        df = existing.drop(LAST_BATCH).unionByName(pending, allowMissingColumns=True)
        return (
            combine(df)
            .withColumn(LAST_BATCH, lit(batch_id))
            .select(*table.spec.columns)
        )

    def upsert(existing: DataFrame) -> DataFrame:
        merged_keys = existing.filter(col(LAST_BATCH) >= batch_id).select(key)
        pending = (
            updates.join(merged_keys, key, "left_anti")
            if merged_keys.count()
            else updates
        )
        keys = pending.select(key).distinct()
        matched, unmatched = (
            join_summary(existing, keys, key, how) for how in ("semi", "anti")
        )
        return compute_totals(matched, pending).unionByName(unmatched)

    if table.exists():
        table.rewrite(updates, upsert)
    else:
        table.create(compute_totals(table.no_rows(), updates), sized_for=updates)


def maintain_totals(
    stream: DataFrame,
    table: ParquetTable,
    aggregate: Transform | None,
    combine: Transform,
) -> DataStreamWriter:
    """Return a stream writer that maintains the stream's running totals in ``table``.

    ``aggregate`` converts a batch to the table's schema; pass None if it already matches.
    ``combine`` merges those rows. The first batch creates the table if it does not exist.
    A checkpoint that belongs to a different stream is rejected.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        claim_output_folder(table.spark, table.location)
        with Workspace(table.spark) as workspace:
            updates = workspace.stage(aggregate(batch_df)) if aggregate else batch_df
            merge_batch(table, updates, batch_id, combine)

    return stream.writeStream.foreachBatch(process_batch)
