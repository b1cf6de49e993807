"""Load TSV objects into a typed table as they land in the bucket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from peerlake.functions import tsv
from peerlake.operators import records
from peerlake.schemas import LONG, TEXT, TIME, TableSpec, struct
from peerlake.sources.object_stores import DataFrameStore
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace

# Records are keyed by the course ID in the object name, regardless of their own course ID.
INGESTED_RECORDS = TableSpec(
    StructType(
        [
            *struct(object_course_id=LONG, object_name=TEXT, record_no=LONG),
            *tsv.RECORD_SCHEMA,
        ]
    ),
    key="object_course_id",
)
INGESTED_OBJECTS = TableSpec(
    struct(course_id=LONG, updated_at_utc=TIME, object_name=TEXT)
)


def ingest_objects(objects_df: DataFrame, table: Table) -> DataStreamWriter:
    """Maintain ``INGESTED_RECORDS``: the valid records from each course's latest object.

    A state table tracks that object, even if it had no records, so late-arriving older objects are
    ignored. The state is written last, so an interrupted micro-batch is safely reprocessed.
    """
    state_table = table.sibling("objects", INGESTED_OBJECTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        version = F.struct("updated_at_utc", "object_name")
        ingested_versions_df = state_table.read_or_empty().select(
            "course_id", version.alias("known")
        )
        incoming_df = records.kept_objects(batch_df).join(
            ingested_versions_df, "course_id", "left"
        )
        updates_df = incoming_df.filter(
            col("known").isNull() | (version > col("known"))
        )
        with Workspace(table.spark) as workspace:
            updates_df = workspace.stage(updates_df)
            valid_df = records.course_records(
                DataFrameStore(batch_df), updates_df
            ).filter("reason IS NULL")
            table.merge(
                updates_df.selectExpr("course_id AS object_course_id"), valid_df
            )
            state_table.merge(updates_df.select("course_id"), updates_df)

    return objects_df.writeStream.foreachBatch(process_batch)
