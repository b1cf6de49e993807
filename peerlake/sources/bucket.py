"""The export bucket: named text objects, each with a content type and a last-modified time."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    row_number,
    when,
)

from peerlake import files
from peerlake.functions import tsv
from peerlake.functions.object_names import PART_FORMAT, encode_object_path
from peerlake.schemas import LONG, TEXT, TIME, TableSpec, struct
from peerlake.sources import named_files
from peerlake.sources.object_stores import (
    METADATA_COLUMNS,
    PART_COLUMNS,
    RECORDS_PER_PART,
    FileStore,
    split_into_parts,
    filter_by_name,
)
from peerlake.sources.tables import ParquetTable
from peerlake.workspace import RUN_ID, Workspace

# One row per part file of each object.
INDEX = TableSpec(
    struct(
        object_name=TEXT,
        content_type=TEXT,
        updated_at_utc=TIME,
        file=TEXT,
        first_record=LONG,
        size_bytes=LONG,
        run_id=TEXT,
    )
)


class Bucket(FileStore):
    """Stores every object as a folder of numbered part files, tracked in an index table.

    Large objects are read and written by multiple tasks. Concatenating an object's parts in order
    gives its exact text. New parts are staged first and replace the existing parts only once all of
    them are complete. Tasks look up their files in the index, so no job has to list the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        records_per_part: int = RECORDS_PER_PART,
    ):
        super().__init__(spark, location)
        self.records_per_part = records_per_part
        self.folder = f"{location}/objects"
        self._index = ParquetTable(spark, f"{location}/index", INDEX)

    def exists(self) -> bool:
        return self._index.exists()

    def problems(self) -> list[str]:
        return [] if self.exists() else [f"bucket {self.location} is missing"]

    def create(self) -> Self:
        self._index.create()
        files.make_folder(self.spark, self.folder)
        return self

    def entries(self) -> DataFrame:
        return self._index.read()

    def objects(self) -> DataFrame:
        return self.entries().filter("first_record = 0").select(*METADATA_COLUMNS)

    def listing(self) -> DataFrame:
        return (
            self.entries()
            .groupBy(*METADATA_COLUMNS)
            .agg(F.sum("size_bytes").alias("size_bytes"))
        )

    def parts(self, names_df: DataFrame | None = None) -> DataFrame:
        ranges_df = filter_by_name(self.entries(), names_df).selectExpr(
            "object_name", "first_record", "file", "0L AS start", "size_bytes AS end"
        )
        # Only objects that have the header are ever split into multiple parts.
        has_header = (col("first_record") > 0) | tsv.starts_with_header(col("content"))
        parts_df = named_files.read_ranges(self.location, ranges_df)
        return parts_df.withColumn("has_header", has_header).select(*PART_COLUMNS)

    def put_whole(self, objects_df: DataFrame) -> DataFrame:
        """Write ``BUCKET_OBJECTS`` rows byte for byte. Returns failures like ``put_records``."""
        parts_df = split_into_parts(objects_df, self.records_per_part)
        chunks_df = parts_df["object_name", "first_record", "content"].toDF(
            "key", "line_no", "text"
        )
        metadata_df = objects_df.select(
            col("object_name").alias("key"), *METADATA_COLUMNS
        )
        return self._store(
            metadata_df, chunks_df, records_per_piece=self.records_per_part
        )

    def put_records(self, objects_df: DataFrame, records: DataFrame) -> DataFrame:
        """Upsert exports by object name from individual records, leaving other objects unchanged.

        ``objects_df`` has the ``METADATA_COLUMNS`` and a unique ``key``. ``records`` has that key,
        a newline-terminated ``text`` and a ``line_no``, which is lowest for the header. Records
        should be sorted, because they are not shuffled and each run of consecutive line numbers
        becomes a part. Returns the ``object_name`` and ``error`` of the objects that failed.
        """
        return self._store(objects_df, records, records_per_piece=1)

    def delete(self, names_df: DataFrame) -> None:
        """Remove objects from the index and delete any of their files written by the current run.

        Files from earlier runs are never deleted. ``expired_files`` lists them for their owner.
        """
        with Workspace(self.spark) as workspace:
            to_delete_df = workspace.stage(filter_by_name(self.entries(), names_df))
            self._index.delete(to_delete_df.select("object_name"))
            self._remove_own(to_delete_df)

    def expired_files(self) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of orphaned files that are no longer indexed."""
        files_df = named_files.list_files(self.spark, self.folder)
        files_df = files_df.withColumn("file", concat(lit("objects/"), "file"))
        path = concat_ws("/", lit(self.location), "file").alias("path")
        return files_df.join(self.entries(), "file", "left_anti").select(
            path, "size_bytes"
        )

    def _store(
        self, objects_df: DataFrame, chunks_df: DataFrame, records_per_piece: int
    ) -> DataFrame:
        """Stage part files, then commit and index the complete objects. Returns the failures."""
        workspace = Workspace(self.spark)
        max_chunks = self.records_per_part // records_per_piece
        with files.temporary_folder(self.spark, self.location, "drafts") as staging_dir:
            runs_df = named_files.write_runs(
                f"{self.location}/{staging_dir}", chunks_df, max_chunks
            )
            parts_df = _build_index_rows(
                runs_df.join(objects_df, "key"), staging_dir, records_per_piece
            )
            existing_df = filter_by_name(self.entries(), objects_df).withColumn(
                "is_former", lit(True)
            )
            combined_df, metrics = workspace.stage_and_measure(
                named_files.commit_staged_files(self.location, parts_df).unionByName(
                    existing_df, True
                ),
                failures=count("error"),
                former=count("is_former"),
            )
        parts_df = combined_df.filter("is_former IS NULL")
        failed_df = parts_df.filter("error IS NOT NULL").groupBy("object_name")
        failed_df = failed_df.agg(F.min("error").alias("error"))
        failed_df = (
            workspace.stage(failed_df) if metrics["failures"] else failed_df.limit(0)
        )
        # A failed object keeps its previous content, unless only some of its parts were renamed.
        replaced_df = parts_df.filter("error IS NULL").select("object_name")
        self._index.replace(
            replaced_df, parts_df.join(failed_df, "object_name", "left_anti")
        )
        if metrics["former"]:
            self._cut_off(
                filter_by_name(combined_df.filter("is_former"), replaced_df).join(
                    parts_df, "file", "left_anti"
                )
            )
        return failed_df

    def _cut_off(self, stale_parts_df: DataFrame) -> None:
        """Delete or truncate the trailing parts left over when an overwrite shortens an object."""
        self._remove_own(stale_parts_df)
        truncated_df = stale_parts_df.filter(col("run_id") != RUN_ID).withColumn(
            "content", lit("")
        )
        named_files.write_files(self.location, truncated_df).count()

    def _remove_own(self, entries_df: DataFrame) -> None:
        named_files.remove_files(
            self.location, entries_df.filter(col("run_id") == RUN_ID)
        ).count()


def _build_index_rows(
    runs_df: DataFrame, staging_dir: str, records_per_piece: int
) -> DataFrame:
    """Build an ``INDEX`` row per run of lines. ``draft`` is null if its object has an ``error``."""
    object_window = Window.partitionBy("key")
    ordered_window = object_window.orderBy("line_no")
    error = F.min("error").over(object_window)
    part_number = row_number().over(ordered_window) - 1
    chunk_offset = F.sum("lines").over(ordered_window) - col("lines")
    return runs_df.select(
        *METADATA_COLUMNS,
        format_string(
            f"objects/%s/{PART_FORMAT}", encode_object_path(), part_number
        ).alias("file"),
        (chunk_offset * records_per_piece).alias("first_record"),
        "size_bytes",
        lit(RUN_ID).alias("run_id"),
        when(error.isNull(), concat_ws("/", lit(staging_dir), "draft")).alias("draft"),
        error.alias("error"),
    )
