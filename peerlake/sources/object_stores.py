"""Object stores that read named text objects from DataFrame rows or from files in a directory."""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    sort_array,
    when,
)

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.functions import tsv
from peerlake.functions.object_names import (
    PART_PATH_PATTERN,
    decode_object_path,
    encode_object_path,
)
from peerlake.session import get_shuffle_partitions
from peerlake.sources import named_files
from peerlake.workspace import stage

METADATA_COLUMNS = ("object_name", "content_type", "updated_at_utc")
PART_COLUMNS = ("object_name", "first_record", "has_header", "content")
# Limits on how much a task reads at a time. The byte limit is approximate.
RECORDS_PER_PART = 20_000
RANGE_BYTES = 8 << 20


class ObjectStore(Protocol):
    """Read-only interface to a bucket."""

    def objects(self) -> DataFrame:
        """Return the ``METADATA_COLUMNS`` of every object."""

    def listing(self) -> DataFrame:
        """Return the ``METADATA_COLUMNS`` and ``size_bytes`` of every object."""

    def parts(self, names_df: DataFrame | None = None) -> DataFrame:
        """Return the ``content`` of the named objects (default: all), split on record boundaries.

        Each part includes its ``object_name``, its ``first_record`` offset, and ``has_header``,
        which is true if the object starts with the export's header line.
        """


def filter_by_name(objects_df: DataFrame, names_df: DataFrame | None) -> DataFrame:
    """Return rows whose ``object_name`` is in ``names_df``, or all rows if it is None."""
    if names_df is None:
        return objects_df
    return objects_df.join(names_df.select("object_name"), "object_name", "left_semi")


def split_into_parts(objects_df: DataFrame, records_per_part: int) -> DataFrame:
    """Convert objects to ``PART_COLUMNS`` rows, chunking large exports by ``records_per_part``."""
    content = col("content")
    is_large_export = col("has_header") & (
        octet_length(content) > 100 * records_per_part
    )
    chunks = when(
        is_large_export, tsv.split_into_chunks(content, records_per_part)
    ).otherwise(array(content))
    parts_df = objects_df.withColumn(
        "has_header", tsv.starts_with_header(content)
    ).select(
        "object_name", "has_header", posexplode_outer(chunks).alias("part", "content")
    )
    return parts_df.withColumn(
        "first_record", col("part").cast("long") * records_per_part
    ).select(*PART_COLUMNS)


class DataFrameStore:
    """Object store backed by a DataFrame with one ``BUCKET_OBJECTS`` row per object."""

    def __init__(self, df: DataFrame, records_per_part: int = RECORDS_PER_PART):
        self.rows = df
        self.records_per_part = records_per_part

    def objects(self) -> DataFrame:
        return self.rows.select(*METADATA_COLUMNS)

    def listing(self) -> DataFrame:
        return self.rows.selectExpr(
            *METADATA_COLUMNS, "bigint(octet_length(content)) AS size_bytes"
        )

    def parts(self, names_df: DataFrame | None = None) -> DataFrame:
        parts_df = split_into_parts(
            filter_by_name(self.rows, names_df), self.records_per_part
        )
        # Shuffling the text is cheap compared with parsing it, and reduces task skew.
        return parts_df.repartition(
            get_shuffle_partitions(parts_df.sparkSession), "object_name", "first_record"
        )

    def save(self, folder: str) -> "PlainFolder":
        """Write each object as one plain file."""
        spark = self.rows.sparkSession
        files.make_folder(spark, folder)
        named_files.write_files(
            folder, self.rows.withColumn("file", encode_object_path())
        ).count()
        return PlainFolder(spark, folder, encoded_names=True)


class FileStore(ABC):
    """Base class for object stores backed by files under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    @abstractmethod
    def entries(self) -> DataFrame:
        """List each ``file`` and its ``object_name``. An object's files concatenate in name order."""

    def download(self, destination: str, object_name: str | None = None) -> DataFrame:
        """Copy all objects, or the named one, to one file each in an executor-accessible directory.

        Existing copies are overwritten. Returns the ``size_bytes`` and ``sha256`` of each copy.
        """
        source_uri, target_uri = (
            files.get_qualified_uri(self.spark, path)
            for path in (self.location, destination)
        )
        if f"{target_uri}/".startswith(f"{source_uri}/"):
            raise PreflightError(
                f"the destination {destination} lies inside the bucket"
            )
        sorted_files = sort_array(collect_list("file")).alias("sources")
        objects_df = (
            self._entries_of(object_name).groupBy("object_name").agg(sorted_files)
        )
        files.make_folder(self.spark, destination)
        objects_df = objects_df.withColumn("file", encode_object_path())
        downloaded_df = named_files.concatenate_files(
            self.location, objects_df, destination
        )
        return stage(downloaded_df.select("object_name", "size_bytes", "sha256"))

    def download_here(self, object_name: str, path: str) -> None:
        """Stream one object's bytes into a new local file on the driver."""
        entries_df = self._entries_of(object_name).orderBy("file")
        folder = named_files.Folder(files.get_qualified_uri(self.spark, self.location))
        with open(path, "xb") as output_file:
            for entry in entries_df.toLocalIterator():
                output_file.writelines(folder.chunks(entry.file))

    def _entries_of(self, object_name: str | None) -> DataFrame:
        if object_name is None:
            return self.entries()
        entries_df = self.entries().filter(col("object_name") == object_name)
        if entries_df.isEmpty():
            raise PreflightError(f"object {object_name} is missing")
        return entries_df


class PlainFolder(FileStore):
    """An externally populated bucket in which each file is an object named by its path.

    A directory of numbered part files, as written by ``Bucket``, is read as one object. With
    ``encoded_names``, paths are treated as percent-encoded, matching the output of ``download``.
    The directory is listed once and the result is cached.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        encoded_names: bool = False,
        range_bytes: int = RANGE_BYTES,
    ):
        if not files.exists(spark, location):
            raise PreflightError(f"bucket {location} is missing")
        super().__init__(spark, location)
        self.encoded_names = encoded_names
        self.range_bytes = range_bytes

    @cached_property
    def _files(self) -> DataFrame:
        return stage(named_files.list_files(self.spark, self.location))

    def entries(self) -> DataFrame:
        path = regexp_replace("file", PART_PATH_PATTERN, "")
        is_encoded = lit(self.encoded_names) | (path != col("file"))
        object_name = coalesce(when(is_encoded, decode_object_path(path)), path)
        return self._files.withColumn("object_name", object_name)

    def objects(self) -> DataFrame:
        return self.listing().select(*METADATA_COLUMNS)

    def listing(self) -> DataFrame:
        content_type = when(col("object_name").endswith(".tsv"), tsv.CONTENT_TYPE)
        grouped_entries = self.entries().groupBy(
            "object_name", content_type.alias("content_type")
        )
        return grouped_entries.agg(
            F.max("updated_at_utc").alias("updated_at_utc"),
            F.sum("size_bytes").alias("size_bytes"),
        )

    def parts(self, names_df: DataFrame | None = None) -> DataFrame:
        """Read files by byte range in two passes: compute record offsets, then load the text."""
        last_offset = greatest(col("size_bytes") - 1, lit(0))
        start_offset = explode(
            sequence(lit(0), last_offset, lit(self.range_bytes))
        ).alias("start")
        ranges_df = filter_by_name(self.entries(), names_df).select(
            "object_name", "file", start_offset
        )
        ranges_df = ranges_df.withColumn("end", col("start") + self.range_bytes)
        object_window = Window.partitionBy("object_name").orderBy("file", "start")
        range_stats_df = named_files.measure_ranges(
            self.location, ranges_df, tsv.HEADER + "\n"
        )
        indexed_ranges_df = range_stats_df.withColumns(
            {
                "first_record": F.sum("records").over(object_window) - col("records"),
                "has_header": first("is_headed").over(object_window),
                "is_first": row_number().over(object_window) == 1,
            }
        )
        parts_df = named_files.read_ranges(self.location, stage(indexed_ranges_df))
        return parts_df.filter("is_first OR content != ''").select(*PART_COLUMNS)
