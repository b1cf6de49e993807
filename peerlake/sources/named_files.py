"""List, read, write and copy files by name on the executors.

Spark's built-in readers skip empty and hidden files, and its writers generate their own file names
and fail as a whole. A bucket needs every file, predictable names and a status for each object,
so its I/O uses Arrow's file systems instead.

Each function takes a folder and a DataFrame of file paths relative to it. Results are evaluated
lazily, and every operation is safe to retry after a lost task.
"""

import hashlib
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, DataType

from peerlake import files
from peerlake.schemas import FLAG, LONG, TEXT, TIME, struct
from peerlake.session import limit_arrow_batch_size, get_shuffle_partitions

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 16 << 20
# Keep batches small, because a Python worker holds several copies of a batch at once.
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 10_000
_PROBE_BYTES = 1 << 16


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """Provides access to the files under a root URI by relative path."""

    def __init__(self, uri: str):
        self.file_system, root = resolve_file_system(uri)
        self.root = root.rstrip("/")

    def path(self, file: str) -> str:
        return f"{self.root}/{file}"

    def open(self, file: str) -> pa.NativeFile:
        return self.file_system.open_input_file(self.path(file))

    def chunks(self, file: str) -> Iterator[bytes]:
        with self.open(file) as stream:
            yield from iter(partial(stream.read, min(_CHUNK_BYTES, stream.size())), b"")

    def write(self, file: str, chunks: Iterable) -> int:
        with self.file_system.open_output_stream(
            self.path(file), compression=None
        ) as stream:
            return sum(map(stream.write, chunks))

    def rename(self, file: str, target: str) -> None:
        self.file_system.create_dir(posixpath.dirname(self.path(target)))
        self.file_system.move(self.path(file), self.path(target))

    def write_whole(self, file: str, chunks: Iterable) -> None:
        """Write to a temporary file, then rename it so that ``file`` is never partially written."""
        temp_file = f".{uuid.uuid4().hex}"
        try:
            self.write(temp_file, chunks)
            self.rename(temp_file, file)
        except OSError:
            with suppress(OSError):
                self.file_system.delete_file(self.path(temp_file))
            raise


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each ``file`` in the folder with ``size_bytes`` and ``updated_at_utc``."""
    metadata_fields = {"is_folder": FLAG, "size_bytes": LONG, "updated_at_utc": TIME}
    root_df = spark.range(0, 1, 1, 1).selectExpr("'' AS file", "true AS is_folder")
    top_level_df = _spread(
        _flat_map_rows(
            folder, root_df, partial(_list_entries, False), **metadata_fields
        ),
        "file",
    )
    return (
        _flat_map_rows(folder, top_level_df, partial(_list_entries, True))
        .where("NOT is_folder")
        .drop("is_folder")
    )


def measure_ranges(folder: str, ranges_df: DataFrame, header: str) -> DataFrame:
    """Count the ``records`` that ``read_ranges`` reads; ``is_headed`` flags a leading header."""
    row_func = partial(_measure_range, header.encode())
    return _flat_map_rows(
        folder,
        _spread(ranges_df, "file", "start"),
        row_func,
        records=LONG,
        is_headed=FLAG,
    )


def read_ranges(folder: str, ranges_df: DataFrame) -> DataFrame:
    """Read into ``content`` the records of each ``file`` that begin in bytes ``[start, end)``.

    A record ends with a newline that is not backslash-escaped. The planner estimates the result to
    be as small as ``ranges_df``, so join before reading, not after.
    """
    content_df = _flat_map_rows(
        folder, _spread(ranges_df, "file", "start"), _read, content=BinaryType()
    )
    return content_df.withColumn("content", col("content").cast("string"))


def write_runs(folder: str, lines: DataFrame, max_lines: int) -> DataFrame:
    """Write each run of ``text`` with the same ``key`` and consecutive ``line_no`` to a new file.

    Returns each run's key, first ``line_no``, number of ``lines`` and staged file name (``draft``),
    with its ``size_bytes`` on success or the ``error`` if the write failed.
    """
    limit_arrow_batch_size(lines.sparkSession, _BATCH_BYTES)
    uri = files.get_qualified_uri(lines.sparkSession, folder)
    key_type = lines.schema["key"].dataType
    result_schema = struct(
        key=key_type, line_no=LONG, lines=LONG, draft=TEXT, size_bytes=LONG, error=TEXT
    )
    task = partial(_write_task, uri, max_lines, to_arrow_schema(result_schema))
    return lines.select("key", "line_no", "text").mapInArrow(task, result_schema)


def commit_staged_files(folder: str, staged_df: DataFrame) -> DataFrame:
    """Rename each non-null ``draft`` to its ``file``, setting ``error`` if the rename fails."""
    return _flat_map_rows(folder, staged_df, _commit_staged_file)


def write_files(folder: str, content_df: DataFrame) -> DataFrame:
    """Write each row's ``content`` to its ``file``, overwriting any existing file."""
    limit_arrow_batch_size(content_df.sparkSession, _BATCH_BYTES)
    binary_df = content_df.select("file", col("content").cast("binary"))
    return _flat_map_rows(folder, binary_df, _write_file).select("file")


def remove_files(folder: str, files_df: DataFrame) -> DataFrame:
    """Delete each ``file``. Use only for files created by the current run."""
    return _flat_map_rows(folder, files_df.select("file"), _removed)


def concatenate_files(folder: str, groups_df: DataFrame, destination: str) -> DataFrame:
    """Concatenate each row's ``sources``, in order, into its ``file`` in the destination.

    Adds the output file's ``size_bytes`` and ``sha256``, computed by reading it back.
    """
    row_func = partial(
        _concatenate_group, files.get_qualified_uri(groups_df.sparkSession, destination)
    )
    return _flat_map_rows(
        folder, _spread(groups_df, "file"), row_func, size_bytes=LONG, sha256=TEXT
    )


def _spread(df: DataFrame, *by: str) -> DataFrame:
    """Repartition to a fixed count to prevent AQE coalescing: file rows are small but expensive."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *by)


def _flat_map_rows(
    folder: str,
    df: DataFrame,
    row_func: Callable[[Folder, dict], Iterable[dict]],
    **new_fields: DataType,
) -> DataFrame:
    """Apply ``row_func`` to each row and emit that row merged with each dict it yields."""
    uri = files.get_qualified_uri(df.sparkSession, folder)
    schema = struct(**{field.name: field.dataType for field in df.schema} | new_fields)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root_folder = Folder(uri)
        buffer = []
        buffer_bytes = 0
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            for values in row_func(root_folder, row):
                buffer.append(row | values)
                buffer_bytes += len(values.get("content", b""))
                if buffer_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _list_entries(recursive: bool, folder: Folder, row: dict) -> Iterator[dict]:
    if not row["is_folder"]:
        yield row
        return
    selector = FileSelector(folder.path(row["file"]), recursive=recursive)
    for file_info in folder.file_system.get_file_info(selector):
        yield {
            "file": file_info.path.removeprefix(folder.path("")),
            "is_folder": not file_info.is_file,
            "size_bytes": file_info.size,
            "updated_at_utc": file_info.mtime_ns and file_info.mtime_ns // 1000,
        }


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether the byte at ``offset`` is preceded by an odd number of backslashes."""
    start = offset
    while start:
        chunk = file.read_at(size := min(start, 256), start - size)
        start -= size - len(stripped := chunk.rstrip(b"\\"))
        if stripped:
            break
    return (offset - start) % 2 == 1


def _find_record_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first record boundary at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        chunk = file.read_at(_PROBE_BYTES, offset - 1)
        for newline_index in np.flatnonzero(
            np.frombuffer(chunk, np.uint8) == ord("\n")
        ).tolist():
            if not _is_escaped(file, offset - 1 + newline_index):
                return offset + newline_index
        offset += len(chunk)
    return min(offset, file.size())


def _read_range(folder: Folder, row: dict) -> bytes:
    with folder.open(row["file"]) as file:
        start = _find_record_start(file, row["start"])
        end = _find_record_start(file, row["end"])
        return file.read_at(end - start, start)


def _read(folder: Folder, row: dict) -> Iterator[dict]:
    yield {"content": _read_range(folder, row)}


def _measure_range(header: bytes, folder: Folder, row: dict) -> Iterator[dict]:
    content = _read_range(folder, row)
    escaped_count = content.replace(b"\\\\", b"").count(b"\\\n")
    yield {
        "records": content.count(b"\n") - escaped_count,
        "is_headed": content.startswith(header),
    }


def _commit_staged_file(folder: Folder, row: dict) -> Iterator[dict]:
    try:
        if row["draft"]:
            folder.rename(row["draft"], row["file"])
    except OSError as error:
        # A previous attempt of this task may already have renamed the file.
        size = folder.file_system.get_file_info(folder.path(row["file"])).size
        if not isinstance(error, FileNotFoundError) or size != row["size_bytes"]:
            row["error"] = str(error)
    yield row


def _write_file(folder: Folder, row: dict) -> Iterator[dict]:
    folder.write_whole(row["file"], [row["content"]])
    yield {"content": b""}


def _removed(folder: Folder, row: dict) -> Iterator[dict]:
    with suppress(FileNotFoundError):
        folder.file_system.delete_file(folder.path(row["file"]))
    yield row


def _concatenate_group(destination: str, folder: Folder, row: dict) -> Iterator[dict]:
    target = Folder(destination)
    digest = hashlib.sha256()
    size = 0
    target.write_whole(
        row["file"], chain.from_iterable(map(folder.chunks, row["sources"]))
    )
    for chunk in target.chunks(row["file"]):
        digest.update(chunk)
        size += len(chunk)
    yield {"size_bytes": size, "sha256": digest.hexdigest()}


def _write_task(
    uri: str,
    max_lines: int,
    result_schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    folder = Folder(uri)
    for batch in filter(len, batches):
        key_indices = batch["key"].dictionary_encode().indices
        line_numbers = batch["line_no"]
        run_boundaries = (
            np.flatnonzero((np.diff(key_indices) != 0) | (np.diff(line_numbers) != 1))
            + 1
        )
        spans = pairwise([0, *run_boundaries, len(batch)])
        offsets = [
            *(i for start, end in spans for i in range(start, end, max_lines)),
            len(batch),
        ]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.string())), ""
        )
        runs = batch.select(["key", "line_no"]).take(offsets[:-1]).to_pylist()
        for run, line_count, text in zip(runs, np.diff(offsets), texts, strict=True):
            run |= {"lines": line_count, "draft": uuid.uuid4().hex}
            try:
                run["size_bytes"] = folder.write(run["draft"], [text.as_buffer()])
            except OSError as error:
                run["error"] = str(error)
        yield pa.RecordBatch.from_pylist(runs, result_schema)
