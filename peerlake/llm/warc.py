"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, frame and offset within that frame. Bundles are written and read on the executors.
A bundle is renamed to its final path only when complete and is read only if the index references
it, so failed or retried tasks cannot lose or duplicate records.

Each input row (``page_id``, ``url``, ``html``) becomes one record; other columns are ignored. Null
HTML becomes an empty payload, a null URL becomes ``about:blank``, and null ids sort last. Duplicate
rows produce identical records with the same id. Empty input produces an archive without bundles.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from peerlake import files
from peerlake.llm.batches import SLICE_BYTES, iter_slices
from peerlake.llm.documents import id_from_sort_key, id_sort_keys, sanitise_text
from peerlake.llm.seekable import FrameWriter, read_frame, read_seek_table
from peerlake.operators.rows import join_summary
from peerlake.session import get_shuffle_partitions
from peerlake.sources.named_files import resolve_file_system

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
# A revisit has no payload of its own. Its size and digest are those of the response it refers to.
RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

# Defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_ROWS_PER_BATCH = 4096


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 1 << 20,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write a new archive. The folder must not already contain one.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest id become
    response records and the rest become revisit records. Frame and bundle sizes are uncompressed.
    """
    spark = pages.sparkSession
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    bundles_uri = files.get_qualified_uri(spark, f"{folder}/bundles")
    files.make_folder(spark, f"{folder}/bundles")
    task = partial(_write_task, bundles_uri, warc_date, frame_bytes, bundle_bytes)
    records = _with_revisit_references(pages, warc_date, min_revisit_bytes)
    records.mapInArrow(task, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as ``RECORDS_SCHEMA`` rows. A corrupt frame or payload raises an error."""
    bundles = read_index(spark, folder).select("bundle").distinct()
    task = partial(_scan_task, files.get_qualified_uri(spark, f"{folder}/bundles"))
    repartitioned = bundles.repartition(get_shuffle_partitions(spark), "bundle")
    return repartitioned.mapInArrow(task, from_arrow_schema(RECORDS_SCHEMA))


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``record_id`` as ``RECORDS_SCHEMA`` rows, reading only their frames."""
    spark = record_ids.sparkSession
    distinct_ids = record_ids.select("record_id").distinct()
    locations = join_summary(
        read_index(spark, folder), distinct_ids, "record_id", "left_semi"
    )
    locations = locations.repartition(
        get_shuffle_partitions(spark), "bundle"
    ).sortWithinPartitions("bundle", "frame")
    task = partial(_fetch_task, files.get_qualified_uri(spark, f"{folder}/bundles"))
    return locations.mapInArrow(task, from_arrow_schema(RECORDS_SCHEMA))


def _with_revisit_references(
    pages: DataFrame, warc_date: str, min_revisit_bytes: int
) -> DataFrame:
    """Add each page's ``record_id`` and, for revisits, the ``original`` record it refers to."""
    pages = pages.select(
        col("page_id").cast("long"),
        coalesce("url", lit("about:blank")).alias("url"),
        sanitise_text("html").cast("binary").alias("payload"),
    )
    pages = pages.withColumn("content", sha2("payload", 256))
    pages = pages.withColumn(
        "record_id", _record_id("page_id", "url", "content", lit(warc_date))
    )
    first_page = F.min(struct(*id_sort_keys("page_id"), "record_id", "url")).alias(
        "first"
    )
    duplicate_groups = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(first_page, count("*").alias("pages"))
        .where("pages > 1")
    )
    original_id = id_from_sort_key(col("first"))
    original = struct(original_id.alias("page_id"), "first.record_id", "first.url")
    is_revisit = col("first").isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    return join_summary(pages, duplicate_groups, "content", "left").select(
        "record_id",
        "page_id",
        "url",
        "payload",
        when(is_revisit, original).alias("original"),
    )


def _record_id(*columns: Column | str) -> Column:
    """Build a deterministic UUID from a hash of the columns, so it is stable across retries."""
    digest = sha2(to_json(struct(*columns)), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _serialise_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _serialise_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialise_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": quote(
                original["url"], safe=string.punctuation
            ),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialise_header(_VERSION, fields) + block + _BLANK_LINE


def _read_header(content: bytes, offset: int) -> tuple[dict[str, str], int]:
    end = content.index(_BLANK_LINE, offset)
    lines = content[offset:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)


def _parse_record(content: bytes, offset: int) -> tuple[dict, int]:
    """Return the record at ``offset`` in a decompressed frame and the next record's offset."""
    fields, block_start = _read_header(content, offset)
    http_headers, payload_start = _read_header(content, block_start)
    end = block_start + int(fields["Content-Length"])
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
    }
    if record["record_type"] == "revisit":
        record["refers_to"] = int(fields["Refers-To-Page-ID"])
        record["refers_to_record"] = fields["WARC-Refers-To"].strip("<>")
    else:
        record["payload"] = content[payload_start:end]
        if _payload_digest(record["payload"]) != record["payload_digest"]:
            raise ValueError(
                f"the payload of {record['record_id']} does not match its digest"
            )
    return record, end + len(_BLANK_LINE)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for batch_slice in iter_slices(batch.to_struct_array()):
            yield from batch_slice.to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    batch, payload_bytes = [], 0
    for row in rows:
        batch.append(row)
        payload_bytes += len(row.get("payload", b""))
        if payload_bytes >= SLICE_BYTES or len(batch) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, payload_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _write_task(
    uri: str,
    warc_date: str,
    frame_bytes: int,
    bundle_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_file_system(uri)

    def write_bundle(pages: Iterator[dict]) -> Iterator[dict]:
        name, size = f"{uuid.uuid4().hex}.warc.zst", 0
        with file_system.open_output_stream(
            f"{folder}/.{name}.open", compression=None
        ) as stream:
            writer = FrameWriter(stream, frame_bytes)
            for page in pages:
                record = _serialise_record(page, warc_date)
                index_entry = (
                    page["record_id"],
                    page["page_id"],
                    name,
                    *writer.add(record),
                )
                yield dict(zip(INDEX_SCHEMA.names, index_entry, strict=True))
                if (size := size + len(record)) >= bundle_bytes:
                    break
            writer.finish()
        file_system.move(f"{folder}/.{name}.open", f"{folder}/{name}")

    pages = _iter_rows(batches)
    for first_page in pages:
        yield from _iter_batches(write_bundle(chain([first_page], pages)), INDEX_SCHEMA)


def _scan_task(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_file_system(uri)

    def read_records(bundle: str) -> Iterator[dict]:
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            for frame in read_seek_table(file):
                content, offset = read_frame(file, frame), 0
                while offset < len(content):
                    record, offset = _parse_record(content, offset)
                    yield record

    for row in _iter_rows(batches):
        yield from _iter_batches(read_records(row["bundle"]), RECORDS_SCHEMA)


def _fetch_task(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_file_system(uri)

    def read_records(bundle: str, locations: Iterable[dict]) -> Iterator[dict]:
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            frames = read_seek_table(file)
            for frame_index, frame_locations in groupby(locations, itemgetter("frame")):
                content = read_frame(file, frames[frame_index])
                yield from (
                    _parse_record(content, loc["offset"])[0] for loc in frame_locations
                )

    for bundle, locations in groupby(_iter_rows(batches), itemgetter("bundle")):
        yield from _iter_batches(read_records(bundle, locations), RECORDS_SCHEMA)
