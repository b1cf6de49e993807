"""Tests for bucket storage and the jobs that write to it."""

import hashlib
from pathlib import Path

import pyarrow as pa
import pytest

from peerlake.errors import PreflightError
from peerlake.operators.extract import TableExtractor
from peerlake.operators.window import CourseWindow
from peerlake.plans import erasure, export
from peerlake.schemas import BUCKET_OBJECTS, WAREHOUSE
from peerlake.sources import bucket as bucket_module
from peerlake.sources import named_files
from peerlake.sources.bucket import Bucket
from peerlake.sources.named_files import Folder
from peerlake.sources.object_stores import PlainFolder, DataFrameStore
from peerlake.sources.templates import SqlTemplates, TemplateExtractor
from tests.campus import (
    AS_OF,
    EDGE_CASE_COURSE_NAMES,
    flatten,
    make_simple_campus,
    make_warehouse_row,
    tsv_text,
)
from tests.support import (
    collect_multiset,
    collect_dict,
    frame,
    make_sources,
    collect_tuples,
)

WINDOW = CourseWindow(AS_OF)


def make_bucket_objects(spark, contents: dict[str, str]):
    rows = [(name, "text/tsv", AS_OF, content) for name, content in contents.items()]
    return frame(spark, rows, BUCKET_OBJECTS)


def run_course_export(bucket: Bucket, tables: dict) -> export.ExportReport:
    extractor = TableExtractor(make_sources(bucket.spark, **tables))
    return export.export_courses(extractor, bucket, WINDOW, AS_OF)


def read_objects_from_disk(bucket: Bucket) -> dict[str, str]:
    """Return each object's text by concatenating its part files, bypassing the library's reader."""
    contents = {}
    for path in sorted(Path(bucket.folder).glob("*/part-*")):
        name = path.parent.name
        contents[name] = contents.get(name, "") + path.read_bytes().decode()
    return contents


def build_expected_objects(tables: dict) -> dict[str, str]:
    indexed_rows = [(index, *row) for index, row in enumerate(flatten(tables))]
    return {
        f"{course_id} - {name}.tsv": tsv_text(
            [row for row in indexed_rows if row[2] == course_id]
        )
        for course_id, name in tables["canvas_courses"]
    }


def test_export_overwrites_course_objects_and_preserves_others(spark, bucket):
    bucket.put_whole(
        make_bucket_objects(spark, {"notes.txt": "keep me", "old": "delete me"})
    )
    run_course_export(bucket, make_simple_campus({1: 35}))
    run_course_export(bucket, make_simple_campus({1: 2}))
    bucket.delete(make_bucket_objects(spark, {"old": ""}))
    assert read_objects_from_disk(bucket) == build_expected_objects(
        make_simple_campus({1: 2})
    ) | {"notes.txt": "keep me"}
    assert bucket.objects().count() == 2 and bucket.expired_files().isEmpty()


def test_files_from_previous_runs_are_overwritten_but_never_deleted(
    spark, bucket, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(bucket_module, "RUN_ID", "an earlier run")
        run_course_export(bucket, make_simple_campus({1: 15, 2: 0}))
    run_course_export(bucket, make_simple_campus({1: 2}))
    bucket.delete(make_bucket_objects(spark, {"2 - Course 2.tsv": ""}))
    assert read_objects_from_disk(bucket) == build_expected_objects(
        make_simple_campus({1: 2, 2: 0})
    )
    assert collect_tuples(bucket.objects().select("object_name")) == [
        ("1 - Course 1.tsv",)
    ]
    expired = {
        path.removeprefix(bucket.folder)
        for path, _ in collect_tuples(bucket.expired_files())
    }
    assert expired == {
        "/1 - Course 1.tsv/part-00000002",
        "/2 - Course 2.tsv/part-00000000",
    }


def test_partially_published_object_is_reported_and_not_listed(bucket):
    Path(bucket.folder, "1 - Course 1.tsv", "part-00000001", "in the way").mkdir(
        parents=True
    )
    report = run_course_export(bucket, make_simple_campus({1: 15, 2: 1}))
    assert collect_dict(report.courses, "course_id", "saved") == {1: False, 2: True}
    assert collect_tuples(bucket.objects().select("object_name")) == [
        ("2 - Course 2.tsv",)
    ]


def test_edge_case_names_and_contents_round_trip(spark, bucket, tmp_path):
    names = [
        *filter(None, EDGE_CASE_COURSE_NAMES),
        "",
        ".",
        "..",
        "%2E",
        "_x",
        "a b",
        "a+b",
        "x.gz",
    ]
    names += [
        "long " * 91,
        "x" * 200 + "..",
        "é" * 200,
        "~",
        "a b/part-00000001",
        "../../up",
    ]
    contents = {name: f"{name}\r\n\\" * (n % 3) for n, name in enumerate(names)}
    objects_df = make_bucket_objects(spark, contents)
    assert bucket.put_whole(objects_df).isEmpty()
    assert collect_multiset(bucket.parts()) == collect_multiset(
        DataFrameStore(objects_df).parts()
    )
    assert collect_multiset(bucket.listing()) == collect_multiset(
        DataFrameStore(objects_df).listing()
    )

    digests = {
        name: hashlib.sha256(text.encode()).hexdigest()
        for name, text in contents.items()
    }
    for store in (bucket, DataFrameStore(objects_df).save(str(tmp_path / "plain"))):
        assert (
            collect_dict(
                store.download(str(tmp_path / "copies")), "object_name", "sha256"
            )
            == digests
        )
        assert sum(path.is_file() for path in (tmp_path / "copies").rglob("*")) == len(
            names
        )


def test_plain_folder_lists_and_downloads_all_files(spark, tmp_path):
    contents = {
        "1 - A.tsv": "a",
        "empty.tsv": "",
        "_notes": "bb",
        ".hidden": "c",
        "old/x/y": "ddd",
    }
    (tmp_path / "bucket/old/x").mkdir(parents=True)
    for name, text in contents.items():
        (tmp_path / "bucket" / name).write_text(text)
    store = PlainFolder(spark, str(tmp_path / "bucket"))
    download_dir = str(tmp_path / "copies")
    sizes = {name: len(text) for name, text in contents.items()}
    assert collect_dict(store.listing(), "object_name", "size_bytes") == sizes
    assert collect_dict(store.parts(), "object_name", "content") == contents
    assert collect_dict(
        store.download(download_dir, "_notes"), "object_name", "size_bytes"
    ) == {"_notes": 2}
    assert (
        collect_dict(store.download(download_dir), "object_name", "size_bytes") == sizes
    )
    for invalid_args in ((download_dir, "absent"), (f"{store.location}/inside",)):
        with pytest.raises(PreflightError):
            store.download(*invalid_args)


def test_erasure_changes_only_fields_of_removed_students(spark, bucket, targets):
    def make_row(author: tuple, reviewer: tuple) -> tuple:
        return ("C", 7, "P", 7, *author, *reviewer, None, None, "Gone\t\\\n", 1, None)

    removed = ("Gone\t\\", 9)
    active = ("Here", 1)
    erased = (None, None)
    # The last record is deliberately truncated.
    truncated = tsv_text([(5, *make_row(removed, removed))]).partition("\n")[2][:-1]
    before = (
        tsv_text(
            [(0, *make_row(("Gone", "9.0"), active))] * 15
            + [(1, *make_row(active, removed))]
        )
        + truncated
    )
    after = (
        tsv_text(
            [(0, *make_row(erased, active))] * 15 + [(1, *make_row(active, erased))]
        )
        + truncated
    )
    bucket.put_whole(make_bucket_objects(spark, {"7 - C.tsv": before, "notes": "Gone"}))
    targets.warehouse.append(
        frame(
            spark,
            [make_row(removed, active), make_row(active, removed)] * 2,
            WAREHOUSE.schema,
        )
    )
    sources = make_sources(spark, canvas_students=[(1, "Renamed")])
    for _ in range(2):
        erasure.erase_from_warehouse(sources, targets.warehouse)
        report = erasure.erase_from_bucket(sources, bucket)
        assert collect_multiset(targets.warehouse.read()) == {
            make_row(erased, active): 2,
            make_row(active, erased): 2,
        }
        assert read_objects_from_disk(bucket) == {"7 - C.tsv": after, "notes": "Gone"}
        unreadable_records = collect_dict(report.unreadable, "object_name", "record_no")
        assert (
            unreadable_records == {"7 - C.tsv": 17, "notes": 0} and not report.complete
        )


def test_incremental_export_matches_full_export_and_skips_unchanged_courses(
    spark, bucket
):
    tables = make_simple_campus({1: 3, 2: 2, 3: 0, 4: 2, 5: 1})
    expected = build_expected_objects(tables)
    fresh = {name: expected[name] for name in ("1 - Course 1.tsv", "3 - Course 3.tsv")}
    stale = {
        "2 - Course 2.tsv": tsv_text([]),
        "4 - Former.tsv": expected["4 - Course 4.tsv"],
    }
    bucket.put_whole(make_bucket_objects(spark, fresh | stale))

    run_time = AS_OF.replace(year=2026)
    report = export.export_changed_courses(
        make_sources(spark, **tables), bucket, WINDOW, run_time
    )
    actions = collect_dict(report.courses, "course_id", "action")
    assert actions == {1: "skip", 2: "rewrite", 3: "skip", 4: "rewrite", 5: "create"}
    assert read_objects_from_disk(bucket) == expected
    update_times = collect_dict(bucket.objects(), "object_name", "updated_at_utc")
    assert update_times == {
        name: AS_OF if name in fresh else run_time for name in expected
    }


def test_default_templates_export_identical_bytes_when_criteria_are_missing(
    spark, bucket
):
    tables = make_simple_campus({1: 0})
    tables["peer_review_comments"] = [
        (n, 1, k, "", None) for n, k in enumerate([9, 8, 1, None])
    ]
    run_course_export(bucket, tables)
    expected = read_objects_from_disk(bucket)
    template_extractor = TemplateExtractor(
        make_sources(spark, **tables), SqlTemplates()
    )
    assert export.export_courses(template_extractor, bucket, WINDOW, AS_OF).all_saved
    assert read_objects_from_disk(bucket) == expected


def test_export_requires_existing_bucket(spark, tmp_path):
    with pytest.raises(PreflightError, match="bucket .* is missing"):
        run_course_export(Bucket(spark, str(tmp_path)), make_simple_campus({1: 1}))


def test_warehouse_load_from_plain_folder_is_idempotent(spark, targets, tmp_path):
    folder = tmp_path / "old exports"
    folder.mkdir()
    text = (
        tsv_text([(0, *make_warehouse_row(7, 1)), (1, *make_warehouse_row(8, 2))])
        + "made-up damage\n"
    )
    (folder / "7 - 100% Writing.tsv").write_text(text)
    store = PlainFolder(spark, str(folder))
    sizes = collect_dict(store.listing(), "object_name", "size_bytes")
    assert sizes == {"7 - 100% Writing.tsv": len(text)}
    for expected_counts in ((1, 2), (0, 0)):
        report = export.load_from_bucket(store, targets.warehouse)
        assert (report.appended, report.skipped) == expected_counts
        assert collect_tuples(targets.warehouse.read()) == [make_warehouse_row(7, 1)]


def test_read_task_yields_bounded_batches(spark, tmp_path, monkeypatch):
    (tmp_path / "object").write_bytes(b"x" * 500_000)
    ranges_df = frame(
        spark, [("object", 0, 500_000)] * 40, "file string, start long, end long"
    )
    input_batches = ranges_df.toArrow().to_batches()
    batch_sizes = []

    def fake_map_in_arrow(df, task, schema):
        batch_sizes.extend(batch.nbytes for batch in task(input_batches))
        return frame(spark, [], schema)

    monkeypatch.setattr(type(ranges_df), "mapInArrow", fake_map_in_arrow)
    named_files.read_ranges(str(tmp_path), ranges_df)
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) < 3_000_000


def test_put_whole_passes_bounded_batches_to_write_task(spark, bucket, monkeypatch):
    original_write = named_files._write_task
    max_batch_bytes = 3_000_000

    def write_with_size_check(uri, max_lines, result_schema, batches):
        for batch in batches:
            if batch.nbytes > max_batch_bytes:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_write(uri, max_lines, result_schema, [batch])

    monkeypatch.setattr(named_files, "_write_task", write_with_size_check)
    objects_df = spark.range(0, 40, 1, 1).selectExpr(
        "string(id) AS object_name",
        "'text/plain' AS content_type",
        "timestamp_ntz'2025-03-31' AS updated_at_utc",
        "rpad(id, 500000, 'x') AS content",
    )
    assert bucket.put_whole(objects_df).isEmpty()
    assert collect_multiset(bucket.listing().select("size_bytes")) == {(500_000,): 40}
