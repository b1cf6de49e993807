"""CLI command handlers. Each handler's docstring is also used as its help text."""

import logging
import os
from argparse import Namespace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from peerlake import files
from peerlake.functions.times import utc_now
from peerlake.models.feedback_level import train_and_test
from peerlake.operators.extract import Extractor, TableExtractor
from peerlake.operators.records import good_records
from peerlake.operators.window import CourseWindow
from peerlake.plans import erasure, history, maintenance
from peerlake.plans.export import export_changed_courses, export_courses
from peerlake.plans.scoring import PREDICTIONS, score_pending_courses
from peerlake.plans.sync import run_content_sync, run_sync
from peerlake.plans.targets import Targets
from peerlake.queries.catalog import QUERIES
from peerlake.queries.snapshot import Snapshot
from peerlake.reports.bucket import list_numbered_objects
from peerlake.reports.drift import dry_run
from peerlake.schemas import COMMENT_LABELS, SOURCE_SCHEMAS, WAREHOUSE
from peerlake.session import scale_shuffle_partitions
from peerlake.sources.bucket import Bucket
from peerlake.sources.jdbc import Database, DatabaseExtractor, jdbc_sources
from peerlake.sources.object_stores import PlainFolder
from peerlake.sources.review_data import Sources, parquet_sources
from peerlake.sources.templates import SqlTemplates, TemplateExtractor
from peerlake.streaming.arrivals import read_file_stream, run_available_now
from peerlake.streaming.feed import CommentFeed
from peerlake.workspace import Workspace

log = logging.getLogger(__name__)

EXIT_EMPTY_WINDOW = 3


def _create_database_client(spark: SparkSession, url: str, role: str) -> Database:
    """Create a database client.

    Credentials are read from environment variables to keep them out of process lists and logs.
    """
    env_vars = {
        name: f"PEERLAKE_{role}_{name.upper()}" for name in ("user", "password")
    }
    credentials = {
        name: os.environ[key] for name, key in env_vars.items() if key in os.environ
    }
    return Database(spark, url, credentials)


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.sources.startswith("jdbc:"):
        return jdbc_sources(
            _create_database_client(spark, args.sources, "SOURCE"), Workspace(spark)
        )
    return parquet_sources(spark, args.sources)


def _build_extractor(spark: SparkSession, args: Namespace) -> Extractor:
    if args.templates:
        templates = SqlTemplates(
            args.templates, args.course_template, args.comments_template
        )
        return TemplateExtractor(_load_sources(spark, args), templates)
    if args.sources.startswith("jdbc:"):
        return DatabaseExtractor(
            _create_database_client(spark, args.sources, "SOURCE"), Workspace(spark)
        )
    return TableExtractor(_load_sources(spark, args))


def _build_course_window(args: Namespace) -> CourseWindow:
    return CourseWindow(args.as_of, args.months)


def _build_targets(spark: SparkSession, args: Namespace) -> Targets:
    if args.catalog:
        return Targets.in_catalog(spark, args.warehouse, args.state)
    if not args.target_url:
        return Targets.in_folders(spark, args.warehouse, args.state)
    database = _create_database_client(spark, args.target_url, "TARGET")
    return Targets.in_database(database, args.warehouse, args.state)


def _require_targets(spark: SparkSession, args: Namespace) -> Targets:
    """Build and validate the targets. The warehouse must exist; the state table may be missing."""
    targets = _build_targets(spark, args)
    targets.check(first_run=True)
    return targets


def _open_object_store(spark: SparkSession, path: str) -> Bucket | PlainFolder:
    bucket = Bucket(spark, path)
    store = bucket if bucket.exists() else PlainFolder(spark, path)
    scale_shuffle_partitions(spark, files.size(spark, path))
    return store


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse and state tables."""
    targets = _build_targets(spark, args)
    snapshot = Snapshot(spark, args.copy_from) if args.copy_from else None
    targets.warehouse.create(snapshot and snapshot.warehouse)
    targets.state.create(snapshot and snapshot.state)
    if args.bucket:
        Bucket(spark, args.bucket).create()


def sync(spark: SparkSession, args: Namespace) -> int:
    """Append new courses, replace changed ones and skip the rest."""
    targets = _build_targets(spark, args)
    upload = bool(args.upload_to)
    if upload:
        targets = targets.with_bucket(Bucket(spark, args.upload_to))
    # Fail fast on invalid targets, since extracting the sources from a database is slow.
    targets.check(upload=upload, first_run=args.first_run)
    report = run_sync(
        _build_extractor(spark, args),
        targets,
        args.as_of,
        args.months,
        upload=upload,
        replace_returning=args.replace_returning,
        first_run=args.first_run,
    )
    return EXIT_EMPTY_WINDOW if report.window_is_empty else int(not report.complete)


def plan(spark: SparkSession, args: Namespace) -> None:
    """Show what a sync would do, without doing it."""
    targets = _require_targets(spark, args)
    warehouse_df = targets.warehouse.read()
    state_df = targets.state.read_or_empty()
    _write_or_show(
        dry_run(
            _build_extractor(spark, args),
            warehouse_df,
            state_df,
            _build_course_window(args),
        ),
        args,
    )


def sync_content(spark: SparkSession, args: Namespace) -> None:
    """Replace every active course whose stored rows differ from the source."""
    targets = _require_targets(spark, args)
    run_content_sync(_load_sources(spark, args), targets, args.as_of, args.months)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the active courses by comment, keeping comments that the source has deleted."""
    warehouse = _require_targets(spark, args).warehouse
    maintenance.upsert_comments(
        _load_sources(spark, args), warehouse, _build_course_window(args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load all courses, whatever the window, and record them in the state. Run again to resume."""
    targets = _require_targets(spark, args)
    history.backfill(
        _load_sources(spark, args), targets.warehouse, batches=args.batches
    )
    maintenance.rebuild_state(targets, utc_now())


def refresh_course(spark: SparkSession, args: Namespace) -> None:
    """Reload one course, whatever the window and the state say."""
    warehouse = _require_targets(spark, args).warehouse
    maintenance.refresh_course(_load_sources(spark, args), warehouse, args.course_id)


def refresh_names(spark: SparkSession, args: Namespace) -> None:
    """Update the stored course, prompt, student and criterion names."""
    warehouse = _require_targets(spark, args).warehouse
    maintenance.refresh_names(_load_sources(spark, args), warehouse)


def erase_removed(spark: SparkSession, args: Namespace) -> int:
    """Erase the students whom the source no longer has, and list what could not be cleaned."""
    targets = _build_targets(spark, args).with_bucket(Bucket(spark, args.bucket))
    targets.check(upload=True, first_run=True)
    sources = _load_sources(spark, args)
    erasure.erase_from_warehouse(sources, targets.warehouse)
    report = erasure.erase_from_bucket(sources, targets.bucket)
    _write_or_show(report.unreadable, args)
    return int(not report.complete)


def repair_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Remove the repeated rows that rubrics do not explain."""
    warehouse = _require_targets(spark, args).warehouse
    maintenance.repair_duplicates(_load_sources(spark, args), warehouse)


def rebuild_state(spark: SparkSession, args: Namespace) -> None:
    """Make the state say what the warehouse really holds."""
    maintenance.rebuild_state(_require_targets(spark, args), utc_now())


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move the courses that ended before the cutoff to the table <warehouse>_archive."""
    warehouse = _require_targets(spark, args).warehouse
    archive_table = warehouse.sibling("archive", WAREHOUSE)
    maintenance.archive_courses(
        _load_sources(spark, args), warehouse, archive_table, args.cutoff
    )


def reset(spark: SparkSession, args: Namespace) -> None:
    """Empty the warehouse and state tables."""
    deleted_counts = maintenance.reset_targets(_build_targets(spark, args))
    log.info("deleted %d warehouse rows and %d state rows", *deleted_counts)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Append the comments that have landed in a folder since the last call, each exactly once."""
    comments_stream = read_file_stream(
        spark, args.inbox, SOURCE_SCHEMAS["peer_review_comments"]
    )
    sources = _load_sources(spark, args).with_tables(
        peer_review_comments=comments_stream
    )
    feed = CommentFeed(sources, _build_course_window(args), args.table)
    run_available_now(feed.job(), args.checkpoint)
    feed.release()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the feedback-level model, and log its accuracy on later comments."""
    labels_df = spark.read.schema(COMMENT_LABELS).parquet(args.labels)
    train_and_test(_load_sources(spark, args), labels_df, args.test_from, args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the courses that are not yet predicted into the table <warehouse>_predictions."""
    targets = _require_targets(spark, args)
    predictions_table = targets.warehouse.sibling("predictions", PREDICTIONS)
    scored_count = score_pending_courses(
        PipelineModel.load(args.model), targets, predictions_table
    )
    log.info("scored %d courses", scored_count)


def export(spark: SparkSession, args: Namespace) -> int:
    """Write one TSV object for every active course."""
    bucket = Bucket(spark, args.bucket)
    report = export_courses(
        _build_extractor(spark, args), bucket, _build_course_window(args), utc_now()
    )
    return int(not report.all_saved)


def export_changed(spark: SparkSession, args: Namespace) -> int:
    """Write only the TSV objects that are out of date."""
    bucket = Bucket(spark, args.bucket)
    report = export_changed_courses(
        _load_sources(spark, args), bucket, _build_course_window(args), utc_now()
    )
    return int(not report.all_saved)


def list_objects(spark: SparkSession, args: Namespace) -> None:
    """List a bucket, or any folder of TSV files."""
    _write_or_show(list_numbered_objects(_open_object_store(spark, args.bucket)), args)


def read_objects(spark: SparkSession, args: Namespace) -> None:
    """Read a bucket, or any folder of TSV files, into typed rows."""
    _write_or_show(good_records(_open_object_store(spark, args.bucket)), args)


def download(spark: SparkSession, args: Namespace) -> None:
    """Copy one object into a new local file, however many files it is stored in."""
    _open_object_store(spark, args.bucket).download_here(args.object_name, args.file)


def download_objects(spark: SparkSession, args: Namespace) -> None:
    """Copy all objects, or one, to a whole file each in a shared folder, and list what arrived."""
    _write_or_show(
        _open_object_store(spark, args.bucket).download(
            args.destination, args.object_name
        ),
        args,
    )


def expired_files(spark: SparkSession, args: Namespace) -> None:
    """List the files of a bucket that belong to no object any more, for its owner to remove."""
    _write_or_show(Bucket(spark, args.bucket).expired_files(), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, or rehearse a job, on a snapshot of the tables."""
    _write_or_show(QUERIES[args.name](spark, args.folder), args)
