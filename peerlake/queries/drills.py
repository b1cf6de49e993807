"""Recovery drills: inject a target failure mid-sync and report the result of the next run."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, raise_error, struct, when

from peerlake.operators.compare import stored_totals, with_stored_rows
from peerlake.operators.extract import (
    CachedExtractor,
    TableExtractor,
    build_reusable_extractor,
)
from peerlake.operators.state import UNCHANGED, get_current_state, plan_sync
from peerlake.operators.window import CourseWindow
from peerlake.plans.sync import run_sync
from peerlake.plans.targets import Targets
from peerlake.queries.snapshot import AS_OF, RUN_TIME, Snapshot
from peerlake.schemas import SYNC_STATE, WAREHOUSE
from peerlake.sources.tables import ParquetTable
from peerlake.workspace import Workspace


class InjectedFailure(Exception):
    """Raised by a recovery drill to simulate a failure."""


class UnwritableState(ParquetTable):
    """A state table that allows reads but raises ``InjectedFailure`` on overwrite."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, SYNC_STATE)

    def overwrite(self, df: DataFrame) -> None:
        raise InjectedFailure(f"{self.location} cannot be written")


class FailingWarehouse(ParquetTable):
    """A warehouse table that fails any load containing the given course."""

    def __init__(self, spark: SparkSession, location: str, course_id: int | None):
        super().__init__(spark, location, WAREHOUSE)
        self.course_id = course_id

    def replace(self, keys: DataFrame, df: DataFrame) -> None:
        error_expr = raise_error(f"the warehouse refuses course {self.course_id}")
        course_id = col("course_id")
        checked_id = when(course_id == self.course_id, error_expr).otherwise(course_id)
        super().replace(keys.withColumn("course_id", checked_id), df)

    def delete(self, keys: DataFrame) -> None:
        super().replace(keys, self.no_rows())


def warehouse_sync_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a sync between its data and state writes, restart it, and summarise both targets."""
    snapshot = Snapshot(spark, folder)
    extractor = TableExtractor(snapshot.checked_sources)
    warehouse = snapshot.copy_warehouse()
    state = snapshot.copy_state()

    with suppress(InjectedFailure):
        failing_targets = Targets(warehouse, UnwritableState(spark, state.location))
        run_sync(extractor, failing_targets, AS_OF, run_time=RUN_TIME)
    targets = Targets.in_folders(spark, warehouse.location, state.location)
    run_sync(extractor, targets, AS_OF, run_time=RUN_TIME)

    totals = stored_totals(targets.warehouse.read())
    joined = totals.join(
        get_current_state(targets.state.read()), "course_id", "full"
    ).fillna(0)
    return joined.select(
        *totals.columns,
        "recorded.comment_count",
        "recorded.course_upload_time",
        "recorded.is_predicted",
    )


def warehouse_sync_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run two syncs: the first fails to load its largest course and the second retries it."""
    snapshot = Snapshot(spark, folder)
    sources = snapshot.checked_sources
    targets = snapshot.copy_targets()
    window = CourseWindow(AS_OF)
    with Workspace(spark) as workspace:
        extractor = build_reusable_extractor(sources, window, workspace)
        plan = plan_sync(extractor, window, snapshot.state)
        pending = workspace.stage(plan.filter(col("action") != UNCHANGED))
        largest_course = min_by("course_id", struct(-col("comment_count"), "course_id"))
        failing_course_id = pending.agg(largest_course).first()[0]
        # An unchanged course keeps its state row, so neither run loads it.
        extractor = CachedExtractor(extractor, pending, workspace)

        failing_warehouse = FailingWarehouse(
            spark, targets.warehouse.location, failing_course_id
        )
        first_run = run_sync(
            extractor,
            Targets(failing_warehouse, targets.state),
            AS_OF,
            run_time=RUN_TIME,
        )
        second_run = run_sync(extractor, targets, AS_OF, run_time=RUN_TIME)

    # The second plan contains the state written by the first run.
    second_plan = second_run.plan.selectExpr(
        "course_id", "recorded IS NOT NULL AS recorded", "action AS second_action"
    )
    actions = first_run.plan.selectExpr("course_id", "action AS first_action").join(
        second_plan, "course_id"
    )
    return with_stored_rows(actions, targets.warehouse.read())
