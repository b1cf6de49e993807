"""Readers for the eight source tables, with columns aliased to consistent join key names."""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlake import files
from peerlake.errors import PreflightError
from peerlake.schemas import SOURCE_SCHEMAS, find_schema_mismatches
from peerlake.session import run_concurrently, scale_shuffle_partitions


class Sources:
    """Lazily loads each source table through ``loader``, which returns it in its declared schema.

    IDs are unique and non-null. All other columns are nullable, and any foreign key may be orphaned.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self.table = cache(loader)

    @cached_property
    def courses(self) -> DataFrame:
        return self.table("canvas_courses").selectExpr(
            "id AS course_id", "name AS course"
        )

    @cached_property
    def assignments(self) -> DataFrame:
        return self.table("canvas_assignments").selectExpr(
            "id AS prompt_id",
            "course_id",
            "title AS prompt",
            "due_date_utc AS due_utc",
            "is_peer_review_assignment = 1 AS is_deadline",
        )

    @cached_property
    def students(self) -> DataFrame:
        return self.table("canvas_students").selectExpr(
            "id AS student_id", "sortable_name AS student"
        )

    @cached_property
    def submissions(self) -> DataFrame:
        return self.table("canvas_submissions").selectExpr(
            "id AS submission_id", "assignment_id AS prompt_id", "author_id"
        )

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("peer_reviews").selectExpr(
            "id AS review_id", "submission_id", "student_id AS reviewer_id"
        )

    @cached_property
    def comments(self) -> DataFrame:
        return self.table("peer_review_comments").selectExpr(
            "id AS comment_id",
            "peer_review_id AS review_id",
            "criterion_id",
            "comment",
            "commented_at_utc AS comment_time_utc",
        )

    @cached_property
    def rubrics(self) -> DataFrame:
        return self.table("rubrics").selectExpr("reviewed_assignment_id AS prompt_id")

    @cached_property
    def criteria(self) -> DataFrame:
        return self.table("criteria").selectExpr(
            "id AS criterion_id", "description AS criterion"
        )

    def with_tables(self, **overrides: DataFrame) -> "Sources":
        """Return a copy with some tables overridden, for example by streaming DataFrames."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )


def validate_source_schemas(
    spark: SparkSession, get_schema: Callable[[str], StructType | None]
) -> None:
    """Raise a single error listing any missing tables and missing or mistyped columns.

    ``get_schema`` returns a table's actual schema, or None if the table does not exist.
    """
    actual_schemas = run_concurrently(
        spark, *[partial(get_schema, name) for name in SOURCE_SCHEMAS]
    )
    errors = []
    for (name, expected), actual in zip(
        SOURCE_SCHEMAS.items(), actual_schemas, strict=True
    ):
        if actual is None:
            errors.append(f"table {name} is missing")
        else:
            errors += find_schema_mismatches(name, actual, expected)
    if errors:
        raise PreflightError("the sources cannot be used: " + "; ".join(errors))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with ``schema`` and scale shuffle partitions to its size."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(schema).parquet(path)
    scale_shuffle_partitions(spark, files.size(spark, path))
    return df


def parquet_sources(spark: SparkSession, folder: str, *, check: bool = True) -> Sources:
    """Return ``Sources`` that read from ``<folder>/<table>.parquet``.

    Missing Parquet columns are read as null, which a sync would interpret as deleted comments.
    Only reports should therefore skip schema validation with ``check=False``.
    """

    def get_schema(name: str) -> StructType | None:
        try:
            return spark.read.parquet(f"{folder}/{name}.parquet").schema
        except AnalysisException:
            return None

    if check:
        validate_source_schemas(spark, get_schema)
    return Sources(lambda name: read_table(spark, folder, name, SOURCE_SCHEMAS[name]))
