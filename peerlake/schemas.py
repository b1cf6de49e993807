"""Schema definitions for all source and target tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
FLAG = BooleanType()
DOUBLE = DoubleType()
# Sources may use TIMESTAMP instead of TIMESTAMP_NTZ. Those values are read as UTC times.
INSTANT = TimestampType()


def struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """A stored table's schema and optional partition key, which must be a non-null id column."""

    schema: StructType
    key: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SOURCE_SCHEMAS = {
    "canvas_courses": struct(id=LONG, name=TEXT),
    "canvas_assignments": struct(
        id=LONG,
        course_id=LONG,
        title=TEXT,
        due_date_utc=TIME,
        is_peer_review_assignment=INT,
    ),
    "canvas_students": struct(id=LONG, sortable_name=TEXT),
    "canvas_submissions": struct(id=LONG, assignment_id=LONG, author_id=LONG),
    "peer_reviews": struct(id=LONG, submission_id=LONG, student_id=LONG),
    "peer_review_comments": struct(
        id=LONG,
        peer_review_id=LONG,
        criterion_id=LONG,
        comment=TEXT,
        commented_at_utc=TIME,
    ),
    "rubrics": struct(id=LONG, reviewed_assignment_id=LONG),
    "criteria": struct(id=LONG, description=TEXT),
}

WAREHOUSE = TableSpec(
    struct(
        course=TEXT,
        course_id=LONG,
        prompt=TEXT,
        prompt_id=LONG,
        author=TEXT,
        author_id=LONG,
        reviewer=TEXT,
        reviewer_id=LONG,
        criterion=TEXT,
        criterion_id=LONG,
        comment=TEXT,
        comment_id=LONG,
        comment_time_utc=TIME,
    ),
    key="course_id",
)

SYNC_STATE = TableSpec(
    struct(
        course_id=LONG,
        course=TEXT,
        comment_count=LONG,
        course_upload_time=TEXT,
        is_predicted=FLAG,
    )
)

BUCKET_OBJECTS = struct(
    object_name=TEXT, content_type=TEXT, updated_at_utc=TIME, content=TEXT
)

COMMENT_LABELS = struct(comment_id=LONG, coder=TEXT, feedback_level=INT)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(*null_columns)


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    """Return whether the actual type can be read as the expected type without loss."""
    integer_types = [ByteType(), ShortType(), INT, LONG]
    if actual in integer_types and expected in integer_types:
        return integer_types.index(actual) <= integer_types.index(expected)
    return actual == expected or (actual, expected) == (INSTANT, TIME)


def find_schema_mismatches(
    table: str, actual: StructType, expected: StructType
) -> list[str]:
    """Return a message for each missing or incompatible column. Extra columns are allowed."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    mismatches = []
    for field in expected:
        if field.name not in actual_types:
            mismatches.append(f"column {table}.{field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            mismatches.append(
                f"column {table}.{field.name} is {actual_types[field.name].simpleString()},"
                f" not {field.dataType.simpleString()}"
            )
    return mismatches
