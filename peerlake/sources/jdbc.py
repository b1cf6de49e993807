"""JDBC sources and targets for relational databases and SQL warehouses."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from peerlake.errors import PreflightError
from peerlake.functions.times import to_naive_utc
from peerlake.operators.extract import StagedReviews, TableExtractor
from peerlake.schemas import INSTANT, SOURCE_SCHEMAS, TableSpec, no_rows, struct
from peerlake.sources.review_data import Sources, validate_source_schemas
from peerlake.sources.tables import Table
from peerlake.workspace import Workspace

log = logging.getLogger(__name__)

# Copy each table before those it references, so concurrent inserts leave no dangling foreign keys.
SNAPSHOT_ORDER = (
    "peer_review_comments",
    "peer_reviews",
    "canvas_submissions",
    "rubrics",
    "canvas_assignments",
    "canvas_courses",
    "canvas_students",
    "criteria",
)


def _normalise_column_name(column: str) -> str:
    return column.replace("_", "").lower()


def _resolve_read_type(stored_type: DataType, declared_type: DataType) -> DataType:
    """Return the declared type if both types are integer-like, otherwise the stored type.

    Databases store integers and booleans in many types, all of which can be cast.
    """

    def is_integral(data_type: DataType) -> bool:
        is_integer_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
        return is_integer_decimal or isinstance(data_type, IntegralType | BooleanType)

    return (
        declared_type
        if is_integral(stored_type) and is_integral(declared_type)
        else stored_type
    )


class Database:
    """A JDBC endpoint. ``properties`` are Spark's JDBC options, such as user and password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        *,
        max_connections: int = 32,
        ids_per_connection: int = 50_000,
    ):
        self.spark, self.url = spark, url
        self.properties = dict(properties or {})
        self.max_connections = max_connections
        self.ids_per_connection = ids_per_connection
        try:
            with self._connect() as connection:
                self._quote = (
                    connection.getMetaData().getIdentifierQuoteString().strip()
                )
        except Py4JJavaError as error:
            url_prefix = ":".join(url.split(":")[:2])
            raise PreflightError(
                f"cannot connect to the {url_prefix} database"
            ) from error

    @contextmanager
    def _connect(self):
        jvm = self.spark._jvm
        options = {**self.properties, "url": self.url, "dbtable": "unused"}
        # Spark's connection factory also finds JDBC drivers that were added with --jars.
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(options)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            yield connection
        finally:
            connection.close()

    def quoted(self, column: str) -> str:
        return f"{self._quote}{column}{self._quote}"

    def execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def numbers(self, table: str, *aggregates: str) -> list[int]:
        """Compute whole-table aggregates in the database. Null is returned as 0."""
        with self._connect() as connection:
            query = f"SELECT {', '.join(aggregates)} FROM {table}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [result.getLong(index + 1) for index in range(len(aggregates))]

    def describe(self, table: str, schema: StructType) -> StructType | None:
        """Return the read schema of the declared columns that exist, or None if the table is missing.

        A column uses its declared type if the stored type is compatible, otherwise its stored type.
        """
        try:
            fields = self.stored_fields(table, schema)
        except (Py4JJavaError, PySparkException):
            # Reconnect so that a connection failure raises instead of looking like a missing table.
            with self._connect():
                return None
        types = {
            n: _resolve_read_type(field.dataType, schema[n].dataType)
            for n, field in fields.items()
        }
        return struct(**types)

    def stored_fields(self, table: str, schema: StructType) -> dict[str, StructField]:
        """Map each declared column to its database field, such as ``course_id`` to ``CourseID``."""
        fields = {
            _normalise_column_name(field.name): field
            for field in self._load(table).schema
        }
        return {
            name: fields[_normalise_column_name(name)]
            for name in schema.names
            if _normalise_column_name(name) in fields
        }

    def read(self, table: str, schema: StructType, key: str | None) -> DataFrame:
        """Read the declared columns over parallel connections, range-partitioned by ``key``."""
        db_columns = {
            name: field.name
            for name, field in self.stored_fields(table, schema).items()
        }
        partition_options = {}
        if key:
            column = self.quoted(db_columns[key])
            min_key, max_key = self.numbers(table, f"MIN({column})", f"MAX({column})")
            num_partitions = (max_key - min_key) // self.ids_per_connection + 1
            partition_options = {
                "partitionColumn": db_columns[key],
                "lowerBound": min_key,
                "upperBound": max_key,
                "numPartitions": min(num_partitions, self.max_connections),
            }
        df = self._load(table, **partition_options)
        timestamp_columns = [
            field.name for field in df.schema if field.dataType == INSTANT
        ]
        df = df.withColumns(
            {name: to_naive_utc(df[name]) for name in timestamp_columns}
        )
        return df.select(
            *[df[db_columns[f.name]].cast(f.dataType).alias(f.name) for f in schema]
        )

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.max_connections)
        writer.jdbc(self.url, table, mode, self.properties)

    def _load(self, table: str, **partition_options) -> DataFrame:
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=10_000, **partition_options
        )
        return reader.jdbc(self.url, table, properties=self.properties)


def jdbc_sources(
    database: Database, workspace: Workspace, *, with_text: bool = True
) -> Sources:
    """Validate the eight source tables and snapshot them into the workspace.

    The database serves eight table scans and no joins, and every step of a run sees the same
    rows despite concurrent writes by students. Unless ``with_text`` is set, all comments are null.
    """

    def snapshot_table(name: str) -> DataFrame:
        df = database.read(name, SOURCE_SCHEMAS[name], "id")
        if "comment" in df.columns and not with_text:
            df = df.withColumn("comment", lit(None).cast("string"))
        return workspace.stage(df)

    validate_source_schemas(
        database.spark, lambda name: database.describe(name, SOURCE_SCHEMAS[name])
    )
    return Sources({name: snapshot_table(name) for name in SNAPSHOT_ORDER}.__getitem__)


class DatabaseExtractor(TableExtractor):
    """The built-in extractor for a live database, which fetches as little text as possible.

    Course counts come from a snapshot without comment text. Text is then fetched only for the
    range of reviews that will be loaded, and kept only for the comments in the snapshot.
    """

    def __init__(self, database: Database, workspace: Workspace):
        super().__init__(jdbc_sources(database, workspace, with_text=False))
        self._live = Sources(
            lambda name: database.read(name, SOURCE_SCHEMAS[name], "id")
        )

    def comments(self, courses_df: DataFrame, workspace: Workspace) -> DataFrame:
        join_keys = ["comment_id", "review_id"]
        comments_df = self._live.comments.join(
            self.sources.comments, join_keys, "left_semi"
        )
        return StagedReviews(self.sources, courses_df, workspace).flatten(comments_df)


class JdbcTable(Table):
    """A database table. Executors load staging tables, which are applied in one transaction."""

    STAGING_ATTEMPTS = 3

    def __init__(self, database: Database, name: str, spec: TableSpec):
        super().__init__(database.spark, name, spec)
        self.database = database

    def exists(self) -> bool:
        return self.stored_schema() is not None

    def stored_schema(self) -> StructType | None:
        return self.database.describe(self.location, self.spec.schema)

    def create(self, df: DataFrame | None = None) -> Self:
        if self.exists():
            raise PreflightError(f"table {self.location} already exists")
        self.database.write(self.no_rows(), self.location, "errorifexists")
        if df is not None:
            self.append(df)
        return self

    def read(self) -> DataFrame:
        return self.database.read(self.location, self.spec.schema, self.spec.key)

    def append(self, df: DataFrame) -> None:
        with self._staged(self._typed(df)) as staging_table:
            self.database.execute(self._insert_from(staging_table))

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        db_columns = self._own_columns()
        quote = self.database.quoted
        join_condition = " AND ".join(
            f"k.{quote(n)} = {self.location}.{db_columns[n]}" for n in keys_df.columns
        )
        with self._staged(keys_df) as keys_table, self._staged(
            self._typed(df)
        ) as staging_table:
            exists_clause = (
                f"EXISTS (SELECT 1 FROM {keys_table} k WHERE {join_condition})"
            )
            delete_sql = f"DELETE FROM {self.location} WHERE {exists_clause}"
            self.database.execute(delete_sql, self._insert_from(staging_table))

    def overwrite(self, df: DataFrame) -> None:
        if not self.exists():
            self.create(df)
            return
        with self._staged(self._typed(df)) as staging_table:
            delete_sql = f"DELETE FROM {self.location} WHERE 1 = 1"
            self.database.execute(delete_sql, self._insert_from(staging_table))

    def sibling(self, suffix: str, spec: TableSpec) -> "JdbcTable":
        return JdbcTable(self.database, f"{self.location}_{suffix}", spec)

    def _own_columns(self) -> dict[str, str]:
        """Map each declared column to its quoted name in the database."""
        fields = self.database.stored_fields(self.location, self.spec.schema)
        return {
            name: self.database.quoted(fields[name].name) for name in self.spec.columns
        }

    def _insert_from(self, staging_table: str) -> str:
        db_columns = self._own_columns()
        insert_list = ", ".join(db_columns.values())
        select_list = ", ".join(map(self.database.quoted, db_columns))
        return f"INSERT INTO {self.location} ({insert_list}) SELECT {select_list} FROM {staging_table}"

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Load the rows into a new staging table, yield its name and drop it on exit."""
        name = f"{self.location}_stage_{uuid.uuid4().hex[:12]}"
        self.database.write(no_rows(self.spark, df.schema), name, "errorifexists")
        try:
            self._fill(name, df)
            yield name
        finally:
            self.database.execute(f"DROP TABLE {name}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load the staging table, retrying if the row count does not match.

        Losing an executor just after its commit causes duplicate rows, which the count detects.
        """
        with Workspace(self.spark) as workspace:
            df, metrics = workspace.stage_and_measure(df, count=count("*"))
            for _ in range(self.STAGING_ATTEMPTS):
                self.database.write(df, staging_table, "append")
                if self.database.numbers(staging_table, "COUNT(*)") == [
                    metrics["count"]
                ]:
                    return
                log.warning(
                    "a retried task repeated rows in %s; filling it again",
                    staging_table,
                )
                self.database.execute(f"DELETE FROM {staging_table} WHERE 1 = 1")
        raise RuntimeError(f"could not stage the rows for {self.location} exactly once")
