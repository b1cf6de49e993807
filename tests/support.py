"""Helpers for building small inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peerlake.schemas import (
    BUCKET_OBJECTS,
    COMMENT_LABELS,
    SOURCE_SCHEMAS,
    SYNC_STATE,
    WAREHOUSE,
)
from peerlake.sources.review_data import Sources

SNAPSHOT_SCHEMAS = SOURCE_SCHEMAS | {
    "warehouse_comments": WAREHOUSE.schema,
    "course_sync_state": SYNC_STATE.schema,
    "bucket_objects": BUCKET_OBJECTS,
    "comment_labels": COMMENT_LABELS,
}


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_sources(spark: SparkSession, **tables: list[tuple]) -> Sources:
    """Build Sources from the given rows. Omitted tables are empty."""
    return Sources(
        lambda name: frame(spark, tables.get(name, []), SOURCE_SCHEMAS[name])
    )


def write_snapshot(folder: Path, **tables: list[tuple]) -> str:
    """Write a snapshot with the given rows. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SNAPSHOT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def files_written(folder: Path) -> Iterator[set[Path]]:
    """Yield a set that is populated on exit with the Parquet part files added under the folder."""
    existing_files = set(folder.rglob("part-*.parquet"))
    new_files = set()
    yield new_files
    new_files |= set(folder.rglob("part-*.parquet")) - existing_files


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in SNAPSHOT_SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset, ignoring order and counting duplicates."""
    return Counter(collect_tuples(df))


def collect_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    return dict(collect_tuples(df.select(key_column, value_column)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a relative tolerance."""
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns_sql = ", ".join(
        f'"{name}"' for name in actual.column_names if name not in float_columns
    )
    connection = duckdb.connect()
    connection.register("found", actual)
    connection.register("expected", expected)

    def sample_unmatched_rows(left_table: str, right_table: str) -> list[dict]:
        diff_sql = f"SELECT {exact_columns_sql} FROM {left_table} EXCEPT ALL SELECT {exact_columns_sql} FROM {right_table} LIMIT 3"
        return connection.sql(diff_sql).to_arrow_table().to_pylist()

    unexpected = sample_unmatched_rows("found", "expected")
    missing = sample_unmatched_rows("expected", "found")
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}; missing: {missing}"
    for name in float_columns:
        actual_values, expected_values = (
            connection.sql(
                f"SELECT {name} FROM {table} ORDER BY {exact_columns_sql}"
            ).to_arrow_table()[0]
            for table in ("found", "expected")
        )
        np.testing.assert_allclose(
            actual_values.to_numpy(), expected_values.to_numpy(), rtol=1e-9
        )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    assert_same_rows(df.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table())


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include the column."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        count = sum(count_in_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            count += node.metrics().apply("shuffleRecordsWritten").value()
        return count

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )
