"""Window functions over orderings and groups too large for one task.

Both operators range-partition the rows, compute within each partition, and then combine that with
the totals of preceding partitions. Only one summary per partition is collected or broadcast, so
that cost is bounded by the number of shuffle partitions, not the data size. The partitions are
staged first, which keeps their boundaries fixed if an executor is lost.
"""

import json
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from peerlake.operators.rows import repeat_rows
from peerlake.workspace import Workspace

# monotonically_increasing_id() stores the row number in these low bits, and the partition id above.
_ROW_BITS = 33

Aggregate = Callable[[Column | str], Column]

# Functions that merge two partial aggregates. Null means "no rows".
_COMBINERS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


def range_bucket_index(value: Column, bounds: list[int]) -> Column:
    """Return the zero-based bucket index of a value, given inclusive upper ``bounds``."""
    return sum(((value > bound).cast("int") for bound in bounds), lit(0))


def with_global_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    output_col: str,
    *,
    first: int = 1,
    copies: Column | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``. The ordering must have no ties.

    If ``copies`` is given, rows are repeated that many times after the sort, then numbered.
    """
    workspace = workspace or Workspace(df.sparkSession)
    ordered = df.orderBy(*order_by)
    if copies is not None:
        ordered = repeat_rows(ordered, copies)
    tagged = workspace.stage(ordered.withColumn("_tag", monotonically_increasing_id()))
    partition_id = shiftright("_tag", _ROW_BITS).cast("int")
    local_index = col("_tag").bitwiseAND((1 << _ROW_BITS) - 1)

    sizes = dict(tagged.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    return tagged.select(
        *df.columns, (partition_offset + local_index).alias(output_col)
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column | str],
    workspace: Workspace | None = None,
    **aggregates: tuple[Aggregate, Column],
) -> DataFrame:
    """Add an aggregate over the preceding rows for each ``name=(F.sum | F.min | F.max, value)``.

    Preceding rows are those in the same group that sort earlier by ``order_by``; if there are
    none, the result is null. Group keys must not be null.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_block", spark_partition_id()
    )
    partitioned = (workspace or Workspace(df.sparkSession)).stage(partitioned)
    partition_keys = [*group_by, "_block"]

    def preceding_window(partition_by: list[str], *sort_cols: Column | str):
        window_spec = Window.partitionBy(*partition_by).orderBy(*sort_cols)
        return window_spec.rowsBetween(Window.unboundedPreceding, -1)

    prior_partitions = preceding_window(group_by, "_block")
    prior_rows = preceding_window(partition_keys, *order_by)
    total_cols, prefix_cols, result_cols = [], [], []
    for name, (agg_func, value) in aggregates.items():
        total_cols.append(agg_func(value).alias(name))
        prefix_cols.append(agg_func(name).over(prior_partitions).alias(name))
        local_agg = agg_func(value).over(prior_rows)
        result_cols.append(_COMBINERS[agg_func](col(name), local_agg).alias(name))

    # At most one group spans each partition boundary, so this has at most one row per partition.
    prefix_totals = (
        partitioned.groupBy(*partition_keys)
        .agg(*total_cols)
        .select(
            *partition_keys,
            *prefix_cols,
            count("*").over(prior_partitions).alias("_blocks_before"),
        )
        .filter("_blocks_before > 0")
    )
    return partitioned.join(broadcast(prefix_totals), partition_keys, "left").select(
        *df.columns, *result_cols
    )
