"""Arrow UDF helpers that process batches in slices of about 1 MiB or less."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Limits memory use: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 1 << 20


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices, each at most ``SLICE_BYTES`` or a single oversized value."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from iter_slices(values[: len(values) // 2])
        yield from iter_slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def apply_batch_udf(
    func: Callable[..., Sequence], result_ddl: str, *columns: Column
) -> Column:
    """Apply ``func`` as a vectorised UDF.

    ``func`` takes one Arrow array per column and returns one value of type ``result_ddl`` per row.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.array(func(*batch_slice.flatten()), arrow_type)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    batch_udf = arrow_udf(run, result_type).asNondeterministic()
    return batch_udf(
        struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])
    )


def apply_row_udf(func: Callable, result_ddl: str, *columns: Column) -> Column:
    """Apply ``func`` to each row's Python values, returning a column of type ``result_ddl``."""

    def map_rows(*arrays: pa.Array) -> list:
        return list(map(func, *(array.to_pylist() for array in arrays)))

    return apply_batch_udf(map_rows, result_ddl, *columns)
