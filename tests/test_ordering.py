"""Tests that row numbers and running aggregates are exact when a group spans many partitions."""

from collections import Counter
from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from peerlake.operators.ordering import (
    with_preceding_aggregates,
    with_global_row_number,
)
from peerlake.operators.rows import repeat_rows
from tests.support import collect_multiset, collect_dict, frame


def test_global_row_numbers_have_no_gaps_and_copies_are_consecutive(spark, many_tasks):
    rng = Random(1)
    rows = [(key, rng.randint(1, 3)) for key in rng.sample(range(10_000), 500)]
    input_df = frame(spark, rows, "key long, copies long")
    numbered_df = with_global_row_number(
        input_df, [desc("key")], "position", first=0, copies=col("copies")
    )
    expected = [
        key for key, copies in sorted(rows, reverse=True) for _ in range(copies)
    ]
    assert collect_dict(numbered_df, "position", "key") == dict(enumerate(expected))


def test_preceding_aggregates_match_window_functions(spark, many_tasks):
    rng = Random(2)
    rows = [
        (rng.choice([0, 0, 0, n % 40]), n, rng.choice([None, rng.randint(-99, 99)]))
        for n in range(600)
    ]
    input_df = frame(spark, rows, "team long, turn long, value long")
    aggregates = {"total": F.sum, "least": F.min, "greatest": F.max}
    preceding_window = (
        Window.partitionBy("team")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = input_df.select(
        "*",
        *[f("value").over(preceding_window).alias(n) for n, f in aggregates.items()],
    )
    aggregate_specs = {
        name: (function, col("value")) for name, function in aggregates.items()
    }
    assert collect_multiset(
        with_preceding_aggregates(input_df, ["team"], ["turn"], **aggregate_specs)
    ) == collect_multiset(expected_df)


def test_repeat_rows_handles_zero_and_large_counts(spark):
    counts = [0, 1, 4096, 4097, 10_000]
    repeated_df = repeat_rows(frame(spark, [(n,) for n in counts], "n long"), col("n"))
    assert collect_multiset(repeated_df) == Counter({(n,): n for n in counts})
