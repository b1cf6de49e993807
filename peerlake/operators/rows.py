"""Skew-tolerant joins and row replication."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

MOST_BROADCAST_KEYS = 500_000
_COPIES_PER_CHUNK = 4096
# Maximum Bloom filter size in 64-bit words. Gives about 5% false positives with ten million keys.
_FILTER_WORDS = 1 << 20


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join many rows per key to a summary that was grouped or joined by the same key.

    Adaptive query execution splits a skewed key across tasks only if both sides of the join come
    directly from a shuffle. A summary is already partitioned by the join key and would not be
    shuffled again, so it is rebalanced first.
    """
    return df.join(summary.hint("rebalance"), on, how)


def join_ids(df: DataFrame, ids: DataFrame, on: str, how: str) -> DataFrame:
    """Like ``join_summary``, but broadcast the id table if it is small, to avoid a shuffle."""
    if ids.count() <= MOST_BROADCAST_KEYS:
        return df.join(broadcast(ids), on, how)
    return join_summary(df, ids, on, how)


def filter_by_courses(df: DataFrame, courses: DataFrame) -> DataFrame:
    """Return the rows whose ``course_id`` is in ``courses``."""
    return join_summary(df, courses.select("course_id"), "course_id", "left_semi")


def possible_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return every row that matches a row of ``keys`` on its columns, plus some false positives.

    The keys are broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled. Follow
    this with an exact join.
    """
    keys = keys.select(
        *[col(name).cast(df.schema[name].dataType) for name in keys.columns]
    )
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48, 56)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions
    ]
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join against the id table ``keys``, avoiding a full-row shuffle of matching rows."""
    join_cols = keys.columns
    if keys.count() <= MOST_BROADCAST_KEYS:
        return df.join(broadcast(keys), join_cols, "left_anti")
    unmatched_keys = join_summary(df.select(*join_cols), keys, join_cols, "left_anti")
    return join_summary(
        possible_matches(df, unmatched_keys), keys, join_cols, "left_anti"
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in chunks to avoid building large arrays."""
    chunk_starts = sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK))
    chunk_size = least(copies - col("_start"), lit(_COPIES_PER_CHUNK)).cast("int")
    return (
        df.withColumn("_start", explode(when(copies > 0, chunk_starts)))
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop("_start", "_copy")
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which aggregates ignore, so a cube of empty input has a total."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def with_pushdown_barrier(*columns: Column) -> Column:
    """Block predicate pushdown so that later filters do not re-evaluate expensive columns."""
    return inline(array(struct(*columns)))
