"""Range partitioning of a stored table by its key. Each key range is called a block."""

import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    get,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    raise_error,
    try_element_at,
    when,
    xxhash64,
)

from peerlake.operators.rows import repeat_rows

# Each partition is named after its lower bound, so the folder names fully describe the layout.
BLOCK_COLUMN = "keys_from"
MIN_KEY = -(1 << 63)
# Once this limit is reached, blocks grow instead of being split.
MAX_BLOCKS = 16_384
_QUANTILES_PER_BLOCK = 4
_UNITS_PER_BLOCK = 64
_BLOCKS_PER_SHARD = 4


def folder_of(start: int) -> str:
    return f"{BLOCK_COLUMN}={start}"


@dataclass(frozen=True)
class BlockLayout:
    """Ranges of ``key`` with lower bounds ``starts``. A table without a key is a single block.

    A key cannot span blocks. ``hot`` maps each hot key, which gets a dedicated block, to the number
    of regular blocks its rows would fill.
    """

    key: str | None
    starts: tuple[int, ...] = (MIN_KEY,)
    hot: dict[int, int] = field(default_factory=dict)

    @classmethod
    def of_folders(cls, key: str | None, folders: Iterable[str]) -> Self:
        return cls(key).cut_at(int(folder.partition("=")[2]) for folder in folders)

    @property
    def room(self) -> int:
        """The maximum number of ranges that the next split may create."""
        return (MAX_BLOCKS - len(self.starts)) // 4

    def cut_at(self, starts: Iterable[int]) -> Self:
        return replace(self, starts=tuple(sorted({*self.starts, *starts} - {-MIN_KEY})))

    def with_hot(self, hot_keys: dict[int, int]) -> Self:
        return replace(self, hot=self.hot | hot_keys)

    def cut_evenly(self, df: DataFrame, num_ranges: int) -> Self:
        """Add boundaries that split the rows into equal ranges, isolating keys that fill a range."""
        num_quantiles = num_ranges * _QUANTILES_PER_BLOCK
        fractions = _array_literal(
            [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
        )
        quantiles = (
            df.agg(percentile_approx(self.key, fractions, 10 * num_quantiles)).first()[
                0
            ]
            or []
        )
        blocks_per_key = {
            key: count // _QUANTILES_PER_BLOCK
            for key, count in Counter(quantiles).items()
        }
        hot_keys = {key: blocks for key, blocks in blocks_per_key.items() if blocks}
        boundaries = quantiles[_QUANTILES_PER_BLOCK::_QUANTILES_PER_BLOCK]
        return self.cut_at(
            [*boundaries, *hot_keys, *(key + 1 for key in hot_keys)]
        ).with_hot(hot_keys)

    def cut_for(
        self, counts_df: DataFrame, block_starts: list[int], block_rows: int
    ) -> Self:
        """Split any of the given blocks whose total ``rows`` exceeds twice ``block_rows``."""
        counts_df = counts_df.withColumn(BLOCK_COLUMN, self.start())
        rows_by_block = dict(counts_df.groupBy(BLOCK_COLUMN).sum("rows").collect())
        oversized = [
            start
            for start in block_starts
            if rows_by_block.get(start, 0) > 2 * block_rows
        ]
        total_rows = sum(map(rows_by_block.get, oversized))
        if (num_ranges := min(total_rows // block_rows, self.room)) < 2:
            return self
        # Weight each key in units of rows. Round up or down by hash so small keys contribute too.
        unit_rows = max(total_rows // (num_ranges * _UNITS_PER_BLOCK), 1)
        weight = expr(
            f"(`rows` + pmod(xxhash64({self.key}), {unit_rows})) div {unit_rows}"
        )
        oversized_df = counts_df.filter(
            array_contains(_array_literal(oversized, "bigint"), col(BLOCK_COLUMN))
        )
        return self.cut_evenly(repeat_rows(oversized_df, weight), num_ranges)

    def start(self, allowed_starts: list[int] | None = None) -> Column:
        """Return each row's block start. The job fails if it is outside ``allowed_starts``."""
        if len(self.starts) == 1:
            return lit(MIN_KEY)
        starts = _array_literal(self.starts, "bigint")

        def binary_search_step(idx: Column, step: Column) -> Column:
            return when(get(starts, idx + step) <= col(self.key), idx + step).otherwise(
                idx
            )

        step_sizes = [
            1 << power for power in reversed(range(len(self.starts).bit_length()))
        ]
        block_index = aggregate(
            _array_literal(step_sizes, "int"), lit(0), binary_search_step
        )
        if allowed_starts is None:
            return starts[block_index]
        allowed_starts = set(allowed_starts)
        allowed = _array_literal(
            [start if start in allowed_starts else None for start in self.starts],
            "bigint",
        )
        unmatched_error = raise_error(
            "a new row matches none of the keys being replaced"
        )
        return coalesce(allowed[block_index], unmatched_error)

    def shard(self, columns: list[str]) -> Column:
        """Return a salt that splits a hot key's rows into shards of a few blocks; 0 for other keys."""
        shards = {key: blocks // _BLOCKS_PER_SHARD for key, blocks in self.hot.items()}
        shards = {key: count for key, count in shards.items() if count > 1}
        if not shards:
            return lit(0)
        keys, counts = (
            _array_literal(values, "bigint")
            for values in zip(*shards.items(), strict=True)
        )
        count = try_element_at(map_from_arrays(keys, counts), col(self.key))
        return when(count.isNotNull(), pmod(xxhash64(*columns), count)).otherwise(0)

    def holding(self, keys_df: DataFrame) -> list[int]:
        """Return the starts of the blocks that contain the given keys."""
        return (
            keys_df.agg(collect_set(self.start())).first()[0] if self.key else [MIN_KEY]
        )


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
