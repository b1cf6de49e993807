"""Build a distributed suffix array with longest common prefixes (LCP), using only DataFrames.

Prefix doubling ranks substrings of 2, 4, 8, ... symbols: each is represented by the ranks of its
two halves, and sorting the distinct pairs gives the next ranks. A suffix's sort key holds its first
symbol and the ranks of the following 1, 2, 4, ... symbols. A sequence exits the loop as soon as its
keys cover it, so a few long sequences do not force extra iterations on the rest.

Pairs are deduplicated before sorting, and suffixes are sorted with position as a tie-breaker. This
avoids skew: the occurrences of a frequent substring never have to fit into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    zip_with,
)

from peerlake.operators.ordering import (
    with_preceding_aggregates,
    with_global_row_number,
)
from peerlake.operators.rows import join_summary
from peerlake.workspace import Workspace

# Rank of the empty substring past the end of a sequence.
_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each suffix's ``position``, zero-based ``rank`` and ``lcp`` with its predecessor.

    ``symbols`` has a non-negative ``symbol`` at each unique ``position``. A sequence occupies the
    range [``start``, ``end``), and no suffix extends beyond it. Ties between equal suffixes are
    broken by position.
    """
    keyed_suffixes, rank_tables = _run_prefix_doubling(symbols, workspace)
    sort_keys = [col("key")[0], "key", "position"]
    ranked = with_global_row_number(
        keyed_suffixes, sort_keys, "rank", first=0, workspace=workspace
    )
    return workspace.stage(_with_lcp(ranked, rank_tables, workspace))


def find_lcp_intervals(
    suffixes: DataFrame, depths: list[int], workspace: Workspace
) -> DataFrame:
    """For each depth, find the maximal intervals of suffixes sharing a prefix of that length.

    Returns each member's ``position`` with the interval's ``first`` position, member count
    (``copies``) and the ``length`` of the longest prefix common to all its members.
    """
    interval_starts = {
        f"open_{depth}": when(col("lcp") < depth, col("rank")) for depth in depths
    }
    aggregates = {name: (F.max, rank) for name, rank in interval_starts.items()}
    interval_ids = array(
        *[coalesce(rank, name) for name, rank in interval_starts.items()]
    )
    members = with_preceding_aggregates(
        suffixes, [], ["rank"], workspace=workspace, **aggregates
    ).select(
        "position", "rank", "lcp", posexplode(interval_ids).alias("level", "interval")
    )
    intervals = members.groupBy("level", "interval").agg(
        F.min("position").alias("first"),
        count("*").alias("copies"),
        F.min(when(col("rank") > col("interval"), col("lcp"))).alias("length"),
    )
    members = join_summary(
        members, intervals.filter("copies > 1"), ["level", "interval"]
    )
    return members.select("position", "first", "copies", "length")


def find_longest_repeats(suffixes: DataFrame) -> DataFrame:
    """Return the ``length`` and ``other`` position of the longest repeat at each ``position``.

    The longest repeat is always shared with one of the two neighbours in the suffix array.
    """
    previous = suffixes.selectExpr("rank + 1 AS rank", "position AS other")
    pairs = suffixes.filter("lcp > 0").join(previous, "rank")
    symmetric_pairs = pairs.selectExpr(
        "lcp", "stack(2, position, other, other, position) AS (mine, other)"
    )
    longest_match = F.max(struct(col("lcp").alias("length"), "other")).alias("best")
    return (
        symmetric_pairs.groupBy(col("mine").alias("position"))
        .agg(longest_match)
        .select("position", "best.*")
    )


def _run_prefix_doubling(
    symbols: DataFrame, workspace: Workspace
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each suffix's ``key`` and ``length``, plus a rank table per doubling step.

    A rank table maps each substring's rank (``name``) to the ranks of its two halves.
    """
    sequence_length = col("end") - col("start")
    sequence_window = Window.partitionBy("start").orderBy("position")
    max_length = symbols.select(F.max(sequence_length)).first()[0] or 0
    active = symbols.selectExpr(
        "position", "start", "end", "array(symbol) AS key", "symbol AS name"
    )
    finished = [active.filter(sequence_length == 1)]
    rank_tables = []
    prefix_length = 1
    while prefix_length < max_length:
        right_rank = col("right")
        paired = workspace.stage(
            active.filter(sequence_length > prefix_length)
            .withColumn(
                "right",
                lead("name", prefix_length, _END_SENTINEL).over(sequence_window),
            )
            .withColumn(
                "key", array_remove(array_append("key", right_rank), _END_SENTINEL)
            )
            .withColumnRenamed("name", "left")
        )
        prefix_length *= 2
        finished.append(paired.filter(sequence_length <= prefix_length))
        if prefix_length < max_length:
            paired = paired.filter(sequence_length > prefix_length)
            distinct_pairs = (
                paired.select("left", "right").distinct().orderBy("left", "right")
            )
            rank_table = distinct_pairs.withColumn(
                "name", monotonically_increasing_id()
            )
            rank_tables.append(workspace.stage(rank_table))
            active = paired.join(rank_tables[-1], ["left", "right"]).drop(
                "left", "right"
            )
    keyed_dfs = (
        df.selectExpr("position", "key", "end - position AS length") for df in finished
    )
    return reduce(DataFrame.union, keyed_dfs), rank_tables


def _with_lcp(
    ranked: DataFrame, rank_tables: list[DataFrame], workspace: Workspace
) -> DataFrame:
    """Compute ``lcp`` by comparing adjacent keys and bisecting the first mismatched substrings."""
    previous = ranked.selectExpr(
        "rank + 1 AS rank", "key AS other", "length AS other_length"
    )
    # One-based index of the first mismatch among entries present in both keys, or 0 if none.
    mismatch_index = array_position(
        zip_with("key", "other", lambda a, b: a != b), True
    ).cast("int")
    compared, metrics = workspace.stage_and_measure(
        ranked.join(previous, "rank", "left")
        .withColumn("entry", coalesce(mismatch_index, lit(1)))
        .selectExpr(
            "position",
            "rank",
            "CASE entry WHEN 0 THEN least(length, other_length) WHEN 1 THEN 0"
            " ELSE shiftleft(1L, entry - 2) END AS lcp",
            "greatest(entry - 2, 0) AS doublings",
            "IF(entry > 2, get(key, entry - 1), NULL) AS mine",
            "IF(entry > 2, get(other, entry - 1), NULL) AS theirs",
        ),
        doublings=F.max("doublings"),
    )

    unresolved = compared.limit(0)
    for level in range(metrics["doublings"] or 0, 0, -1):
        current_halves = rank_tables[level - 1].toDF("my_left", "my_right", "mine")
        previous_halves = rank_tables[level - 1].toDF(
            "their_left", "their_right", "theirs"
        )
        unresolved = (
            unresolved.union(compared.filter(col("doublings") == level))
            .join(current_halves, "mine", "left")
            .join(previous_halves, "theirs", "left")
            .selectExpr(
                "position",
                "rank",
                f"lcp + IF(my_left = their_left, {1 << (level - 1)}, 0) AS lcp",
                "doublings",
                "IF(my_left = their_left, my_right, my_left) AS mine",
                "IF(my_left = their_left, their_right, their_left) AS theirs",
            )
        )
    return (
        compared.filter("doublings = 0")
        .union(unresolved)
        .select("position", "rank", "lcp")
    )
