"""Delete later copies of repeated runs of lines, found with a suffix array over line ids.

Everything is DataFrame operations. A line that occurs once can be part of no repeat, so it only
separates the sequences of repeated lines, and only those enter the suffix array. The texts are
shuffled once, to meet the numbers of the lines that they lose.

Lines are compared without the white space around them. Blank lines belong to the line before them:
they share its number, and stay or go with it. Null and empty texts come back as they are. Repeated
rows are one document and do not make each other copies. A run may also repeat within a document,
and overlap itself.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from peerlake.llm.documents import (
    join_document_results,
    document_key,
    id_from_sort_key,
    sanitise_text,
)
from peerlake.llm.suffix_array import (
    find_lcp_intervals,
    find_longest_repeats,
    build_suffix_array,
)
from peerlake.operators.rows import join_summary
from peerlake.workspace import Workspace, stage

_WHITE_SPACE = " \t\n\v\f\r"
_BREAK_BEFORE_TEXT = r"\n(?=[ \t\x0B\f\r]*+[^\n])"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_chars: int = 200,
    name: str = "removed_lines",
    min_copies: int = 3,
) -> DataFrame:
    """Shorten each ``text``, and add the numbers, from 0, of the lines that it lost.

    A line goes if it lies in a run of lines that also starts at an earlier place in the corpus, and
    that has at least ``min_lines`` lines, ``min_chars`` characters or ``min_copies`` copies, the
    earliest included. So a footer goes however short it is, while by default a short run that
    occurs just twice is taken for chance and stays. With ``min_copies=2``, every later copy goes.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    with Workspace(docs.sparkSession) as scratch:
        lines = scratch.stage(_find_repeated_lines(scratch.stage(_index_lines(docs))))
        depths = list(range(1, min_lines + 1))
        members = find_lcp_intervals(
            build_suffix_array(lines, scratch), depths, scratch
        )
        copies = members.filter("position > first").groupBy("position")
        copies = copies.agg(
            F.max("length").alias("length"), F.max("copies").alias("copies")
        )
        covered = _find_covered_lines(
            lines.join(copies, "position"), min_lines, min_chars, min_copies
        )
        numbers = sort_array(collect_list("number")).alias(name)
        removals = stage(covered.groupBy("document").agg(numbers))

    removed = col(name)
    # Passing the lines through a one-element array names them, so that they are split only once.
    shortened = transform(
        array(_split_lines()), lambda lines: _remove_lines(lines, removed)
    )[0]
    text = when(removed.isNotNull(), shortened).otherwise(col("text"))
    return join_document_results(docs, removals).withColumns(
        {"text": text, name: coalesce(removed, array())}
    )


def find_maximal_repeats(docs: DataFrame) -> DataFrame:
    """Where the repeats are: each run of lines that occurs twice and lies in no longer such run.

    Returns ``doc_id``, ``first_line`` and ``n_lines`` for every copy, the earliest included, and
    ``other_doc_id`` and ``other_first_line`` for one other copy, so a run with n copies has at most
    n rows. Use it to choose the thresholds of ``remove_repeated_runs``, or to explain a deletion.
    """
    with Workspace(docs.sparkSession) as scratch:
        lines = scratch.stage(_find_repeated_lines(scratch.stage(_index_lines(docs))))
        doc_id = id_from_sort_key(col("document")).alias("doc_id")
        places = lines.select(
            "position", doc_id, col("number").alias("first_line"), "start"
        )
        others = places.drop("start").toDF("other", "other_doc_id", "other_first_line")
        previous = lag("length", 1, 0).over(
            Window.partitionBy("start").orderBy("position")
        )
        return stage(
            find_longest_repeats(build_suffix_array(lines, scratch))
            .join(places, "position")
            .withColumn("previous", previous)
            .filter("length >= previous")
            .join(others, "other")
            .selectExpr(
                "doc_id", "first_line", "length AS n_lines", *others.columns[1:]
            )
        )


def _split_lines() -> Column:
    return split(sanitise_text(), _BREAK_BEFORE_TEXT)


def _index_lines(docs: DataFrame) -> DataFrame:
    """Each line's ``digest``, at a ``position`` that rises in corpus order, by one in a text."""
    trimmed = transform(_split_lines(), lambda line: btrim(line, lit(_WHITE_SPACE)))
    described = transform(
        trimmed,
        lambda line: struct(
            unhex(md5(line)).alias("digest"), F.length(line).alias("chars")
        ),
    )
    return (
        docs.select(document_key().alias("document"), described.alias("lines"))
        .distinct()
        .orderBy("document")
        # The inner form would infer a filter on the array, and hash every line once more for it.
        .select("document", posexplode_outer("lines").alias("number", "line"))
        .select(
            "document",
            "number",
            "line.*",
            monotonically_increasing_id().alias("position"),
        )
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """The lines that occur twice or more, with their id as ``symbol``, in unbroken sequences."""
    lines = lines.filter("chars > 0")
    ids = lines.groupBy("digest").agg(
        F.min("position").alias("symbol"), count("*").alias("uses")
    )
    in_order = Window.partitionBy("document").orderBy("position")
    unbroken = Window.partitionBy("document", "lines_skipped")
    return (
        join_summary(lines, ids.filter("uses > 1"), "digest")
        .withColumn("lines_skipped", col("number") - row_number().over(in_order))
        .withColumn("start", F.min("position").over(unbroken))
        .withColumn("end", F.max("position").over(unbroken) + 1)
        .select("document", "number", "chars", "position", "symbol", "start", "end")
    )


def _find_covered_lines(
    copies: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    """The lines in a long or frequent enough run. Each row starts a copy of ``length`` lines.

    A line has at least as many ``copies`` as any run that holds it, so its own count decides.
    """
    in_order = Window.partitionBy("document").orderBy("position")
    length = col("length")
    chars = sum(
        when(length > ahead, lead("chars", ahead).over(in_order)).otherwise(0)
        for ahead in range(min_lines)
    )
    run_end = when(
        (length >= min_lines) | (chars >= min_chars), col("position") + length
    )
    return (
        copies.withColumn("run_end", run_end)
        .withColumn("reach", F.max("run_end").over(in_order))
        .filter((col("reach") > col("position")) | (col("copies") >= min_copies))
    )


def _remove_lines(lines: Column, removed: Column) -> Column:
    """The lines between the sorted numbers ``removed``, joined again."""
    after = array_prepend(removed, -1)
    before = array_append(removed, size(lines))
    between = zip_with(
        after, before, lambda low, high: F.slice(lines, low + 2, high - low - 1)
    )
    return array_join(flatten(between), "\n")
