import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from peerlake.llm.line_runs import find_maximal_repeats, remove_repeated_runs
from peerlake.llm.suffix_array import find_lcp_intervals, build_suffix_array
from peerlake.workspace import Workspace
from tests.llm.support import make_corpus, in_corpus_order, make_edge_case_rows
from tests.support import (
    collect_multiset,
    collect_dict,
    get_final_plan,
    frame,
    collect_tuples,
)


def make_symbols_df(spark, sequences: list[list[int]]):
    rows = []
    for sequence in sequences:
        start, end = len(rows), len(rows) + len(sequence)
        rows += [
            (start + offset, symbol, start, end)
            for offset, symbol in enumerate(sequence)
        ]
    return frame(spark, rows, "position long, symbol long, start long, end long")


def reference_removals(
    texts: list[str | None], min_lines: int, min_chars: int, min_copies: int
) -> list[set[int]]:
    """Return the line indices to remove per text by checking every run against all earlier runs."""
    seen, removals = set(), []
    docs = [tuple(text.split("\n")) if text and text.strip() else () for text in texts]
    counts = Counter(
        lines[a:b] for lines in docs for b in range(len(lines) + 1) for a in range(b)
    )
    for lines in docs:
        removals.append(set())
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                is_long = len(run) >= min_lines or sum(map(len, run)) >= min_chars
                if run in seen and (is_long or counts[run] >= min_copies):
                    removals[-1].update(range(start, end))
                seen.add(run)
    return removals


def test_suffix_array_and_lcp_match_brute_force(spark, many_tasks):
    rng = random.Random(16)
    prefix = rng.choices(range(3), k=27)
    sequences = [
        prefix[: rng.randint(0, 27)] + rng.choices(range(3), k=4) for _ in range(12)
    ]
    sequences += [prefix, prefix, [1] * 20, [0], [0], [0, 1] * 8]
    suffixes = [
        sequence[offset:] for sequence in sequences for offset in range(len(sequence))
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    prev_suffixes = [[], *(suffixes[position] for position in order)]
    expected = [
        (
            position,
            rank,
            len(os.path.commonprefix([prev_suffixes[rank], suffixes[position]])),
        )
        for rank, position in enumerate(order)
    ]
    actual = build_suffix_array(make_symbols_df(spark, sequences), Workspace(spark))
    assert collect_tuples(actual.orderBy("rank")) == expected


def test_lcp_intervals_identify_maximal_repeats(spark):
    workspace = Workspace(spark)
    suffixes = build_suffix_array(
        make_symbols_df(spark, [[1, 2, 3, 4], [5, 1, 2, 3], [2, 3, 6]]), workspace
    )
    full_run = [(position, 0, 2, 3) for position in (0, 5)]
    run_suffix = [(position, 1, 3, 2) for position in (1, 6, 8)]
    assert collect_multiset(find_lcp_intervals(suffixes, [2], workspace)) == Counter(
        full_run + run_suffix
    )


@pytest.mark.parametrize("min_copies", [3, 60, 10**6])
def test_removals_match_brute_force_with_edge_case_rows(spark, min_copies):
    rng = random.Random(17)
    lines = [
        "a",
        "a",
        "a",
        "b",
        "c",
        "medium one",
        "medium two",
        "a line long enough on its own",
    ]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=n % 9))) for n in range(80)
    ]
    rows += [(n, rows[8][1]) for n in range(100, 140)] + make_edge_case_rows(rng)
    docs = make_corpus(spark, rows).withColumns(
        {n: lit(n) for n in ("document", "removed_lines")}
    )
    ordered = in_corpus_order(docs)
    removals = reference_removals([text for _, text in ordered], 3, 20, min_copies)
    removals_by_doc = dict(zip(ordered, removals, strict=True))
    expected = Counter()
    for row in rows:
        retained_lines = (
            line
            for n, line in enumerate((row[1] or "").split("\n"))
            if n not in removals_by_doc[row]
        )
        expected[
            row[0],
            row[1] and "\n".join(retained_lines),
            "document",
            *sorted(removals_by_doc[row]),
        ] += 1

    actual = remove_repeated_runs(
        docs, min_lines=3, min_chars=20, min_copies=min_copies
    )
    assert (
        Counter((*row[:3], *row.removed_lines) for row in actual.collect()) == expected
    )
    assert "Python" not in get_final_plan(actual)


def test_removes_frequent_short_lines_and_keeps_rare_repeats(spark):
    rows = [
        (n, f"own {n}" + "\nAll rights reserved." * (n % 3 == 0)) for n in range(30)
    ]
    rare_repeats = [(30, "Yes.\nmine"), (31, "yours\nYes.")]
    expected = {n: f"own {n}" for n in range(30)} | dict([rows[0], *rare_repeats])
    assert (
        collect_dict(
            remove_repeated_runs(make_corpus(spark, rows + rare_repeats)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_run_matching_ignores_blank_lines_and_surrounding_whitespace(spark):
    rows = [
        (1, "one\ntwo\nend"),
        (2, "\nown\n\n  one\r\n \n\ntwo \n\nmine\n"),
        (3, "x\n" * 4),
    ]
    actual = remove_repeated_runs(make_corpus(spark, rows), min_lines=2)
    assert collect_dict(actual, "doc_id", "text") == {
        1: rows[0][1],
        2: "\nown\n\nmine\n",
        3: "x",
    }


def test_maximal_repeats_match_brute_force(spark):
    rng = random.Random(22)
    texts = {
        n: tuple(rng.choices(["a", "b", "b", "c", f"own {n}"], k=7)) for n in range(25)
    }
    texts[None] = texts[0]
    rows = [(doc_id, "\n".join(lines)) for doc_id, lines in texts.items()]
    ranges = [
        (doc_id, a, b) for doc_id in texts for a in range(7) for b in range(a + 1, 8)
    ]
    counts = Counter(texts[doc_id][a:b] for doc_id, a, b in ranges)
    repeats = {
        (doc_id, a, b) for doc_id, a, b in ranges if counts[texts[doc_id][a:b]] > 1
    }
    non_maximal = {
        span for n, a, b in repeats for span in ((n, a + 1, b), (n, a, b - 1))
    }
    expected = [(doc_id, a, b - a) for doc_id, a, b in repeats - non_maximal]

    actual = find_maximal_repeats(
        make_corpus(spark, [*rows, rows[1], (90, None), (91, "")])
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected)
    for doc_id, start, length, other_id, other_start in actual:
        assert (doc_id, start) != (other_id, other_start)
        assert texts[doc_id][start:][:length] == texts[other_id][other_start:][:length]
    assert find_maximal_repeats(make_corpus(spark, [])).isEmpty()
