import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from peerlake.llm.decontamination import (
    PieceIndex,
    find_best_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import make_corpus, make_edge_case_rows, random_text
from tests.support import collect_multiset, frame

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distances(pattern: list, text: list) -> list[int]:
    """Return the pattern's minimum edit distance to a substring ending at each text position."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != pattern_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def sequences(min_size: int, max_size: int):
    return st.lists(st.sampled_from("abc"), min_size=min_size, max_size=max_size)


@given(sequences(1, 80), sequences(0, 100))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    distances = reference_edit_distances(pattern, text)
    assert find_best_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(sequences(0, 14), max_size=4),
    st.lists(sequences(0, 40), min_size=1, max_size=4),
    st.sampled_from([0, 0.25, 0.5]),
)
def test_piece_index_finds_all_matches_within_error_rate(items, texts, error_rate):
    index = PieceIndex(list(enumerate(map(" ".join, items))), error_rate, min_words=2)
    for text, leaks in zip(
        texts, index.search(pa.array(map(" ".join, texts))), strict=True
    ):
        min_edits = {
            n: min(reference_edit_distances(item, text))
            for n, item in enumerate(items)
            if len(item) >= 2
        }
        expected = [
            (n, edits)
            for n, edits in min_edits.items()
            if edits <= error_rate * len(items[n])
        ]
        assert sorted(leak[:2] for leak in leaks) == expected
        for item_id, edits, start, end in leaks:
            assert (
                reference_edit_distances(
                    items[item_id], " ".join(text)[start:end].split()
                )[-1]
                == edits
            )


@pytest.mark.parametrize("block_chars", [10**6, 200])
def test_detects_edited_benchmark_items_with_edge_case_rows(spark, block_chars):
    rng = random.Random(13)
    first, second, third = (random_text(rng, 20) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (2, second),
        (None, third),
        (4, None),
        (5, ""),
        (6, "One"),
    ]
    words = second.split()
    rows = [
        (1, f"😀 {first.upper()}. {random_text(rng, 9)}"),
        (
            2,
            ",\n".join(
                words[:3] + ["x"] + words[4:8] + words[9:13] + ["y", "z"] + words[13:]
            ),
        ),
        (3, " ".join(word if n % 4 else "x" for n, word in enumerate(words))),
        (4, f"{random_text(rng, 200_000)} {third} {first}"),
        *make_edge_case_rows(rng),
    ]
    docs = make_corpus(spark, rows).withColumns(
        {"leaks": lit("mine"), "document": lit(0)}
    )
    benchmark = frame(spark, items, BENCHMARK_SCHEMA)
    actual = find_leaks(docs, benchmark, block_chars=block_chars).drop("text").collect()
    leaks = {row.doc_id: row.leaks for row in actual if row.leaks}
    assert len(actual) == len(rows) and leaks[1] == [(1, 0, 2, 2 + len(first))]
    summary = {
        doc_id: [leak[:2] for leak in doc_leaks] for doc_id, doc_leaks in leaks.items()
    }
    assert summary == {1: [(1, 0)], 2: [(2, 4)], 4: [(None, 0), (1, 0)]}

    clean_docs = drop_contaminated(docs, benchmark, block_chars=block_chars).drop(
        "text"
    )
    assert collect_multiset(clean_docs) == Counter(
        (n, "mine", 0) for n, _ in rows if n not in leaks
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
