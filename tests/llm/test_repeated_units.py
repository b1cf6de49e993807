import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from peerlake.llm.repeated_units import remove_repeated_units, units_of
from tests.llm.support import (
    DOCS_SCHEMA,
    make_corpus,
    in_corpus_order,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_dict, get_final_plan, frame, count_shuffled_rows


def test_line_deduplication_matches_sequential_reference(spark, many_tasks):
    rng = random.Random(14)
    lines = ["everywhere"] * 30 + [f"line {n}" for n in range(60)]
    rows = [
        (n, "".join(f"{line}\n" for line in rng.choices(lines, k=4))) for n in range(60)
    ]
    rows += make_edge_case_rows(rng)
    docs = make_corpus(spark, rows).withColumns(
        {"document": lit("mine"), "removed": lit(1)}
    )
    seen, expected_texts = set(), {}
    for doc_id, text in in_corpus_order(docs):
        retained = []
        for line in (text or "").splitlines(keepends=True):
            retained += [line] * (line not in seen)
            seen.add(line)
        expected_texts[doc_id, text] = text and "".join(retained)

    actual = remove_repeated_units(
        docs.withColumn("original", col("text")), "line", 1, None
    )
    actual = actual.collect()
    expected = Counter((row[0], expected_texts[row], "mine") for row in rows)
    assert Counter((row.doc_id, row.text, row.document) for row in actual) == expected
    for row in actual:
        removed_offsets = {i for start, end in row.removed for i in range(start, end)}
        retained = (
            char
            for i, char in enumerate(row.original or "")
            if i not in removed_offsets
        )
        assert "".join(retained) == (row.text or "")


def test_paragraphs_are_compared_after_normalising(spark):
    rows = [
        (1, "The ﬁrst Straße,\nagain.\n\nOwn"),
        (2, "😀 New\n \nTHE first  strasse again\n\nagain"),
    ]
    result_df = remove_repeated_units(
        make_corpus(spark, rows), "paragraph", min_words=1
    )
    assert collect_dict(result_df, "doc_id", "text") == {
        1: rows[0][1],
        2: "😀 New\n \nagain",
    }
    assert collect_dict(result_df, "doc_id", "removed") == {
        1: [],
        2: [{"start": 8, "end": 34}],
    }


def test_defaults_remove_duplicate_passages_and_keep_short_phrases(spark):
    rng = random.Random(15)
    passage = "".join(f"{random_text(rng, 12)}. " for _ in range(5))
    short_lines = "".join(f"{random_text(rng, 6)}\n" for _ in range(9))
    texts = [
        f"Read more\nFirst. {passage}End.\n{short_lines}",
        f"Read more\nSecond one. {passage}Another end.",
        f"Third\n{short_lines}Read more",
    ]
    result_df = remove_repeated_units(make_corpus(spark, enumerate([*texts, texts[0]])))
    expected = [texts[0], "Read more\nSecond one. Another end.", "Third\nRead more", ""]
    assert collect_dict(result_df, "doc_id", "text") == dict(enumerate(expected))


def test_deduplicates_short_texts(spark):
    originals = ["Page not found", "Page not found here", "***", "?"]
    duplicates = ["page not found.", "***"]
    result_df = remove_repeated_units(
        make_corpus(spark, enumerate([*originals, *duplicates, "", None]))
    )
    assert collect_dict(result_df, "doc_id", "text") == dict(
        enumerate([*originals, "", "", "", None])
    )


def test_deduplicates_whole_long_lines_and_unpunctuated_passages(spark):
    rng = random.Random(20)
    line = f"{random_text(rng, 30)}. {random_text(rng, 30)}. Short end.\n"
    passage = random_text(rng, 300)
    previous_line, next_line, prefix, suffix = (random_text(rng, 40) for _ in range(4))
    texts = [
        f"{line}{passage}",
        f"{previous_line}\n{line}{next_line}",
        f"{prefix} {passage} {suffix}",
    ]
    deduplicated = collect_dict(
        remove_repeated_units(make_corpus(spark, enumerate(texts))), "doc_id", "text"
    )
    assert (
        deduplicated[0] == texts[0]
        and deduplicated[1] == f"{previous_line}\n{next_line}"
    )
    assert deduplicated[2].startswith(prefix) and deduplicated[2].endswith(suffix)
    assert len(deduplicated[2].split()) <= 80 + 2 * 26


def random_punctuated_text(
    rng: random.Random, num_words: int, sentence_words: int
) -> str:
    terminators = [". ", "! ", "\n", ".\n\n", "。", ".. \n ", " | "]
    separators = rng.choices(
        [" ", *terminators],
        [sentence_words * len(terminators), *[1] * len(terminators)],
        k=num_words,
    )
    return "".join(random_text(rng, 1) + separator for separator in separators)


@pytest.mark.parametrize("unit", ["line", "paragraph"])
@pytest.mark.parametrize("sentence_words", [2, 12, 30, 10_000])
def test_long_duplicate_passages_share_a_unit_digest(unit, sentence_words):
    rng = random.Random(21)

    def compute_digests_with_padding(text: str) -> list[bytes]:
        prefix, suffix = (
            random_punctuated_text(rng, rng.choice([0, 1, 9, 70]), sentence_words)
            for _ in "ab"
        )
        return [
            digest for digest, _, _ in units_of(prefix + text + suffix, unit, 25, 50)
        ]

    for _ in range(300):
        passage = random_punctuated_text(rng, 50, sentence_words) + "last"
        digests_a = compute_digests_with_padding(f"{passage} ")
        digests_b = compute_digests_with_padding(f"{passage}. ")
        assert set(digests_a) & set(digests_b) and len(set(digests_a)) == len(digests_a)


def test_removes_duplicate_passage_at_exact_boundaries(spark):
    rng, texts, expected = random.Random(24), [], {}
    for sentence_words in [2, 12, 30, 10_000] * 5:
        passage = random_punctuated_text(rng, rng.choice([51, 60, 200]), sentence_words)
        # The earliest document contains only part of the passage.
        texts.append(passage[: len(passage) * 2 // 3])
        for copy_index in range(3):
            doc_id = len(texts)
            prefix = f"{random_text(rng, 30)} from{doc_id} "
            suffix = f"to{doc_id} {random_text(rng, 30)}"
            texts.append(prefix + passage + suffix)
            expected |= {doc_id: prefix + suffix} if copy_index else {}
    deduplicated = collect_dict(
        remove_repeated_units(make_corpus(spark, enumerate(texts))), "doc_id", "text"
    )
    assert {doc_id: deduplicated[doc_id] for doc_id in expected} == expected


@pytest.mark.parametrize("phrase", ["again ", "over and "])
def test_highly_repetitive_text_produces_few_units(phrase):
    units = units_of(phrase * 5000, "line", 25, 50)
    assert len({digest for digest, _, _ in units}) == 2 and len(units) < 1000


def test_self_overlapping_passage_produces_duplicate_unit():
    for num_prefix_words in range(1, 26):
        text = f"{random_text(random.Random(25), num_prefix_words)}\n{'again ' * 52}"
        digests = [digest for digest, _, _ in units_of(text, "line", 25, 50)]
        assert len(set(digests)) < len(digests)


def test_keeps_first_occurrence_across_blocks(spark, settings, monkeypatch):
    monkeypatch.setattr("peerlake.llm.repeated_units._BLOCK_BYTES", 1000)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    line = random_text(random.Random(23), 30)
    rows = [(n * 7 % 40, f"{line}\nown {n % 40}") for n in range(20, 100)]
    actual = (
        remove_repeated_units(make_corpus(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, text.split("\n")[1] if doc_id else text) for doc_id, text in rows
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_second_pass_and_span_removal_reuse_text_shuffle(spark, many_tasks, tmp_path):
    texts = [random_text(random.Random(26), 60)] * 3
    frame(spark, enumerate(texts), DOCS_SCHEMA).write.parquet(f"{tmp_path}/texts")
    result_df = remove_repeated_units(spark.read.parquet(f"{tmp_path}/texts"))
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#", get_final_plan(result_df))
    assert count_shuffled_rows(result_df, "text") == len(texts)


def test_windows_of_known_duplicates_are_not_shuffled(spark):
    rng = random.Random(27)
    text = "".join(f"{random_text(rng, 30)}\n" for _ in range(10))
    result_df = remove_repeated_units(
        make_corpus(spark, [(1, text), (None, text), (2, None), (3, "")])
    )
    # The first occurrence shuffles its 250 windows; the duplicate shuffles a single span.
    assert count_shuffled_rows(result_df, "digest") == 250 + 1
    assert collect_dict(result_df, "doc_id", "text") == {
        1: text,
        None: "",
        2: None,
        3: "",
    }


def test_removes_entire_passage_crossing_two_duplicate_spans(spark):
    rng = random.Random(28)
    head_lines, tail_lines, middle_lines = (
        [f"{random_text(rng, 30)}\n" for _ in range(3)] for _ in range(3)
    )
    # The passage starts and ends mid-line, so only window matching finds its exact boundaries.
    passage = f"{head_lines[1].split(' ', 20)[-1]}{head_lines[2]}{tail_lines[0].rsplit(' ', 15)[0]} "
    texts = [
        "".join(head_lines + middle_lines + tail_lines),
        "".join(head_lines + tail_lines),
        f"before {passage}after",
    ]
    rows = [*enumerate(texts), (1, texts[1])]
    deduplicated = collect_dict(
        remove_repeated_units(make_corpus(spark, rows)), "doc_id", "text"
    )
    assert deduplicated == {0: texts[0], 1: "", 2: "before after"}
