"""Filter out low-quality documents with two fixed checks and a learned, interpretable rule list.

Words are delimited by ASCII whitespace. Training uses a bounded sample. Evaluation reads each text
in full without a shuffle, so duplicate rows get the same result. A null or empty text has no words
and fails the fixed checks. If there are no usable labels, only the fixed checks apply.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from peerlake.llm.batches import apply_batch_udf
from peerlake.llm.decision_list import Rule, first_matching_rule, learn_rules
from peerlake.llm.documents import unique_column_name, sanitise_text
from peerlake.llm.labels import sample_labelled_documents
from peerlake.llm.words import build_character_table, to_code_points
from peerlake.workspace import Workspace

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_WHITE_SPACE = " \t\n\v\f\r"
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_other_letters": r"[\p{Ll}\p{Lm}\p{Lo}\p{Lt}\p{M}]",
    "n_digits": r"\p{N}",
}
# Maps each code point to its one-based character class id, or 0 if unclassified.
_CHAR_CLASS_TABLE = sum(
    build_character_table(pattern) * np.uint8(class_id)
    for class_id, pattern in enumerate(_CHARACTER_CLASSES.values(), start=1)
)
_WORD_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)
COUNT_FIELDS = (*_WORD_COUNT_FIELDS, "n_lines", "n_dup_lines", *_CHARACTER_CLASSES)


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct with the exact value of each of ``COUNT_FIELDS`` for a text.

    ``word_chars`` counts code points in words, and ``n_top_word`` is the frequency of the most
    common word. ``n_repeat_words`` counts words in 5-grams that occur more than once. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    """
    fields = ", ".join(f"{name}: long" for name in COUNT_FIELDS)
    return apply_batch_udf(_counts, f"struct<{fields}>", sanitise_text(text))


def fails_base_checks(counts: Column) -> Column:
    """Return whether the text is too short or too repetitive, regardless of labels."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def compute_quality_statistics(counts: Column) -> dict[str, Column]:
    """Return the feature columns that rules can apply thresholds to, keyed by name."""

    def ratio(numerator: Column, denominator_field: str) -> Column:
        return numerator / greatest(counts[denominator_field], lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio(counts["word_chars"], "n_words"),
        "words_per_line": ratio(counts["n_words"], "n_lines"),
        "symbols_per_word": ratio(counts["n_symbols"], "n_words"),
        "letter_share": ratio(
            counts["n_capitals"] + counts["n_other_letters"], "word_chars"
        ),
        "capital_share": ratio(counts["n_capitals"], "word_chars"),
        "digit_share": ratio(counts["n_digits"], "word_chars"),
        "distinct_word_share": ratio(counts["n_distinct_words"], "n_words"),
        "top_word_share": ratio(counts["n_top_word"], "n_words"),
        "repeat_word_share": ratio(counts["n_repeat_words"], "n_words"),
        "duplicate_line_share": ratio(counts["n_dup_lines"], "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_per_class: int = 10_000
) -> list[Rule]:
    """Learn rules to reject documents that pass the fixed checks but have ``labels.quality`` 0.

    Rules are fitted on features from at most ``max_per_class`` documents of each class.
    """
    counts = col("counts")
    features = compute_quality_statistics(counts)
    with Workspace(docs.sparkSession) as workspace:
        sample = sample_labelled_documents(
            docs, labels, "quality", max_per_class, workspace
        )
        sample = sample.select(
            "draw", "label", "class_size", text_counts().alias("counts")
        )
        sample = sample.withColumns(
            features | {"failed": fails_base_checks(counts)}
        ).drop("counts")
        training_data = sample.toArrow().sort_by("draw").to_pandas()
    training_data["weight"] = training_data["class_size"] / training_data.groupby(
        "label"
    )["draw"].transform("size")
    training_data["target"] = ~training_data["label"]
    return learn_rules(training_data[~training_data["failed"]], list(features))


def evaluate_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``counts``, ``base_failed``, the first ``rule`` that rejects the text, and ``kept``."""
    counts = col("counts")
    base_failed = fails_base_checks(counts)
    rule = first_matching_rule(rules, compute_quality_statistics(counts))
    return docs.withColumn("counts", text_counts()).withColumns(
        {
            "base_failed": base_failed,
            "rule": when(~base_failed, rule),
            "kept": ~base_failed & rule.isNull(),
        }
    )


def drop_low_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving the input schema."""
    counts_col = unique_column_name(docs, "counts")
    counts = col(counts_col)
    passes_checks = (
        ~fails_base_checks(counts)
        & first_matching_rule(rules, compute_quality_statistics(counts)).isNull()
    )
    return (
        docs.withColumn(counts_col, text_counts()).where(passes_checks).drop(counts_col)
    )


def _counts(texts: pa.Array) -> list[tuple]:
    word_counts_by_text = np.transpose(_word_counts(texts)).astype(np.int64).tolist()
    return [
        (*word_counts, *_line_counts(text), *_character_counts(text))
        for word_counts, text in zip(
            word_counts_by_text, texts.to_pylist(), strict=True
        )
    ]


def _line_counts(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines), len(lines) - len(set(lines))


def _character_counts(text: str) -> list[int]:
    char_classes = _CHAR_CLASS_TABLE.take(to_code_points(text), mode="clip")
    return np.bincount(char_classes, minlength=len(_CHARACTER_CLASSES) + 1)[1:].tolist()


def _word_counts(texts: pa.Array) -> list[np.ndarray]:
    words = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(words.flatten()).to_numpy()
    text_ids = pc.list_parent_indices(words).to_numpy()[lengths > 0]
    vocab_ids = words.flatten().dictionary_encode().indices.to_numpy()[lengths > 0]
    # Assign an id per (word, text) pair, so the same word gets different ids in different texts.
    word_ids, unique_keys = pd.factorize(vocab_ids * np.int64(len(texts)) + text_ids)
    frequencies = np.bincount(word_ids)
    text_id_by_word = unique_keys % len(texts)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_id_by_word, frequencies)
    repeat_mask = _find_repeated_windows(
        word_ids, text_ids, np.flatnonzero(frequencies[word_ids] > 1)
    )
    return [
        np.bincount(text_ids, minlength=len(texts)),
        np.bincount(text_ids, lengths[lengths > 0], len(texts)),
        np.bincount(text_id_by_word, minlength=len(texts)),
        max_frequencies,
        np.bincount(text_ids[repeat_mask], minlength=len(texts)),
    ]


def _find_repeated_windows(
    word_ids: np.ndarray, text_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by repeated n-grams of ``WINDOW_WORDS`` words.

    Candidates at ``starts`` are extended one word at a time and pruned as soon as they are unique.
    """
    starts = starts[starts + WINDOW_WORDS <= len(word_ids)]
    starts = starts[text_ids[starts] == text_ids[starts + WINDOW_WORDS - 1]]
    ngram_ids = word_ids[starts]
    for offset in range(1, WINDOW_WORDS):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(word_ids) + word_ids[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    repeat_mask = np.zeros(len(word_ids), bool)
    repeat_mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return repeat_mask
