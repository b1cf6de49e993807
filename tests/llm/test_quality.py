import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit

from peerlake.llm import quality
from peerlake.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from tests.llm.support import (
    WORD_PATTERN,
    make_corpus,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_multiset, frame, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text: str | None) -> dict[str, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_counts_match_reference(spark):
    rng = random.Random(9)
    fragments = [
        "a ",
        "a ",
        "b ",
        "é😀 ",
        "a\n",
        "\r\n",
        "\v",
        "\f",
        "#| ",
        "\x1c",
        " ",
        "\x85",
    ]
    rows = [
        (n, "".join(rng.choices(fragments[: rng.randint(1, 12)], k=n % 70)))
        for n in range(500)
    ]
    rows += make_edge_case_rows(rng)
    actual = make_corpus(spark, rows).select("text", quality.text_counts()).collect()
    assert len(actual) == len(rows)
    for text, counts in actual:
        assert reference_counts(text).items() <= counts.asDict().items()


def test_learn_rules_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(10)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    y_true = ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    labelled = features.assign(target=y_true ^ (rng.random(6000) < 0.03), weight=1.0)
    rules = learn_rules(labelled[:4000], list("abcd"))
    y_pred = np.any([rule.holds(features[4000:]) for rule in rules], axis=0)
    assert (y_pred == y_true[4000:]).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8


def test_reports_first_matching_rule(spark):
    lower_bound = Condition("x", True, 5)
    upper_bound = Condition("x", False, 7)
    rule_expr = first_matching_rule(
        [Rule((lower_bound, upper_bound)), Rule((lower_bound,))], {"x": col("id")}
    )
    expected = [(None,), ("x > 5 AND x <= 7",), ("x > 5",)]
    assert collect_tuples(spark.range(5, 10, 2).select(rule_expr)) == expected


def test_learned_rules_generalise_to_unlabelled_documents(spark):
    rng = random.Random(11)
    corruptions = {
        0: str.upper,
        1: lambda text: text.replace(" ", " | "),
        2: lambda text: "spam " * 40,
    }
    rows = [
        (n, corruptions.get(n % 10, str)(random_text(rng, rng.randint(20, 200))))
        for n in range(400)
    ]
    labels = [(n, int(n % 10 > 2)) for n in range(200)] + [(None, 0), (5, None), (5, 1)]
    conflicting_columns = {name: lit(name) for name in ("counts", "kept", "label")}
    docs = make_corpus(spark, rows + make_edge_case_rows(rng)).withColumns(
        conflicting_columns
    )
    rules = quality.learn_quality_rules(docs, frame(spark, labels, LABELS_SCHEMA))

    expected_ids = Counter(
        [n for n in range(400) if n % 10 > 2] + [9005, 9006, 9006, 9006, None]
    )
    verdicts = quality.evaluate_quality(docs, rules).drop("text").collect()
    assert Counter(row.doc_id for row in verdicts if row.kept) == expected_ids
    assert all((row.rule is None) == (row.kept or row.base_failed) for row in verdicts)
    filtered_df = quality.drop_low_quality(docs, rules).drop("text")
    assert collect_multiset(filtered_df) == {
        (doc_id, *conflicting_columns): count for doc_id, count in expected_ids.items()
    }


def test_only_base_checks_apply_without_labels(spark):
    ngram = "a b c d e "
    texts = ["w " * 4 + "1 2 3 4 5", random_text(random.Random(12), 10)]
    texts += [
        ngram * 2 + " ".join(map(str, range(num_unique_words)))
        for num_unique_words in (39, 40)
    ]
    docs = make_corpus(spark, enumerate(texts))
    assert quality.learn_quality_rules(docs, frame(spark, [], LABELS_SCHEMA)) == []
    assert collect_multiset(quality.drop_low_quality(docs, []).select("doc_id")) == {
        (1,): 1,
        (3,): 1,
    }
