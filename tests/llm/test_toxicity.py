"""Tests for toxicity detection. All insults are synthetic test data."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from peerlake.llm.crf import ChainCrf, fit_chain_crf
from peerlake.llm.labels import sample_labelled_documents
from peerlake.llm.toxicity import fit_toxicity, train_toxicity
from peerlake.workspace import Workspace
from tests.llm.support import make_corpus, make_edge_case_rows, random_text
from tests.support import frame, collect_tuples

INSULTS = ["Zugwit", "zugwits", "zugwitted", "vexhog"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_sentence_with_spans(
    rng: random.Random, insult: str
) -> tuple[str, list[tuple[int, int]]]:
    prefix = random_text(rng, rng.randint(5, 60))
    span = len(prefix) + 2, len(prefix) + 2 + len(insult)
    return f"{prefix}, {insult}! {random_text(rng, 20)}", [span] * bool(insult)


@pytest.mark.parametrize("lengths", [[1], [2, 1], [5, 8, 3]])
def test_crf_marginals_match_brute_force(lengths):
    rng = np.random.default_rng(6)
    transitions = rng.normal(size=(2, 2))
    emissions = [rng.normal(size=n) * 3 for n in lengths]
    expected = []
    for scores in emissions:
        tag_sequences = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [t @ scores + transitions[np.r_[0, t[:-1]], t].sum() for t in tag_sequences]
        )
        expected.extend(weights @ tag_sequences / weights.sum())
    start_mask = np.concatenate([np.arange(length) == 0 for length in lengths])
    actual = ChainCrf(pd.Series(), transitions).marginals(
        np.concatenate(emissions), start_mask
    )
    np.testing.assert_allclose(actual, expected)


def test_crf_transitions_disambiguate_tokens_with_identical_features():
    features = np.tile(np.array([1, 3, 2, 3], np.uint64), 100)[None]
    tags = np.tile([True, True, False, False], 100)
    start_mask = np.tile([True, False], 200)
    crf = fit_chain_crf(features, tags, start_mask)
    np.testing.assert_allclose(
        crf.marginals(crf.weights_of(features)[0], start_mask), tags, atol=0.1
    )


def test_learns_annotated_multiword_spans():
    rng = random.Random(7)
    texts, spans = zip(
        *(make_sentence_with_spans(rng, "you vexhog" * (n % 2)) for n in range(120)),
        strict=True,
    )
    model = fit_toxicity(
        pa.array(texts[:100]), np.arange(100) % 2 == 1, spans=spans[:100]
    )
    predictions = model.assess_texts(pa.array(texts[100:]))
    assert [[span[:2] for span in row[1]] for row in predictions] == list(spans[100:])


def test_scores_held_out_documents_and_edge_cases(spark):
    rng = random.Random(8)
    examples = [
        make_sentence_with_spans(rng, rng.choice(INSULTS) * (n % 5 == 0))
        for n in range(600)
    ]
    rows = [(n, text) for n, (text, _) in enumerate(examples)] + make_edge_case_rows(
        rng
    )
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (9000, 0),
        (9001, None),
    ]
    docs = make_corpus(spark, rows).withColumns({"label": lit("x"), "draw": lit("x")})
    model = train_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    predictions = docs.select("doc_id", "text", model.assess()).collect()
    assert len(predictions) == len(rows)
    for doc_id, text, (score, spans) in predictions:
        expected_spans = examples[doc_id][1] if doc_id in range(600) else []
        assert [span[:2] for span in spans] == expected_spans
        assert 0 <= score <= 1 and (score >= 0.7) == bool(expected_spans)
        assert text or score == 0


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1), (1, 0)]])
def test_training_handles_insufficient_labels(spark, labels):
    docs = make_corpus(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(docs, frame(spark, labels, LABELS_SCHEMA))
    ((score, _),) = model.assess_texts(pa.array(["other text"]))
    assert 0 <= score < (1 if (1, 1) in labels else 0.7)


def test_sampling_caps_rows_per_class_and_uses_majority_label(spark):
    docs = make_corpus(spark, [(n, "a") for n in range(100)] + [(1, "b")] * 50)
    labels = [(n, 0) for n in range(5, 100)]
    labels += [(1, 1), (1, 1), (1, 0), (2, 0), (2, 1), (3, 9), (777, 1)]
    sample_df = sample_labelled_documents(
        docs, frame(spark, labels, LABELS_SCHEMA), "toxic", 10, Workspace(spark)
    )
    assert collect_tuples(sample_df.where("label").select("doc_id", "class_size")) == [
        (1, 1)
    ]
    assert collect_tuples(
        sample_df.where("NOT label").groupBy("class_size").count()
    ) == [(95, 10)]
