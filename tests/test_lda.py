"""Tests for the batched LDA topic model, using Spark ML as the reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from peerlake.models import lda

FEATURES, TOPICS = 60, 3


def make_corpus(size: int) -> list[dict]:
    """Generate documents of widely varying length, with near-zero weights and repeated features."""
    rng, documents = Random(size), []
    for key in range(size):
        features = rng.choices(
            range(key % 3, FEATURES, 2), k=rng.choice([1, 3, 10, 80])
        )
        weights = rng.choices([0.001, 1.0, 2.0, 40.0], k=len(features))
        documents.append({"key": key, "features": features, "weights": weights})
    return documents


@pytest.mark.parametrize(("size", "seed"), [(90, 1), (1, -7)])
def test_model_and_topic_mixtures_match_spark_ml(spark, settings, size, seed):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rows = make_corpus(size)
    for row in rows:
        summed_weights = np.bincount(row["features"], row["weights"])
        row["vector"] = Vectors.sparse(
            FEATURES, {n: summed_weights[n] for n in row["features"]}
        )
    documents_df = (
        spark.createDataFrame(rows).repartition(2, "key").sortWithinPartitions("key")
    )
    spark_lda = LDA(
        k=TOPICS, maxIter=4, seed=seed, subsamplingRate=1.0, learningOffset=1.0
    )
    expected = spark_lda.setFeaturesCol("vector").fit(documents_df)

    model = lda.fit(documents_df, FEATURES, TOPICS, passes=4, seed=seed)
    assert model.masses.T == pytest.approx(expected.topicsMatrix().toArray(), rel=1e-9)
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-9
    )
    mixtures = dict(
        lda.with_topic_mixtures(model, documents_df.drop("vector")).collect()
    )
    assert len(mixtures) == size
    for row in expected.transform(documents_df).collect():
        assert mixtures[row.key] == pytest.approx(list(row.topicDistribution), rel=1e-9)


def test_inference_batches_documents_into_few_bounded_blocks(monkeypatch):
    documents = pa.RecordBatch.from_pylist(make_corpus(4000))
    likelihoods = np.random.default_rng(1).random((FEATURES, TOPICS))
    prior = np.full(TOPICS, 0.1)
    initial_gamma = np.ones((4000, TOPICS))
    unbatched = [
        lda._infer_document_topics(
            likelihoods, prior, documents[n : n + 1], initial_gamma[:1]
        )
        for n in range(20)
    ]
    original_refine, block_sizes = lda._refine, []

    def refine_spy(block_likelihoods, weights, *args):
        block_sizes.append(weights.size)
        return original_refine(block_likelihoods, weights, *args)

    monkeypatch.setattr(lda, "_refine", refine_spy)
    batched = lda._infer_document_topics(likelihoods, prior, documents, initial_gamma)
    assert batched[:20] == pytest.approx(np.concatenate(unbatched), rel=1e-9)
    assert (
        len(block_sizes) <= len(documents) / 50
        and max(block_sizes) <= lda.BLOCK_FEATURES + 80
    )
