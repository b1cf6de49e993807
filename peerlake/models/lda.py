"""Latent Dirichlet allocation, following Hoffman et al., "Online Learning for LDA" (2010).

Each pass is one Spark job: tasks infer topic mixtures for hundreds of documents at a time, and
Spark aggregates the sufficient statistics by feature. The driver holds only the model.

Given the same seed and partitioning, the model matches ``pyspark.ml.clustering.LDA`` with
``subsamplingRate=1`` and ``learningOffset=1``, which runs inference one document at a time.
"""

import sys
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.types import ArrayType, StructField, StructType

from peerlake.schemas import DOUBLE, LONG, struct

# Pickle the task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEARNING_DECAY = 0.51
# A document has converged once an iteration's mean absolute change across topics is at most this.
TOLERANCE = 1e-3
# Approximate number of features per inference block, chosen to fit in the CPU cache.
BLOCK_FEATURES = 1 << 15
# Approximate cost of building a block, measured in iterations on that block.
_STEPS_PER_NEW_BLOCK = 4
# As in Spark ML, inference uses the same initial values regardless of the training seed.
_MIXTURE_SEED = 1_421_925_485
_TINY = 1e-100
_BERNOULLI = (1 / 6, -1 / 30, 1 / 42, -1 / 30, 5 / 66, -691 / 2730, 7 / 6, -3617 / 510)
_DIGAMMA_TERMS = tuple(bernoulli / (2 * n) for n, bernoulli in enumerate(_BERNOULLI, 1))


class LdaModel(NamedTuple):
    """Dirichlet parameters: topic-feature ``masses`` (lambda), document-topic ``prior`` (alpha)."""

    masses: np.ndarray
    prior: np.ndarray


def fit(
    documents: DataFrame, features: int, topics: int, passes: int, seed: int
) -> LdaModel:
    """Fit LDA to documents with non-empty arrays of zero-based ``features`` and ``weights``."""
    if topics < 2 or passes < 0:
        raise ValueError("topics must be at least 2, and passes at least 0")
    spark = documents.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    seeds = deque(rng.nextLong() for _ in range(1 + 2 * passes))
    initial_lambda = _sample_initial_values(
        spark, [seeds.popleft()], topics * features
    ).reshape(topics, features)
    model = LdaModel(initial_lambda, np.full(topics, 1 / topics))
    num_updates = 0
    id_cols = {"task": spark_partition_id(), "document": monotonically_increasing_id()}
    documents = documents.select("features", "weights").withColumns(id_cols).persist()
    try:
        num_partitions = documents.agg(F.max("task")).first()[0] + 1
        for _ in range(passes):
            # As in Spark ML, each pass samples all documents with replacement at fraction 1.0.
            sampled_docs = documents.sample(True, 1.0, seeds.popleft())
            starts = _sample_initial_values(
                spark, range(seeds[0], seeds[0] + num_partitions), topics
            )
            if updated_model := _update_model(
                model, sampled_docs, starts, rate=(2 + num_updates) ** -LEARNING_DECAY
            ):
                model, num_updates = updated_model, num_updates + 1
                seeds.popleft()
    finally:
        documents.unpersist()
    return model


def with_topic_mixtures(model: LdaModel, documents: DataFrame) -> DataFrame:
    """Replace ``features`` and ``weights`` with ``mixture``, an array of topic proportions."""
    initial_gamma = _sample_initial_values(
        documents.sparkSession, [_MIXTURE_SEED], len(model.prior)
    )
    passthrough_schema = documents.drop("features", "weights").schema
    likelihoods = _feature_likelihoods(model)
    prior = model.prior

    def infer_mixtures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gamma = _infer_document_topics(
                likelihoods, prior, batch, initial_gamma.repeat(len(batch), axis=0)
            )
            mixtures = pa.array(
                list(gamma / gamma.sum(axis=1)[:, None]), pa.list_(pa.float64())
            )
            yield batch.select(passthrough_schema.names).append_column(
                "mixture", mixtures
            )

    return documents.mapInArrow(
        infer_mixtures,
        StructType([*passthrough_schema, StructField("mixture", ArrayType(DOUBLE))]),
    )


def _sample_initial_values(
    spark: SparkSession, seeds: Iterable[int], size: int
) -> np.ndarray:
    """Sample one row of initial values per seed, using the same generator as Spark ML."""
    jvm = spark._jvm
    distributions = spark._jvm.breeze.stats.distributions
    rng = jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma_dist = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_parts[0], seed_parts[1] = (
            np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
        )
        rng.setSeed(seed_parts)
        rows.append(gamma_dist.sample(size).mkString(" ").split())
    return np.array(rows, float)


def _update_model(
    model: LdaModel, sampled_docs: DataFrame, starts: np.ndarray, rate: float
) -> LdaModel | None:
    """Apply one online update with learning rate ``rate``. Return None if the sample is empty."""
    topic_cols = [f"topic_{topic}" for topic in range(len(model.prior))]
    compute_counts = partial(
        _compute_expected_counts,
        _feature_likelihoods(model),
        model.prior,
        starts,
        topic_cols,
    )
    counts = sampled_docs.mapInArrow(
        compute_counts, struct(feature=LONG, **dict.fromkeys(topic_cols, DOUBLE))
    )
    totals = counts.groupBy("feature").sum(*topic_cols).toArrow().sort_by("feature")
    if not len(totals):
        return None
    feature_indices, *stats = [column.to_numpy() for column in totals.columns]
    stats = np.array(stats)
    lambda_hat = np.full(model.masses.shape, 1 / len(topic_cols))
    lambda_hat[:, feature_indices[2:]] += stats[:, 2:]
    prior = model.prior + rate * _newton_step(model.prior, stats[:, 1] / stats[:, 0])
    return LdaModel(
        (1 - rate) * model.masses + rate * lambda_hat,
        prior if prior.min() > 0 else model.prior,
    )


def _newton_step(prior: np.ndarray, mean_elog_theta: np.ndarray) -> np.ndarray:
    """Compute the Newton step for the prior from the mean expected log topic proportions."""
    gradient = mean_elog_theta - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    return (correction - gradient) / hessian_diag


def _compute_expected_counts(
    likelihoods: np.ndarray,
    prior: np.ndarray,
    starts: np.ndarray,
    topic_cols: list[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute expected topic-feature counts, summed over a partition's documents.

    Sentinel feature -2 holds the document count, and -1 the summed expected log topic proportions.
    """
    stats = np.zeros((len(prior), 2 + len(likelihoods)))
    likelihoods_by_topic = likelihoods.T.copy()
    for batch in batches:
        doc_ids = batch["document"].to_numpy()
        _, first_indices, sample_counts = np.unique(
            doc_ids, return_index=True, return_counts=True
        )
        unique_docs = batch.take(first_indices)
        gamma = _infer_document_topics(
            likelihoods, prior, unique_docs, starts[unique_docs["task"].to_numpy()]
        )
        elog_theta = _dirichlet_expectation(gamma).T
        stats[:, 0] += sample_counts.sum()
        stats[:, 1] += (elog_theta * sample_counts).sum(axis=1)
        sizes, features, weights = _flat(unique_docs)
        exp_elog_theta = np.exp(elog_theta)
        phi_norm = np.full(len(features), _TINY)
        for topic, topic_likelihoods in enumerate(likelihoods_by_topic):
            phi_norm += (
                exp_elog_theta[topic].repeat(sizes) * topic_likelihoods[features]
            )
        scaled_weights = weights * sample_counts.repeat(sizes) / phi_norm
        for topic, topic_likelihoods in enumerate(likelihoods_by_topic):
            topic_weights = exp_elog_theta[topic].repeat(sizes) * scaled_weights
            stats[topic, 2:] += topic_likelihoods * np.bincount(
                features, topic_weights, len(topic_likelihoods)
            )
    nonzero_cols = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch(
        [nonzero_cols - 2, *stats[:, nonzero_cols]], ["feature", *topic_cols]
    )


def _flat(documents: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document sizes and the flattened feature and weight arrays."""
    features = documents["features"]
    weights = documents["weights"].flatten().to_numpy()
    return (
        features.value_lengths().to_numpy(),
        features.flatten().to_numpy().astype(int),
        weights,
    )


def _infer_document_topics(
    likelihoods: np.ndarray,
    prior: np.ndarray,
    documents: pa.RecordBatch,
    starts: np.ndarray,
) -> np.ndarray:
    """Iterate each document's variational topic parameters (gamma) from ``starts`` to convergence.

    Documents of similar size are padded into blocks. Unconverged ones are regrouped in new blocks.
    """
    sizes, features, weights = _flat(documents)
    offsets = sizes.cumsum() - sizes
    gamma = starts.copy()
    pending = np.argsort(-sizes)
    while len(pending):
        unconverged = []
        while len(pending):
            width = sizes[pending[0]]
            num_docs = np.count_nonzero(
                sizes[pending[: BLOCK_FEATURES // width + 1]] * 4 >= width
            )
            block = pending[:num_docs]
            pending = pending[num_docs:]
            valid_mask = np.arange(width) < sizes[block, None]
            indices = (offsets[block, None] + np.arange(width)) * valid_mask
            block_likelihoods = (
                likelihoods.take(features[indices], axis=0).transpose(0, 2, 1).copy()
            )
            gamma[block], is_active = _refine(
                block_likelihoods, weights[indices] * valid_mask, prior, gamma[block]
            )
            unconverged.append(block[is_active])
        pending = np.concatenate(unconverged)
    return gamma


def _refine(
    likelihoods: np.ndarray, weights: np.ndarray, prior: np.ndarray, gamma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until the block converges or is cheaper to rebuild without its converged documents.

    Returns the updated ``gamma`` and a mask of the unconverged documents.
    """
    is_active = np.ones(len(gamma), bool)
    wasted_steps = 0
    while is_active.any() and wasted_steps < _STEPS_PER_NEW_BLOCK * len(gamma):
        exp_elog_theta = np.exp(_dirichlet_expectation(gamma))
        scaled_weights = weights / (
            (exp_elog_theta[:, None] @ likelihoods)[:, 0] + _TINY
        )
        next_gamma = (
            exp_elog_theta * (likelihoods @ scaled_weights[:, :, None])[:, :, 0] + prior
        )
        mean_change = np.abs(next_gamma - gamma).sum(axis=1) / len(prior)
        gamma = np.where(is_active[:, None], next_gamma, gamma)
        is_active &= mean_change > TOLERANCE
        wasted_steps += np.count_nonzero(~is_active)
    return gamma, is_active


def _feature_likelihoods(model: LdaModel) -> np.ndarray:
    """Return the feature-by-topic matrix of likelihoods, ``exp(E[log beta])``."""
    return np.exp(_dirichlet_expectation(model.masses)).T.copy()


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Compute ``E[log X]`` for ``X ~ Dirichlet(alpha)`` along the last axis."""
    psi = _digamma(np.concatenate([alpha, alpha.sum(axis=-1, keepdims=True)], axis=-1))
    return psi[..., :-1] - psi[..., -1:]


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma, underestimating by up to 3e-9 to match Spark ML.

    Any difference from Spark ML's value would be amplified over the training passes.
    """
    bias = _asymptotic_series((0, 1 / 60, -1 / 126), np.maximum(x, x + np.ceil(49 - x)))
    x, correction = _shift_by_recurrence(x, 1)
    return (
        np.log(x) - 0.5 / x - _asymptotic_series(_DIGAMMA_TERMS, x) - correction - bias
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    x, correction = _shift_by_recurrence(x, 2)
    return (1 + 0.5 / x + _asymptotic_series(_BERNOULLI, x)) / x + correction


def _shift_by_recurrence(x: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``x + 8``, where the asymptotic series is accurate, and the recurrence correction."""
    return x + 8, sum((x + step) ** -power for step in range(8))


def _asymptotic_series(coefficients: tuple[float, ...], x: np.ndarray) -> np.ndarray:
    """Evaluate ``c[0] / x**2 + c[1] / x**4 + ...`` for coefficients ``c`` by Horner's method."""
    total, inverse_square = 0.0, 1 / (x * x)
    for coefficient in coefficients[::-1]:
        total = (total + coefficient) * inverse_square
    return total
