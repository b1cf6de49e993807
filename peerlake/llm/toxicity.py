"""Tag toxic spans with a linear-chain CRF, and score documents from its marginals.

The CRF is trained on token labels. When only document labels are available, a token is labelled
toxic if it occurs in a toxic document and has a lexical feature (word, prefix or suffix) that is
far more frequent in toxic documents than in clean ones. Scores depend only on the text.

Training uses a bounded sample. Scoring reads every word of every text without a shuffle, so
duplicate rows get identical results. Null and empty texts have no spans and score zero.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, length

from peerlake.llm.batches import apply_batch_udf, iter_slices
from peerlake.llm.crf import ChainCrf, fit_chain_crf, minimise_lbfgs
from peerlake.llm.documents import sanitise_text
from peerlake.llm.labels import sample_labelled_documents
from peerlake.llm.words import TokenizedTexts
from peerlake.workspace import Workspace

ASSESSMENT_SCHEMA = "struct<score: double, spans: array<struct<start: int, end: int, marginal: double>>>"

_PREFIXES, _SUFFIXES = (3, 4, 5, 6), (3, 5)
# Offsets added to a word's hash when it is used as a previous-word or next-word feature.
_AS_PREVIOUS = np.uint64(100)
_AS_NEXT = np.uint64(200)

# Thresholds for a discriminative feature: its count in toxic documents, its lift over clean
# documents, and its log-likelihood ratio.
_MIN_USES, _MIN_LIFT, _MIN_EVIDENCE = 4, 12, 12
_LABELLING_PASSES = 3
_WEAK_SIGNAL_THRESHOLD = 0.25
# Train on context windows around toxic tokens, hard negatives and a strided sample of the rest.
_CONTEXT_WORDS, _PLAIN_STRIDE = 2, 150


class _Tokens(NamedTuple):
    """Texts encoded as word ids. ``spellings`` has a column of feature hashes per distinct word."""

    spellings: np.ndarray
    word: np.ndarray
    text: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.diff(self.text, prepend=-1) != 0

    def features(self, indices: np.ndarray) -> np.ndarray:
        """Return the lexical, previous-word and next-word features of the given tokens."""
        hashes = self.spellings[0]
        starts = self.starts
        next_indices = (indices + 1) % max(len(self.word), 1)
        previous_features = (
            hashes[self.word[indices - 1]] * ~starts[indices] + _AS_PREVIOUS
        )
        next_features = (
            hashes[self.word[next_indices]] * ~starts[next_indices] + _AS_NEXT
        )
        return np.vstack(
            [self.spellings[:, self.word[indices]], previous_features, next_features]
        )

    def marginals(self, crf: ChainCrf) -> np.ndarray:
        """Compute CRF marginals for all tokens, looking up weights once per distinct word."""
        hashes = np.append(self.spellings[0], np.uint64(0))
        starts = self.starts
        previous_ids = np.where(starts, -1, np.roll(self.word, 1))
        next_ids = np.roll(np.where(starts, -1, self.word), -1)
        scores = crf.weights_of(self.spellings).sum(axis=0)[self.word]
        scores += crf.weights_of(hashes + _AS_PREVIOUS)[previous_ids]
        scores += crf.weights_of(hashes + _AS_NEXT)[next_ids]
        return crf.marginals(scores, starts)

    def aggregates(self, marginals: np.ndarray, num_texts: int) -> np.ndarray:
        """Return per-text features: intercept, log toxic token count and log rate per 100 words."""
        # Ignore low marginals so thousands of harmless words cannot add up to a high score.
        toxic_counts = np.bincount(
            self.text, marginals * (marginals > _WEAK_SIGNAL_THRESHOLD), num_texts
        )
        token_counts = np.bincount(self.text, minlength=num_texts)
        toxic_rates = (
            100 * np.bincount(self.text, marginals**2, num_texts) / (token_counts + 100)
        )
        return np.c_[
            np.ones(num_texts), np.log(toxic_counts + 0.1), np.log(toxic_rates + 0.1)
        ]


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic regression weights that map aggregated marginals to a score."""

    crf: ChainCrf
    calibration: np.ndarray

    def assess(self, text: Column | str = "text") -> Column:
        """Return a toxicity ``score`` from 0 to 1 and toxic ``spans`` as code point offsets."""
        return apply_batch_udf(
            self.assess_texts, ASSESSMENT_SCHEMA, sanitise_text(text)
        )

    def assess_texts(self, texts: pa.Array) -> list[tuple[float, list]]:
        words = TokenizedTexts(texts.to_pylist())
        tokens = _tokens(words)
        marginals = tokens.marginals(self.crf)
        scores = _sigmoid(tokens.aggregates(marginals, len(texts)) @ self.calibration)
        spans = [[] for _ in range(len(texts))]
        toxic_indices = np.flatnonzero(marginals > 0.5)
        run_starts = np.flatnonzero(
            np.diff(toxic_indices + tokens.text[toxic_indices], prepend=-2) > 1
        )
        for run in np.split(toxic_indices, run_starts)[1:]:
            text_id = tokens.text[run[0]]
            spans[text_id].append(
                (*words.span(text_id, run[0], run[-1]), marginals[run].max())
            )
        return list(zip(scores * (np.diff(words.first) > 0), spans, strict=True))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 2500,
    chars_per_class: int = 8_000_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``), cleaned by ``sample_labelled_documents``.

    The sample has at most ``docs_per_class`` whole documents and ``chars_per_class`` characters per
    class. If it has no toxic documents, the model gives every text a score near zero.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.stage(
            sample_labelled_documents(docs, labels, "toxic", docs_per_class, workspace)
        )
        remaining_chars = {False: chars_per_class, True: chars_per_class}
        selected_draws = []
        for draw, label, text_length in sorted(
            sample.select("draw", "label", length("text")).collect()
        ):
            if text_length <= remaining_chars[label]:
                remaining_chars[label] -= text_length
                selected_draws.append(draw)
        draws_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_draws, pa.int64())})
        )
        training_data = (
            sample.join(broadcast(draws_df), "draw", "left_semi")
            .toArrow()
            .sort_by("draw")
        )
    is_toxic = np.array(training_data["label"], bool)
    weights = np.array(training_data["class_size"]) / np.where(
        is_toxic, is_toxic.sum(), (~is_toxic).sum()
    )
    return fit_toxicity(training_data["text"].combine_chunks(), is_toxic, weights)


def fit_toxicity(
    texts: pa.Array,
    is_toxic: np.ndarray,
    weights: np.ndarray | None = None,
    spans: list[list[tuple[int, int]]] | None = None,
) -> ToxicityModel:
    """Fit a model to a sample, taking token labels from each text's toxic ``spans`` if given."""
    tokens = _tokenize_sample(texts)
    tags = (
        _tags_from_documents(tokens, is_toxic)
        if spans is None
        else _tags_from_spans(texts, spans)
    )

    # Hard negative mining: the second fit also includes tokens that the first one got wrong.
    training_mask = tags | (np.arange(len(tags)) % _PLAIN_STRIDE == 0)
    for _ in range(2):
        context_indices = np.flatnonzero(training_mask)[:, None] + np.arange(
            -_CONTEXT_WORDS, _CONTEXT_WORDS + 1
        )
        indices = np.unique(context_indices.clip(0, len(tags) - 1))
        starts = tokens.starts[indices] | (np.diff(indices, prepend=-2) > 1)
        crf = fit_chain_crf(tokens.features(indices), tags[indices], starts)
        marginals = tokens.marginals(crf)
        training_mask |= marginals > 0.02

    weights = np.ones(len(is_toxic)) if weights is None else weights
    aggregates = tokens.aggregates(marginals, len(is_toxic))
    return ToxicityModel(crf, _fit_calibration(aggregates, is_toxic, weights))


def _tokens(words: TokenizedTexts) -> _Tokens:
    word_ids, hashes = pd.factorize(words.hashes)
    representative_indices = np.empty(len(hashes), int)
    representative_indices[word_ids] = np.arange(len(word_ids))
    start = words.starts[representative_indices]
    end = words.ends[representative_indices]
    prefixes = [
        words.characters.of(start, np.minimum(start + size, end)) for size in _PREFIXES
    ]
    suffixes = [
        words.characters.of(np.maximum(end - size, start), end) for size in _SUFFIXES
    ]
    feature_hashes = np.stack([hashes, *prefixes, *suffixes])
    feature_hashes += np.arange(len(feature_hashes), dtype=np.uint64)[:, None]
    token_counts = np.diff(words.first)
    return _Tokens(
        feature_hashes,
        word_ids,
        np.repeat(np.arange(len(token_counts), dtype=np.int32), token_counts),
    )


def _tokenize_sample(texts: pa.Array) -> _Tokens:
    """Tokenize texts in chunks to limit memory use, then merge the vocabularies."""
    token_chunks = [_tokens(TokenizedTexts([]))]
    word_offset = 0
    text_offset = 0
    for chunk in iter_slices(texts):
        feature_hashes, word_ids, text_ids = _tokens(TokenizedTexts(chunk.to_pylist()))
        token_chunks.append(
            _Tokens(feature_hashes, word_ids + word_offset, text_ids + text_offset)
        )
        word_offset = word_offset + feature_hashes.shape[1]
        text_offset = text_offset + len(chunk)
    feature_hashes, word_ids, text_ids = map(np.hstack, zip(*token_chunks, strict=True))
    _, unique_indices, merged_ids = np.unique(
        feature_hashes[0], return_index=True, return_inverse=True
    )
    return _Tokens(feature_hashes[:, unique_indices], merged_ids[word_ids], text_ids)


def _tags_from_spans(texts: pa.Array, spans: list[list[tuple[int, int]]]) -> np.ndarray:
    tags = [np.zeros(0, bool)]
    for text, toxic_spans in zip(texts.to_pylist(), spans, strict=True):
        starts, ends = TokenizedTexts([text]).span(0, ..., ...)
        span_starts, span_ends = np.reshape(toxic_spans, (-1, 2, 1)).transpose(1, 0, 2)
        tags.append(((starts < span_ends) & (ends > span_starts)).any(axis=0))
    return np.concatenate(tags)


def _tags_from_documents(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Tag tokens that occur in toxic documents and have a discriminative lexical feature."""
    in_toxic_doc = is_toxic[tokens.text]
    word_ids = tokens.word
    vocab_size = tokens.spellings.shape[1]
    # Count each word once per document and trigram context, so duplicates do not inflate counts.
    indices = np.flatnonzero(
        ~pd.Index(word_ids * len(is_toxic) + tokens.text).duplicated()
    )
    trigram_keys = (
        np.roll(word_ids, 1)[indices] * vocab_size + word_ids[indices]
    ) * vocab_size + np.roll(word_ids, -1)[indices]
    indices = indices[~pd.Index(2 * trigram_keys + in_toxic_doc[indices]).duplicated()]
    candidate_indices = indices[in_toxic_doc[indices]]
    clean_word_ids = word_ids[indices[~in_toxic_doc[indices]]]
    if not len(clean_word_ids):
        return in_toxic_doc

    # Exclude already matched documents after each pass so rarer toxic words can be detected.
    is_discriminative = np.zeros(vocab_size, bool)
    for _ in range(_LABELLING_PASSES):
        if len(candidate_indices):
            is_discriminative |= _find_discriminative_words(
                tokens.spellings, word_ids[candidate_indices], clean_word_ids
            )
            doc_has_match = (
                np.bincount(tokens.text, is_discriminative[word_ids], len(is_toxic)) > 0
            )
            candidate_indices = candidate_indices[
                ~doc_has_match[tokens.text[candidate_indices]]
            ]
    return in_toxic_doc & is_discriminative[word_ids]


def _find_discriminative_words(
    feature_hashes: np.ndarray,
    candidate_word_ids: np.ndarray,
    clean_word_ids: np.ndarray,
) -> np.ndarray:
    """Flag each distinct word with a feature overrepresented in candidate versus clean tokens."""
    base_rate = len(candidate_word_ids) / (
        len(candidate_word_ids) + len(clean_word_ids)
    )
    word_counts = [
        np.bincount(word_ids, minlength=feature_hashes.shape[1])
        for word_ids in (candidate_word_ids, clean_word_ids)
    ]
    is_discriminative = np.zeros(feature_hashes.shape[1], bool)
    for hashes in feature_hashes:
        feature_ids, _ = pd.factorize(hashes)
        toxic_counts, clean_counts = (
            np.bincount(feature_ids, counts) + 1e-9 for counts in word_counts
        )
        total = toxic_counts + clean_counts
        log_likelihood_ratio = toxic_counts * np.log(
            toxic_counts / total / base_rate
        ) + clean_counts * np.log(clean_counts / total / (1 - base_rate))
        lift = toxic_counts / clean_counts * (1 - base_rate) / base_rate
        is_discriminative |= (
            (toxic_counts >= _MIN_USES)
            & (lift >= _MIN_LIFT)
            & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )[feature_ids]
    return is_discriminative


def _fit_calibration(
    aggregates: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    if not is_toxic.any():
        return np.array([-20.0, 0, 0])
    weights = weights / weights.mean()

    def compute_loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = aggregates @ coefficients
        loss = (
            weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + coefficients @ coefficients / 2
        )
        return (
            loss,
            (weights * (_sigmoid(logits) - is_toxic)) @ aggregates + coefficients,
        )

    return minimise_lbfgs(compute_loss_and_gradient, np.zeros(aggregates.shape[1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
