"""Detect benchmark contamination in documents using word-level edit distance.

An item that allows k edits is split into k + 1 pieces. By the pigeonhole principle at least one
piece is unedited, so exact piece lookups find every match. The window around each hit is then
verified with Myers' bit-parallel edit distance. Case, punctuation and whitespace are ignored.

A benchmark of up to ``block_chars`` characters is shipped in the task closure, so the corpus is not
shuffled. Larger benchmarks are split into blocks of that size, and each additional block requires
another pass over the corpus.

Null and empty texts have no matches. Items shorter than ``min_words`` words, including null items,
are ignored because they would match by chance. Items are deduplicated, and a missing item id is
reported as null.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    concat,
    explode,
    sort_array,
)

from peerlake.llm.batches import apply_batch_udf, iter_slices
from peerlake.llm.documents import (
    join_document_results,
    document_key,
    unique_column_name,
    sanitise_text,
)
from peerlake.llm.words import RangeHashes, TokenizedTexts
from peerlake.workspace import stage

LEAKS_SCHEMA = "array<struct<item_id: long, edits: int, start: int, end: int>>"

# Maximum number of words in a piece's lookup key. Bounds the number of passes over a text.
_KEY_WORDS = 8
_PREFILTER_BITS = 22


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 8,
    block_chars: int = 16_000_000,
    name: str = "leaks",
) -> DataFrame:
    """Add an array column with the best match per benchmark item (``item_id``, ``text``) found.

    An item matches if inserting, deleting or replacing at most ``error_rate`` of its words gives a
    passage of the text. Ties go to the first match. Offsets are in code points.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and less than 1")

    def search_block(items: list[Row]) -> Column:
        return apply_batch_udf(
            PieceIndex(items, error_rate, min_words).search,
            LEAKS_SCHEMA,
            sanitise_text(),
        )

    def stage_block_matches(items: list[Row]) -> DataFrame:
        return stage(
            docs.select(document_key().alias("document"), explode(search_block(items)))
        )

    blocks = _blocks(benchmark, block_chars)
    matches = search_block(next(blocks))
    if staged_dfs := list(map(stage_block_matches, blocks)):
        grouped_matches = reduce(DataFrame.union, staged_dfs).groupBy("document")
        docs = join_document_results(
            docs, grouped_matches.agg(collect_set("col").alias(name))
        )
        matches = concat(matches, coalesce(name, array()))
    return docs.withColumn(name, sort_array(matches))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a match, returning only the input columns."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        find_leaks(docs, benchmark, name=leaks_col, **options)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of ``pattern`` in ``text``.

    See Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). The bit vectors
    encode the +1 and -1 vertical and horizontal deltas of the edit distance matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_plus = full_mask
    v_minus = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus)
        h_minus = v_plus & diag_zero
        distance += bool(h_plus & last_row_bit) - bool(h_minus & last_row_bit)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = h_plus << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class PieceIndex:
    """Search index for one benchmark block, storing word hashes and item pieces sorted by hash."""

    def __init__(self, items: list[Row], error_rate: float, min_words: int):
        self._ids = [item_id for item_id, _ in items]
        texts = pa.array([text for _, text in items], pa.string())
        hashes, counts = [np.zeros(0, np.uint64)], [[0]]
        for batch in iter_slices(texts):
            words = TokenizedTexts(batch.to_pylist())
            hashes.append(words.hashes)
            counts.append(np.diff(words.first))
        self._words = np.concatenate(hashes)
        self._first = np.concatenate(counts).cumsum()
        lengths = np.diff(self._first)
        self._budgets = (lengths * error_rate + 1e-9).astype(int)

        piece_counts = (self._budgets + 1) * (lengths >= max(min_words, 1))
        item_idx = np.repeat(np.arange(len(items)), piece_counts)
        piece_idx = (
            np.arange(len(item_idx)) - (piece_counts.cumsum() - piece_counts)[item_idx]
        )
        offset, end = (
            (piece_idx + step) * lengths[item_idx] // piece_counts[item_idx]
            for step in (0, 1)
        )
        start = self._first[item_idx] + offset
        size = np.minimum(end - offset, _KEY_WORDS)
        keys = RangeHashes(self._words).of(start, start + size)
        self._keys = np.sort(keys)
        self._pieces = np.c_[item_idx, offset][keys.argsort()]
        self._sizes = np.unique(size).tolist()
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_slots(keys)] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        words = TokenizedTexts(texts.to_pylist())
        leaks = [[] for _ in range(len(texts))]
        for item_idx, candidates in self._origins(words):
            pattern = self._words[
                self._first[item_idx] : self._first[item_idx + 1]
            ].tolist()
            max_edits, best = self._budgets[item_idx], {}
            for text_idx, low, high in _find_candidate_windows(
                words, *candidates, len(pattern), max_edits
            ):
                edits, end = find_best_match(pattern, words.hashes[low:high].tolist())
                if edits <= max_edits and (
                    text_idx not in best or edits < best[text_idx][0]
                ):
                    best[text_idx] = edits, low, low + end
            for text_idx, (edits, low, end) in best.items():
                _, length = find_best_match(
                    pattern[::-1], words.hashes[low:end][::-1].tolist()
                )
                span = words.span(text_idx, end - length, end - 1)
                leaks[text_idx].append((self._ids[item_idx], edits, *span))
        return leaks

    def _origins(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
        """Yield (item index, (hit positions, implied item starts)) for each item with hits."""
        range_hashes = RangeHashes(words.hashes)
        hits = defaultdict(list)
        for size in (size for size in self._sizes if size <= len(words.hashes)):
            keys = range_hashes.of(
                slice(len(words.hashes) - size + 1), slice(size, None)
            )
            positions = np.flatnonzero(self._sieve[_prefilter_slots(keys)])
            low, high = (
                np.searchsorted(self._keys, keys[positions], side)
                for side in ("left", "right")
            )
            for position, *piece_range in np.c_[positions, low, high][
                low < high
            ].tolist():
                hits[tuple(piece_range)].append(position)
        hits_by_item = defaultdict(list)
        for (low, high), positions in hits.items():
            for item_idx, offset in self._pieces[low:high].tolist():
                hits_by_item[item_idx].append((positions, offset))
        for item_idx, item_hits in hits_by_item.items():
            positions = np.concatenate([positions for positions, _ in item_hits])
            yield item_idx, (
                positions,
                np.concatenate(
                    [np.subtract(positions, offset) for positions, offset in item_hits]
                ),
            )


def _prefilter_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)


def _find_candidate_windows(
    words: TokenizedTexts,
    hits: np.ndarray,
    item_starts: np.ndarray,
    length: int,
    max_edits: int,
) -> list:
    """Return [text index, start word, end word] windows around the hits, merging overlaps."""
    text_idx = words.text_of(hits)
    low = np.maximum(item_starts - max_edits, words.first[text_idx])
    high = np.minimum(item_starts + length + max_edits, words.first[text_idx + 1])
    merged = []
    for window in sorted(np.c_[text_idx, low, high].tolist()):
        if merged and window[1] < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], window[2])
        else:
            merged.append(window)
    return merged


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[Row]]:
    """Stream distinct items to the driver one block at a time. Always yields at least one block."""
    block, size = [], 0
    for item in (
        benchmark.select("item_id", sanitise_text()).distinct().toLocalIterator()
    ):
        if block and size + len(item[1]) >= block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item[1]) + 1
    yield block
