"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
the same pair. Each prefix of a text therefore has exactly one valid last token: the one that ends
at that position and forms a valid pair with the last token of the preceding prefix. Computing it
for all prefixes takes linear time. Later bytes never change earlier entries, so appends and edits
give the same result as a full re-encode.

Texts are processed independently, so there is no shuffle and duplicate rows get identical results.
Null or empty text encodes to no tokens, and null ids decode to empty bytes. There are no special
tokens.
"""

import base64
import math
from array import array
from bisect import bisect_left
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import accumulate, islice, pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import lit

from peerlake.llm.batches import apply_row_udf, apply_batch_udf
from peerlake.llm.documents import sanitise_text
from peerlake.llm.pieces import pretokenize

# A space after non-whitespace always starts a pre-tokenized piece, regardless of context.
_NEXT_BOUNDARY = regex.compile(r"\S ")
_PREVIOUS_BOUNDARY = regex.compile(r"\S ", regex.REVERSE)

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Sentinel for no token (e.g. before the first byte), the trie root and a missing trie edge.
_NONE = -1
_MAX_CACHE_ENTRIES = 500_000


class _BoundedCache(dict):
    """Memoisation cache that is cleared completely when it reaches its size limit."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Hashable):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Vocabulary:
    """BPE vocabulary of ranked byte strings. A token's rank is its id; lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._by_id = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.binary()
        )
        self._halves = {
            ranks[token]: pair for token in ranks if (pair := self._last_merge(token))
        }
        for rank, merge_pair in self._halves.items():
            if any(part > rank and part in self._halves for part in merge_pair):
                raise ValueError(
                    f"token {rank} is ranked before a token that it is merged from"
                )

        # Build a trie of the tokens reachable by merging. An edge's index is its target node id.
        reachable = {
            token: r
            for token, r in ranks.items()
            if len(token) == 1 or r in self._halves
        }
        prefixes = sorted(
            {token[: size + 1] for token in reachable for size in range(len(token))}
        )
        node_ids = {prefix: i for i, prefix in enumerate([b"", *prefixes], start=_NONE)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes]
        )
        self._token_at = np.array(
            [*(reachable.get(prefix, _NONE) for prefix in prefixes), _NONE]
        )
        # Map each token to its longest proper suffix that is also a reachable token.
        self._shorter = {
            reachable[token]: next(
                reachable[token[n:]]
                for n in range(1, len(token))
                if token[n:] in reachable
            )
            for token in reachable
            if len(token) > 1
        }
        self._sizes = pc.binary_length(self._by_id).to_pylist()
        self._valid_pairs = _BoundedCache(self._stay_apart)
        self._encoded = {}

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def last_tokens(self, data: bytes, known: Iterable[int] = ()) -> list[int]:
        """Return the last token of each non-empty prefix, resuming after the ``known`` entries."""
        last_ids = [_NONE, *known]
        self._extend(last_ids, self._longest_tokens([data])[len(last_ids) - 1 :])
        return last_ids[1:]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, reusing cached results for recently seen pieces."""
        pieces = pretokenize(texts)
        dict_encoded = pieces.values.dictionary_encode()
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        packed = np.array(list(map(self._encoded.get, unique_pieces)), object)
        cache_misses = np.flatnonzero(pd.isna(packed))
        packed[cache_misses] = np.array(
            list(self._packed_ids(unique_pieces[cache_misses])), object
        )
        if len(self._encoded) >= _MAX_CACHE_ENTRIES:
            self._encoded.clear()
        self._encoded.update(
            zip(unique_pieces[cache_misses], packed[cache_misses], strict=True)
        )
        buffers = _concat_parts(
            pieces, pa.array(packed, pa.binary()).take(dict_encoded.indices)
        ).to_pylist()
        return pa.array(
            [np.frombuffer(ids, np.intc) for ids in buffers], _TOKEN_IDS_TYPE
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return _concat_parts(ids, self._by_id.take(ids.flatten()))

    def edit(
        self,
        ids: list[int] | None,
        start: int | None,
        end: int | None,
        replacement: str,
    ) -> list[int]:
        """Replace code points ``start`` to ``end`` of an encoded text and return the new ids.

        A bound of None means the end of the text. Only the affected words are re-encoded.
        """
        ids, text = (
            ids or [],
            self.decode(pa.array([ids], _TOKEN_IDS_TYPE))[0].as_py().decode(),
        )
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = len(text) if end is None else min(max(end, start), len(text))
        before = _PREVIOUS_BOUNDARY.search(text, 0, start)
        after = _NEXT_BOUNDARY.search(text, end)
        left = before.start() + 1 if before else 0
        right = after.start() + 1 if after else len(text)
        offsets = list(
            accumulate((len(self._tokens[token]) for token in ids), initial=0)
        )
        first, last = (
            bisect_left(offsets, len(text[:pos].encode())) for pos in (left, right)
        )
        reencoded = self.encode(
            pa.array([text[left:start] + replacement + text[end:right]])
        )
        return [*ids[:first], *reencoded[0].as_py(), *ids[last:]]

    def _extend(self, last_ids: list[int], longest_tokens: Iterable[int]) -> None:
        """Append the unique valid last token for each additional byte to ``last_ids``."""
        valid = self._valid_pairs
        sizes = self._sizes
        suffixes = self._shorter
        vocab_size = len(self._sizes)
        for token in longest_tokens:
            while not valid[last_ids[-sizes[token]] * vocab_size + token]:
                token = suffixes[token]
            last_ids.append(token)

    def _packed_ids(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        """Yield each piece's ids as a packed int array, backtracking through its last tokens."""
        longest_tokens = iter(self._longest_tokens(pieces))
        for piece in pieces:
            last_ids = [_NONE]
            ids = array("i")
            end = len(piece)
            self._extend(last_ids, islice(longest_tokens, end))
            # A piece in the vocabulary is emitted as one token, even if unreachable by merging.
            last_ids[end] = self._ranks.get(piece, last_ids[end])
            while end:
                ids.append(last_ids[end])
                end -= self._sizes[last_ids[end]]
            yield ids[::-1].tobytes()

    def _longest_tokens(self, pieces: Iterable[bytes]) -> list[int]:
        """Find the longest token ending at each byte by traversing the trie from every offset."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        is_piece_end = np.zeros(len(data) + 1, bool)
        is_piece_end[list(accumulate(map(len, pieces)))] = True
        positions = np.arange(len(data))
        nodes = np.full(len(data), _NONE)
        longest = np.empty(len(data), int)
        while len(positions):
            nodes = self._edges.get_indexer(nodes * 256 + data[positions])
            tokens = self._token_at[nodes]
            longest[positions[tokens != _NONE]] = tokens[tokens != _NONE]
            is_active = (nodes != _NONE) & ~is_piece_end[positions + 1]
            positions = positions[is_active] + 1
            nodes = nodes[is_active]
        return longest.tolist()

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair of ids merged to form ``token``, or None if no merge produces it."""
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                return None
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return (
            (self._ranks[parts[0]], self._ranks[parts[1]]) if len(parts) == 2 else None
        )

    def _stay_apart(self, pair_key: int) -> bool:
        """Check whether two adjacent tokens re-encode to the same pair.

        Undoes their merges in reverse order, looking for a higher-priority merge across the
        token boundary.
        """
        left, right = divmod(pair_key, len(self._sizes))
        if left == _NONE:
            return True
        merges, rank_limit = self._halves, math.inf
        while (
            self._ranks.get(self._tokens[left] + self._tokens[right], math.inf)
            >= rank_limit
        ):
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Ties in rank go to the leftmost merge.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False


def _concat_parts(lists: pa.Array, parts: pa.Array) -> pa.Array:
    """Concatenate consecutive ``parts`` into one value per list, grouped by the list lengths."""
    end_offsets = pc.list_value_length(lists).fill_null(0).to_numpy().cumsum()
    return pc.binary_join(pa.ListArray.from_arrays(np.r_[0, end_offsets], parts), b"")


def encode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode a text column as arrays of token ids."""
    return apply_batch_udf(vocabulary.encode, "array<int>", sanitise_text(text))


def decode(vocabulary: Vocabulary, ids: Column) -> Column:
    """Decode token ids to bytes. An out-of-vocabulary id is an error."""
    return apply_batch_udf(vocabulary.decode, "binary", ids)


def encode_and_decode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` bytes, using a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, vocabulary.decode(ids)], ["ids", "decoded"]
        )

    return apply_batch_udf(
        round_trip, "struct<ids: array<int>, decoded: binary>", sanitise_text(text)
    )


def edit(
    vocabulary: Vocabulary, ids: Column, start: Column, end: Column, replacement: Column
) -> Column:
    """Return the ids after replacing code points ``start`` to ``end`` with ``replacement``."""
    bounds = start.cast("long"), end.cast("long")
    return apply_row_udf(
        vocabulary.edit, "array<int>", ids, *bounds, sanitise_text(replacement)
    )


def append(vocabulary: Vocabulary, ids: Column, suffix: Column) -> Column:
    """Return the ids after appending ``suffix`` to an encoded text."""
    return edit(vocabulary, ids, lit(None), lit(None), suffix)
