"""Remove repeated passages by hashing lines or paragraphs across the whole corpus.

Units are normalised and hashed, equal digests are grouped, and all but the earliest occurrence are
cut out. Grouping moves digests and offsets only. Each task first settles the repeats within a block
of its texts, so even a unit that most documents share sends two rows per block to its group.

A passage that was pasted into the middle of a line equals no whole line. Runs of sentences are
therefore units too, and so are runs of words where sentences are too long. Both are chosen by the
text nearby alone, so every copy of a passage has the same ones, wherever it stands.

Those units find a passage, but need not reach its ends. A second pass hashes every window of words
around each copy of a repeated unit, the earliest included, and cuts the later windows likewise.
Where later units lie end to end just as their earliest copies do, the whole stretch is a copy. Its
windows are known to be later ones, and are neither hashed nor moved.

Null and empty texts come back as they are. Repeated rows are one document and do not make each
other repeats. A unit that recurs within one document stays only at its first place.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lead,
    rank,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from peerlake.llm.batches import apply_row_udf, iter_slices
from peerlake.llm.documents import join_document_results, document_key, sanitise_text
from peerlake.llm.words import RangeHashes, TokenizedTexts
from peerlake.workspace import stage

# What ends a unit. White space belongs to the unit before it, and is removed with it.
_UNIT_END_PATTERNS = {
    "line": re.compile(r"\n(?:[^\S\n]*+\n)*+"),
    "paragraph": re.compile(r"\n(?:[^\S\n]*+\n)++"),
}
_SENTENCE_END = re.compile(
    rf"(?:[.!?](?=\s)|[。！？])[^\S\n]*+(?!\n)|{_UNIT_END_PATTERNS['line'].pattern}"
)
_DOCUMENT_KEY_TYPE = pa.struct(
    {"no_id": pa.bool_(), "id": pa.int64(), "text_hash": pa.int64()}
)
_UNIT_TYPE = pa.struct({"digest": pa.binary(), "start": pa.int32(), "end": pa.int32()})
_CANDIDATES_SCHEMA = pa.schema(
    {"document": _DOCUMENT_KEY_TYPE, "units": pa.list_(_UNIT_TYPE)}
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"

_BLOCK_BYTES = 16 << 20
# A window starts at every word, so a text has about this many times more windows than units.
_WINDOWS_PER_UNIT = 8
_DOCUMENTS_PER_BATCH = 200


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 25,
    passages_over: int | None = 50,
) -> DataFrame:
    """Cut later occurrences out of ``text``, and add the spans ``removed``, in original offsets.

    Units are equal if their words are, after NFKC normalisation and case folding. A unit under
    ``min_words`` words could recur by chance, so it is hashed together with as many of the next as
    it takes. Every verbatim repeat of more than ``passages_over`` words is cut from its first
    word to its last, also inside or across lines. With ``min_words=1`` and ``passages_over=None``,
    every line or paragraph stands alone. Offsets count code points, and ends are exclusive.

    A whole text under ``min_words`` words is one unit. One without words equals only exact copies.

    The second pass runs when the result is read, so store a result that is needed more than once.
    """
    if unit not in _UNIT_END_PATTERNS or min_words < 1:
        raise ValueError(
            f"a unit is one of {list(_UNIT_END_PATTERNS)} and has at least one word"
        )
    if passages_over is not None and passages_over < min_words:
        raise ValueError("a passage must be longer than the shortest unit")
    find = partial(
        units_of, unit=unit, min_words=min_words, passages_over=passages_over
    )
    texts = docs.select(document_key().alias("document"), sanitise_text().alias("text"))
    copies = stage(_find_duplicate_units(texts, find, _BLOCK_BYTES))
    if passages_over is not None:
        # This join and the last one are alike and in one plan, so one shuffle of texts serves both.
        sharing = join_document_results(
            docs, _collect_shared_and_copied_spans(copies)
        ).where("spans IS NOT NULL")
        sharing = sharing.select(
            document_key().alias("document"), sanitise_text().alias("text"), "spans.*"
        )
        around = partial(
            _find_overlapping_windows, overlap=min_words, window=passages_over + 1
        )
        copies = copies.union(
            _find_duplicate_units(sharing, around, _BLOCK_BYTES // _WINDOWS_PER_UNIT)
        )
    removals = _collect_document_spans(copies.where("later"), "removed")

    touched = col("removed").isNotNull()
    shortened = apply_row_udf(
        _remove_spans, "string", when(touched, sanitise_text()), col("removed")
    )
    return join_document_results(docs, removals).withColumns(
        {"text": coalesce(shortened, "text"), "removed": coalesce("removed", array())}
    )


def units_of(
    text: str, unit: str, min_words: int, passages_over: int | None
) -> list[tuple[bytes, int, int]]:
    """The 128-bit digest, start and end of each unit of a text."""
    words = TokenizedTexts([text])
    starts, ends = words.span(0, ..., ...)
    if len(starts) < min_words:
        whole = (
            _normalise_words(text, starts, ends)[0] if len(starts) else text.encode()
        )
        return [(xxhash.xxh3_128_digest(whole), 0, len(text))] if text else []
    units = _group_segments(text, _UNIT_END_PATTERNS[unit], starts, min_words)
    if passages_over is not None and len(starts) > passages_over:
        sentences = _group_segments(text, _SENTENCE_END, starts, min_words)
        runs = _winnow_ngrams(words.hashes, sentences, min_words, passages_over + 1)
        units = np.vstack(
            [np.hstack([runs, np.append(starts, len(text))[runs]]), sentences, units]
        )
    # Words that form a unit in several ways must not count as a repeat of themselves.
    spans = {(first, after): span for first, after, *span in units.tolist()}
    normal, at = _normalise_words(text, starts, ends)
    return [
        (xxhash.xxh3_128_digest(normal[at[a] : at[b]]), *spans[a, b])
        for a, b in sorted(spans)
    ]


def _group_segments(
    text: str, ending: re.Pattern, starts: np.ndarray, min_words: int
) -> np.ndarray:
    """Each part, with the next ones up to ``min_words``: its range of words, then of characters."""
    cuts = np.array([0, *(match.end() for match in ending.finditer(text)), len(text)])
    before = starts.searchsorted(cuts)
    first = np.flatnonzero(
        (before[1:] > before[:-1]) & (before[:-1] + min_words <= len(starts))
    )
    # The short parts that end a text have no next ones, and join the last full group instead.
    last = before.searchsorted(np.append(before[first] + min_words, len(starts)))
    groups = np.column_stack([np.append(first, first[-1]), last])
    return np.hstack([before[groups], cuts[groups]])


def _winnow_ngrams(
    hashes: np.ndarray, sentences: np.ndarray, length: int, window: int
) -> np.ndarray:
    """For each window of words that encloses no group of sentences, its run with the least hash.

    Neighbouring windows mostly choose the same run (Schleimer et al., "Winnowing", 2003).
    """
    windows = np.arange(len(hashes) - window + 1)
    following = sentences[:, 0].searchsorted(windows, "right")
    bare = windows[
        np.append(sentences[:, 1], len(hashes))[following] >= windows + window
    ]
    if not len(bare):
        return np.empty((0, 2), int)
    at = np.arange(len(hashes) - length + 1)
    runs = RangeHashes(hashes).of(at, at + length)
    keys = (runs >> np.uint64(2)).view(np.int64)
    # Among equal runs, as in one word said again and again, those that lie end to end win.
    keys += at % length - keys % length
    chosen = np.unique(
        bare + sliding_window_view(keys, window - length + 1)[bare].argmin(axis=1)
    )
    # Overlapping copies of a window may choose the same place. The next equal run shows the repeat.
    near = np.minimum(chosen[:, None] + np.arange(1, window - length + 1), at[-1])
    equal = runs[near] == runs[chosen, None]
    chosen = np.union1d(chosen, near[equal & (equal.cumsum(axis=1) == 1)])
    return np.column_stack([chosen, chosen + length])


def _find_overlapping_windows(
    text: str, shared: list[dict], copied: list[dict], overlap: int, window: int
) -> list[tuple[bytes | None, int, int]]:
    """The digest, start and end of each window with at least ``overlap`` words in ``shared`` spans.

    All copies of a repeated window enclose a repeated unit, so all of them are among these.
    The windows inside a ``copied`` stretch are never the earliest, and come as one span without
    a digest.
    """
    starts, ends = TokenizedTexts([text]).span(0, ..., ...)
    bounds = np.array([offset for span in shared for offset in span.values()])
    inside = np.append(0, np.cumsum(bounds.searchsorted(starts, "right") % 2))
    chosen = inside[window:] - inside[:-window] >= overlap
    cuts, settled = [*starts.tolist(), len(text)], []
    for stretch in copied:
        first, after = starts.searchsorted([stretch["start"], stretch["end"]])
        if after - first >= window:
            chosen[first : after - window + 1] = False
            settled.append((None, cuts[first], cuts[after]))
    normal, at = _normalise_words(text, starts, ends)
    return settled + [
        (
            xxhash.xxh3_128_digest(normal[at[a] : at[a + window]]),
            cuts[a],
            cuts[a + window],
        )
        for a in np.flatnonzero(chosen).tolist()
    ]


def _normalise_words(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list[int]]:
    """The words in their normal form, between line feeds, and the offset of each line feed."""
    words = "\n".join(
        [text[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    )
    normal = unicodedata.normalize("NFKC", f"\n{words}\n").casefold().encode()
    return normal, np.flatnonzero(np.frombuffer(normal, np.uint8) == ord("\n")).tolist()


def _blocks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[list[tuple[tuple, dict]]]:
    """A task's documents in blocks of bounded size, each in corpus order and without repeats."""
    block, size = {}, 0
    for part in (
        part for batch in batches for part in iter_slices(batch.to_struct_array())
    ):
        block |= {tuple(row.pop("document").values()): row for row in part.to_pylist()}
        if (size := size + part.nbytes) >= limit:
            yield sorted(block.items())
            block, size = {}, 0
    yield sorted(block.items())


def _generate_candidates(
    find: Callable, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """A unit's first two copies in each block, and the spans of the others without a digest."""
    for block in _blocks(batches, block_bytes):
        seen = {}
        for at in range(0, len(block), _DOCUMENTS_PER_BATCH):
            keys, rows = zip(*block[at : at + _DOCUMENTS_PER_BATCH], strict=True)
            units = [_collapse_known_repeats(find(**row), seen) for row in rows]
            yield pa.record_batch([list(keys), units], schema=_CANDIDATES_SCHEMA)


def _collapse_known_repeats(units: list[tuple], seen: dict[bytes, bool]) -> list[tuple]:
    new, repeats = [], []
    for unit in units:
        if unit[0] is None or seen.get(unit[0]):
            repeats.append(unit[1:])
        else:
            # The second copy keeps its digest, to tell the first that it is repeated.
            seen[unit[0]] = unit[0] in seen
            new.append(unit)
    return new + [(None, *span) for span in _merge_spans(repeats)]


def _find_duplicate_units(
    texts: DataFrame, find: Callable, block_bytes: int
) -> DataFrame:
    """Each copy of a repeated unit: its ``document``, ``start``, ``end`` and if it is ``later``.

    Later copies have the same ``origin`` if one shift moves them onto their earliest copies, in
    one document. It is null if the earliest copy is not at hand, or has another length.
    """
    schema = from_arrow_schema(_CANDIDATES_SCHEMA)
    candidates = texts.mapInArrow(
        partial(_generate_candidates, find, block_bytes), schema
    )
    key = _DOCUMENT_KEY_TYPE.names
    settled = col("digest").isNull()
    # Settled spans need no group, and are spread by their place.
    group = Window.partitionBy("digest", when(settled, xxhash64(*key, "start")))
    in_order = group.orderBy(*key, "start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earliest = {
        f"first_{name}": F.first(name).over(so_far) for name in [*key, "start", "end"]
    }
    shift = col("start") - col("first_start")
    shifted = ~settled & (col("rank") > 1) & (col("end") - col("first_end") == shift)
    origin = when(shifted, xxhash64(*[f"first_{name}" for name in key], shift))
    return (
        candidates.select("document.*", inline("units"))
        .withColumns(
            {
                "rank": rank().over(in_order),
                "next": lead("start").over(in_order),
                **earliest,
            }
        )
        .withColumn("later", settled | (col("rank") > 1))
        .where("later OR next IS NOT NULL")
        .select(
            struct(*key).alias("document"),
            "start",
            "end",
            "later",
            origin.alias("origin"),
        )
    )


def _collect_document_spans(copies: DataFrame, name: str) -> DataFrame:
    """The merged spans of each ``document``."""
    spans = copies.groupBy("document").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    return spans.select(
        "document", apply_row_udf(_merge_spans, _SPANS_SCHEMA, col("spans")).alias(name)
    )


def _collect_shared_and_copied_spans(copies: DataFrame) -> DataFrame:
    """Each ``document`` with its ``spans``: the merged ``shared`` ones and the ``copied`` ones."""

    def both(units: list[dict]) -> tuple[list, list]:
        units = [tuple(unit.values()) for unit in units]
        return _merge_spans([unit[:2] for unit in units]), _find_copied_spans(units)

    units = collect_list(struct("start", "end", "origin")).alias("units")
    spans = apply_row_udf(
        both, f"struct<shared: {_SPANS_SCHEMA}, copied: {_SPANS_SCHEMA}>", col("units")
    )
    return (
        copies.groupBy("document").agg(units).select("document", spans.alias("spans"))
    )


def _find_copied_spans(
    units: list[tuple[int, int, int | None]],
) -> list[tuple[int, int]]:
    """The longest stretches of units that have one origin and lie end to end.

    Stretches are not merged, since a window across two of them may be the first of its kind.
    """
    reach = {}
    for start, end, origin in sorted(
        (unit for unit in units if unit[2] is not None), reverse=True
    ):
        reach.setdefault((start, origin), reach.get((end, origin), end))
    stretches = []
    for (start, _), end in sorted(reach.items()):
        if not stretches or end > stretches[-1][1]:
            stretches.append((start, end))
    return stretches


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    cuts = [0, *(offset for span in spans for offset in span.values()), len(text)]
    return "".join(
        text[start:end] for start, end in zip(cuts[::2], cuts[1::2], strict=True)
    )
