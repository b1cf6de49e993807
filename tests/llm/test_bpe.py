import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from peerlake.llm import bpe
from peerlake.llm.pieces import SPLIT_PATTERN, pretokenize
from tests.llm.support import make_corpus, make_edge_case_rows

FRAGMENTS = [
    *" \n\t\0\x1c\x85 'aeéß0.!😀漢",
    "  ",
    "'s",
    "'ll",
    "the",
    "tion",
    "aaaa",
    "Привет",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def reference_bpe_encode(ranks: dict[bytes, int], data: bytes) -> list[int]:
    tokens = [bytes([byte]) for byte in data]
    while merges := ranks.keys() & (pairs := list(map(b"".join, pairwise(tokens)))):
        i = pairs.index(min(merges, key=ranks.get))
        tokens[i : i + 2] = [pairs[i]]
    return [ranks[token] for token in tokens]


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS | st.text("' \nstrevmld"), max_size=5))
def test_pretokenize_matches_split_pattern(texts):
    expected = [
        list(map(str.encode, regex.findall(SPLIT_PATTERN, text))) for text in texts
    ]
    assert pretokenize(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS | st.text(), min_size=1, max_size=3))
def test_encode_matches_tiktoken_and_round_trips(vocabulary, tiktoken_encoding, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_encoding.encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == list(map(str.encode, texts))


@settings(max_examples=300, deadline=None)
@given(data=st.text("ab", max_size=40).map(str.encode), known=st.integers(0, 40))
def test_last_tokens_matches_reference_for_every_prefix(data, known):
    merged = [b"aa", b"ab", b"ba", b"aaa", b"bab", b"aaaa", b"abab", b"bbb"]
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + merged)
    }
    vocabulary = bpe.Vocabulary(ranks)
    table = vocabulary.last_tokens(data)
    assert table == [
        reference_bpe_encode(ranks, data[: end + 1])[-1] for end in range(len(data))
    ]
    assert vocabulary.last_tokens(data, table[:known]) == table


@settings(max_examples=500, deadline=None)
@given(text=TEXTS, new=TEXTS, start=st.integers(0, 40), length=st.integers(0, 10))
def test_incremental_edit_matches_full_encode(
    vocabulary, tiktoken_encoding, text, new, start, length
):
    edited = vocabulary.edit(
        tiktoken_encoding.encode_ordinary(text), start, start + length, new
    )
    assert edited == tiktoken_encoding.encode_ordinary(
        text[:start] + new + text[start + length :]
    )


def test_rejects_invalid_vocabularies():
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for ranks in ({b"a": 0}, byte_ranks | {b"abc": 256, b"ab": 257}):
        with pytest.raises(ValueError):
            bpe.Vocabulary(ranks)


def test_column_functions_handle_edge_cases(spark, vocabulary, tiktoken_encoding):
    rows = [*make_edge_case_rows(random.Random(1)), (1, "a" * 200_000)]
    encoded = make_corpus(spark, rows).withColumn("ids", bpe.encode(vocabulary))
    append_expr = bpe.append(vocabulary, col("ids"), lit("s and more"))
    actual = encoded.select(
        "text", "ids", bpe.decode(vocabulary, col("ids")), append_expr
    ).collect()
    assert len(actual) == len(rows)
    for text, ids, decoded, appended in actual:
        assert ids == tiktoken_encoding.encode_ordinary(text or "")
        assert decoded == (text or "").encode()
        assert appended == tiktoken_encoding.encode_ordinary(
            (text or "") + "s and more"
        )
