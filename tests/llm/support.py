"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that are unlikely to repeat by chance."""
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeioué"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(rng: random.Random, first_id: int = 9000) -> list[tuple]:
    """Build rows with null, empty and very long text, null IDs, and a duplicate row and ID."""
    duplicate_text = random_text(rng, 40)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "\0   😀 Ünï\x1cçode 漢字",
        random_text(rng, 70_000),
        duplicate_text,
    ]
    rows = list(enumerate(texts, start=first_id))
    return [
        *rows,
        rows[-1],
        (rows[-1][0], random_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
    ]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, rows, DOCS_SCHEMA).repartition(3)


def in_corpus_order(docs: DataFrame) -> list[tuple]:
    """Return the distinct documents sorted by ID (nulls last), breaking ties by text hash."""
    hashed = docs.selectExpr(
        "doc_id", "text", "xxhash64(coalesce(text, '')) AS tie"
    ).distinct()
    rows = sorted(
        hashed.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0, row.tie)
    )
    return [(row.doc_id, row.text) for row in rows]
