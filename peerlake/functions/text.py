"""Column expressions for comment text."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sha2,
    translate,
    trim,
    unhex,
    when,
)
from pyspark.sql.types import StringType, StructType

# Characters treated as whitespace. Other Unicode spaces are treated as regular text.
WHITE_SPACE = " \t\r\n"


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings.

    Used as a cheap pre-check to skip an expensive replacement on most rows.
    """
    return reduce(or_, [contains(text, lit(substring)) for substring in substrings])


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise. Never null."""
    return coalesce(regexp_like(text, lit(f"[^{WHITE_SPACE}]")), lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII text uses the much faster built-in ``lower``."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def normalise_text(text: Column | str) -> Column:
    """Lowercase ASCII letters, then collapse and trim whitespace. Keep accents and punctuation."""
    lowercased = ascii_lower(text)
    needs_collapse = contains_any(text, ["  ", "\t", "\r", "\n"])
    collapsed = regexp_replace(lowercased, f"[{WHITE_SPACE}]+", " ")
    return trim(when(needs_collapse, collapsed).otherwise(lowercased))


def extract_words(text: Column | str, min_length: int = 3) -> Column:
    """Extract maximal runs of at least ``min_length`` ASCII letters, in lowercase."""
    return regexp_extract_all(ascii_lower(text), lit(f"[a-z]{{{min_length},}}"), 0)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle in place of text that is only compared."""
    return unhex(sha2(text, 256))


def row_digest(schema: StructType) -> Column:
    """Hash all columns in ``schema`` for null-safe row comparison.

    Strings are length-prefixed so that different rows cannot serialise to the same hash input.
    """
    exprs = []
    for field in schema:
        if field.dataType == StringType():
            exprs.append(f"octet_length({field.name})")
        exprs.append(field.name)
    return digest(
        concat_ws("|", *[F.expr(f"coalesce(string({expr}), '')") for expr in exprs])
    )
