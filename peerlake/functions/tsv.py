"""Format and parse the export format: unquoted TSV with backslash-escaped special characters.

Spark's CSV reader and writer only escape inside quotes, so the format is implemented with string
functions instead. Before parsing, the text is *masked*: each escaped delimiter or backslash is
replaced with a placeholder code, so records and fields can be extracted with plain splits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from peerlake.functions.text import contains_any
from peerlake.schemas import LONG, TEXT, TIME, WAREHOUSE

# Header of every course object. The first column is the unnamed row index.
HEADER_FIELDS = (
    "",
    "Course",
    "CourseID",
    "Prompt",
    "PromptID",
    "Author",
    "AuthorID",
    "Reviewer",
    "ReviewerID",
    "Criterion",
    "CriterionID",
    "Comment",
    "CommentID",
    "CommentTimeUTC",
)
HEADER = "\t".join(HEADER_FIELDS)
CONTENT_TYPE = "text/tsv"
# Characters escaped with a backslash. The backslash must come first to avoid double-escaping.
ESCAPED_CHARS = "\\\t\n\r"

RECORD_SCHEMA = StructType([StructField("row_index", LONG), *WAREHOUSE.schema])

# Every mask code starts with the sentinel, which is itself escaped so that input may contain it.
_SENTINEL = "\x01"
_ESCAPED_SENTINEL = _SENTINEL + "m"
_MASK_CODES = {"\\": _SENTINEL + "b", "\t": _SENTINEL + "t", "\n": _SENTINEL + "n"}


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def escape(text: Column) -> Column:
    escaped = _replace_all(text, {char: "\\" + char for char in ESCAPED_CHARS})
    return when(contains_any(text, ESCAPED_CHARS), escaped).otherwise(text)


def format_record() -> Column:
    """Serialise the ``RECORD_SCHEMA`` columns as one TSV record, without a trailing newline."""
    return concat_ws(
        "\t", *[coalesce(_format_field(field), lit("")) for field in RECORD_SCHEMA]
    )


def _format_field(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if field.dataType == TIME:
        return substring_index(text, ".", 1)
    return escape(text) if field.dataType == TEXT else text


def starts_with_header(raw_text: Column) -> Column:
    return raw_text.startswith(HEADER + "\n")


def split_into_chunks(raw_text: Column, records_per_chunk: int) -> Column:
    """Split TSV text into chunks of ``records_per_chunk`` records. The last may be smaller."""
    # Possessive quantifiers keep matching time linear and stack depth constant on any input size.
    record_pattern = r"(?:[^\\\n]++|\\.?)*+\n?+"
    return regexp_extract_all(
        raw_text, lit(f"(?s)(?=.)(?:{record_pattern}){{1,{records_per_chunk}}}+"), 0
    )


def mask_escapes(raw_text: Column) -> Column:
    """Mask escape sequences so that every remaining tab ends a field and every newline a record."""
    sentinel_escaped = when(
        raw_text.contains(_SENTINEL),
        _replace_all(raw_text, {_SENTINEL: _ESCAPED_SENTINEL}),
    ).otherwise(raw_text)
    return _replace_all(
        sentinel_escaped, {"\\" + char: code for char, code in _MASK_CODES.items()}
    )


def _decode_masked(masked: Column, prefix: str) -> Column:
    replacements = {code: prefix + char for char, code in _MASK_CODES.items()} | {
        _ESCAPED_SENTINEL: _SENTINEL
    }
    return when(
        masked.contains(_SENTINEL), _replace_all(masked, replacements)
    ).otherwise(masked)


def unmask_escapes(masked: Column) -> Column:
    """Restore the escape sequences replaced by ``mask_escapes``."""
    return _decode_masked(masked, "\\")


def clear_fields(record: Column, conditions: dict[str, Column]) -> Column:
    """Blank out each field of a raw TSV record whose entry in ``conditions`` is true."""
    clear_flags = array(
        *[conditions.get(name, lit(False)) for name in RECORD_SCHEMA.names]
    )
    fields = zip_with(
        split(mask_escapes(record), "\t"),
        clear_flags,
        lambda field, should_clear: when(should_clear, "").otherwise(field),
    )
    return unmask_escapes(array_join(fields, "\t"))


def split_fields(masked_record: Column) -> Column:
    """Split a masked record into fields for the ``parse_*`` functions."""
    # Any remaining backslashes precede non-delimiter characters and can be dropped.
    unescaped = when(masked_record.contains("\\"), replace(masked_record, lit("\\")))
    return split(coalesce(unescaped, masked_record), "\t")


def parse_text(field: Column) -> Column:
    """Decode a masked text field. Return null if it is empty."""
    return when(field != "", _decode_masked(field, ""))


def parse_id(field: Column) -> Column:
    """Parse an id formatted as ``12`` or ``12.0``. Return null if the field is empty."""
    return when(field != "", substring_index(field, ".", 1).try_cast("long"))


def parse_time(field: Column) -> Column:
    """Parse a timestamp, or a date as midnight. Return null if the value is invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
    return when(field.rlike(pattern), field.try_cast(TIME))
