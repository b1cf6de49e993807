"""TSV format tests and a character-by-character reference parser. All data is synthetic."""

import pytest
from pyspark.sql.functions import col

from peerlake.functions import tsv
from peerlake.functions.object_names import extract_course_id, extract_course_name
from tests.support import frame, collect_tuples

PARTS_SCHEMA = (
    "object_name string, first_record long, has_header boolean, content string"
)
VALID_RECORD = "0\tC\t1\tP\t2\tA\t3.0\tR\t\tK\t004\ttext\t5\t2024-02-29"


def parse_by_character(content: str) -> list[tuple[str, bool, list[str | None]]]:
    """Return each record's raw text, whether it is newline-terminated, and its fields."""
    records, raw, fields, escaped = [], "", [""], False
    for character in content:
        if character == "\n" and not escaped:
            records.append((raw, True, fields))
            raw, fields = "", [""]
            continue
        raw += character
        if escaped or character not in "\\\t":
            fields[-1] += character
        elif character == "\t":
            fields.append("")
        escaped = character == "\\" and not escaped
    if raw:
        records.append((raw, False, fields))
    return [
        (raw, terminated, [field or None for field in fields])
        for raw, terminated, fields in records
    ]


def test_split_into_chunks_handles_large_record_count(spark):
    record = "a\\\n\\\\\n"
    content_df = frame(spark, [(record * 50_000,)], "content string")
    assert collect_tuples(
        content_df.select(tsv.split_into_chunks(col("content"), 20_000))
    ) == [([record * 20_000, record * 20_000, record * 10_000],)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("007 -  a - b.tsv\n.tsv", (7, " a - b.tsv\n")),
        ("7 - .tsv", (7, "")),
        ("7 - a.TSV", (None, None)),
        ("7 - a.tsv\n", (None, None)),
        ("1" * 19 + " - a.tsv", (None, None)),
    ],
)
def test_extracts_course_id_and_name_from_object_name(spark, name, expected):
    names_df = frame(spark, [(name,)], "name string")
    assert collect_tuples(
        names_df.select(extract_course_id("name"), extract_course_name("name"))
    ) == [expected]
