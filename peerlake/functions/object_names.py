"""Build, parse and encode the bucket's course object names: ``<course id> - <course name>.tsv``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    try_url_decode,
    url_encode,
    when,
)

# Object name format, and the placeholder used when the course name is null.
NAME_FORMAT = "%s - %s.tsv"
MISSING_NAME_PLACEHOLDER = "None"

# Part file naming for multipart objects, which are stored as directories.
PART_FORMAT = "part-%08d"
PART_PATH_PATTERN = r"/part-[0-9]{8}\z"

_COURSE_OBJECT_PATTERN = r"(?s)\A([0-9]{1,18}) - (.*)\.tsv\z"


def object_name(
    course_id: Column | str = "course_id", course_name: Column | str = "course"
) -> Column:
    return format_string(
        NAME_FORMAT, course_id, coalesce(course_name, lit(MISSING_NAME_PLACEHOLDER))
    )


def extract_course_id(name: Column | str) -> Column:
    """Return the course id from an object name, or null if the name does not match the format."""
    return regexp_extract(name, _COURSE_OBJECT_PATTERN, 1).try_cast("long")


def extract_course_name(name: Column | str) -> Column:
    """Return the course name from an object name, or null if the name does not match the format."""
    return when(
        extract_course_id(name).isNotNull(),
        regexp_extract(name, _COURSE_OBJECT_PATTERN, 2),
    )


def encode_object_path(name: Column | str = "object_name") -> Column:
    """Encode an object name as a relative storage path that is valid on any file system.

    Special characters are percent-encoded. Long encoded names are split into nested directories
    whose names end in ``~``. An empty name is encoded as ``~``.
    """
    encoded = translate(url_encode(name), "+", " ")
    prefix_escaped = regexp_replace(regexp_replace(encoded, r"^\.", "%2E"), "^_", "%5F")
    return regexp_replace(
        regexp_replace(prefix_escaped, "(.{200})(?=...)", "$1~/"), "^$", "~"
    )


def decode_object_path(path: Column) -> Column:
    """Decode a path produced by ``encode_object_path``. Return null if the encoding is invalid."""
    return try_url_decode(regexp_replace(path, "~/|^~$", ""))
