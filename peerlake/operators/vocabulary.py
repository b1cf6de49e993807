"""Word frequencies in the linked comments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from peerlake.functions.text import extract_words
from peerlake.operators import links
from peerlake.sources.review_data import Sources


def count_words(sources: Sources, *by: str) -> DataFrame:
    """Return the ``count`` of each ``word`` per course, prompt or other join chain columns.

    Comments are first repartitioned by group, with large groups split across a few tasks. This lets
    partial aggregation combine words before the shuffle, which would otherwise move almost every
    occurrence as its own row.
    """
    comments = (
        links.join_linked_reviews(sources, sources.comments)
        .select(*by, "comment")
        .hint("rebalance", *by)
    )
    words = comments.select(*by, explode(extract_words("comment")).alias("word"))
    return words.groupBy(*by, "word").count()
