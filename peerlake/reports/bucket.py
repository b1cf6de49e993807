"""Bucket inventory and reconciliation against the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from peerlake.functions.object_names import extract_course_id, extract_course_name
from peerlake.functions.text import digest
from peerlake.operators import links, records
from peerlake.operators.ordering import with_global_row_number
from peerlake.sources.object_stores import ObjectStore
from peerlake.sources.review_data import Sources


def list_numbered_objects(store: ObjectStore) -> DataFrame:
    """List objects numbered in name order, with their size and the course parsed from the name."""
    return with_global_row_number(store.listing(), ["object_name"], "position").select(
        "object_name",
        "position",
        "size_bytes",
        "content_type",
        "updated_at_utc",
        extract_course_id("object_name").alias("course_id"),
        extract_course_name("object_name").alias("course"),
    )


def audit_against_source(sources: Sources, store: ObjectStore) -> DataFrame:
    """Reconcile the comments in each course's latest object with the current source comments."""
    key_columns = ["course_id", "comment_id"]
    # The TSV format cannot distinguish null from an empty string, so treat them as equal.
    text_hash = digest(coalesce("comment", lit("")))
    latest_objects = records.kept_objects(store.objects()).select(
        "course_id", "object_name"
    )

    exported_df = records.course_records(store, latest_objects).filter("reason IS NULL")
    exported_df = exported_df.select(
        "object_course_id", "comment_id", text_hash, lit(True)
    )
    source_df = (
        sources.comments.select("review_id", "comment_id", text_hash.alias("text"))
        .join(
            links.get_linked_reviews(
                sources, links.get_linked_prompts(sources, latest_objects)
            ),
            "review_id",
        )
        .select(*key_columns, "text", lit(False).alias("exported"))
    )
    comparison_df = (
        source_df.union(exported_df)
        .groupBy(*key_columns)
        .agg(
            expr("bool_or(exported) AS in_object"),
            expr("bool_or(NOT exported) AS in_source"),
            expr("min(text) != max(text) AS texts_differ"),
        )
    )
    course_counts = comparison_df.groupBy("course_id").agg(
        expr("count_if(in_object AND in_source) AS in_both"),
        expr("count_if(NOT in_source) AS only_in_object"),
        expr("count_if(NOT in_object) AS only_in_source"),
        expr("count_if(in_source AND texts_differ) AS text_differs"),
    )
    return latest_objects.join(course_counts, "course_id", "left").fillna(0)
