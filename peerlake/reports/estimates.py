"""Full-history statistics computed from fixed-size sketches and summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
)
from pyspark.sql.types import BinaryType, DateType

from peerlake.functions.text import normalise_text
from peerlake.functions.times import truncate_to_month
from peerlake.operators import links
from peerlake.operators.rows import with_pushdown_barrier, with_null_row
from peerlake.schemas import LONG, TableSpec, struct
from peerlake.sources.review_data import Sources

MONTHLY_SUMMARIES = TableSpec(
    struct(month=DateType(), comment_count=LONG, sketch=BinaryType())
)

# 2^14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PHRASE_HASH_BUCKETS = 1 << 14


def build_monthly_summaries(sources: Sources) -> DataFrame:
    """Return each month's comment count and a HyperLogLog sketch of its reviewers."""
    timestamped_comments = sources.comments.filter("comment_time_utc IS NOT NULL")
    return (
        timestamped_comments.groupBy(
            "review_id", truncate_to_month("comment_time_utc").alias("month")
        )
        .count()
        .join(sources.reviews.filter("reviewer_id IS NOT NULL"), "review_id")
        .groupBy("month")
        .agg(
            F.sum("count").alias("comment_count"),
            hll_sketch_agg("reviewer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_students(summaries: DataFrame, months: int = 4) -> DataFrame:
    """Estimate monthly and rolling distinct reviewers from ``build_monthly_summaries`` output.

    Summaries for the same month are merged, so those for new comments can simply be appended.
    """
    merged = summaries.groupBy("month").agg(
        F.sum("comment_count").alias("comment_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    exploded = merged.withColumn("ahead", explode(sequence(lit(0), lit(months - 1))))
    return (
        exploded.groupBy(add_months("month", "ahead").alias("month"))
        .agg(
            expr("sum(IF(ahead = 0, comment_count, NULL)) AS comment_count"),
            expr("sum(IF(ahead = 0, hll_sketch_estimate(sketch), NULL)) AS reviewers"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(sketch)) AS reviewers_{months}_months"
            ),
        )
        .filter("comment_count IS NOT NULL")
    )


def estimate_length_quantiles(sources: Sources) -> DataFrame:
    """Estimate p50, p90 and p99 comment length per course and overall (null ``course_id``)."""
    lengths = sources.comments.filter("comment IS NOT NULL").selectExpr(
        "review_id", "bigint(length(comment)) AS length"
    )
    return (
        with_null_row(
            links.join_linked_reviews(sources, lengths).select("course_id", "length")
        )
        .rollup("course_id")
        .agg(
            grouping_id().alias("is_total"),
            count("length").alias("comment_count"),
            percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "at"
            ),
        )
        .filter("comment_count > 0 OR is_total = 1")
        .selectExpr(
            "course_id", "comment_count", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def find_frequent_phrases(sources: Sources, one_in: int = 500) -> DataFrame:
    """Find texts that make up at least ``1 / one_in`` of comments, ignoring case and spacing.

    Most comments are unique, so grouping by text would shuffle nearly all of it. Instead, the
    first pass counts rows in a fixed number of hash buckets. A frequent text's bucket must reach
    the threshold, and at most ``one_in`` buckets can. The second pass computes exact counts for
    the texts in those buckets only.
    """
    phrases = sources.comments.select(
        with_pushdown_barrier(normalise_text("comment").alias("phrase"))
    )
    phrases = phrases.filter("phrase != ''")
    phrases = phrases.withColumn(
        "cell", pmod(F.hash("phrase"), lit(PHRASE_HASH_BUCKETS))
    )

    # Aggregates to a single row of at most PHRASE_HASH_BUCKETS counts.
    total_comments, candidate_buckets = (
        phrases.groupBy("cell")
        .count()
        .selectExpr(
            "nvl(sum(count), 0) AS total", "collect_list(struct(cell, count)) AS cells"
        )
        .selectExpr("total", f"filter(cells, c -> c.count * {one_in} >= total).cell")
        .first()
    )
    return (
        phrases.filter(col("cell").isin(candidate_buckets))
        .groupBy("phrase")
        .agg(count("*").alias("estimated_count"))
        .filter(col("estimated_count") * one_in >= total_comments)
        .withColumn("total_comments", lit(total_comments).cast("long"))
    )
