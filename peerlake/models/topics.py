"""Unsupervised topic modelling of peer feedback with latent Dirichlet allocation.

Individual comments are too short to capture word co-occurrence, so the comments on each prompt are
pooled into one document (Mehrotra et al., "Improving LDA Topic Models for Microblogs via Tweet
Pooling and Automatic Labeling", 2013). Words are hashed into a fixed number of features, which
bounds the dimensionality of the documents and the model regardless of vocabulary size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from peerlake.models import lda
from peerlake.operators.vocabulary import count_words
from peerlake.schemas import DOUBLE, INT, LONG, TEXT, no_rows, struct
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace, stage

COURSE_TOPICS_SCHEMA = struct(
    course_id=LONG, topic=INT, leading_words=TEXT, share=DOUBLE
)

# Words in more than this fraction of prompts are generic feedback vocabulary, and words in only
# one prompt are mostly typos. Both are down-weighted.
MAX_PROMPT_SHARE, FAINT_WEIGHT = 0.3, 0.001
NUM_TOP_WORDS = 8
# Documents are small but slow to fit, so partition by row count rather than by size.
DOCUMENTS_PER_TASK = 5000


def compute_course_topics(
    sources: Sources,
    topics: int = 10,
    passes: int = 20,
    seed: int = 1,
    num_features: int = 1 << 15,
) -> DataFrame:
    """Return each topic's top words and share of each course's feedback (``COURSE_TOPICS_SCHEMA``).

    Shares sum to 1 for every course with at least one word in its comments.
    """
    spark = sources.comments.sparkSession
    with Workspace(spark) as workspace:
        word_counts = workspace.stage(count_words(sources, "course_id", "prompt_id"))
        vocabulary = workspace.stage(_build_vocabulary(word_counts))
        vocabulary, stats = workspace.stage_and_measure(
            _with_feature_indices(vocabulary, num_features),
            last=F.max("feature"),
            prompts=F.max("prompts"),
        )
        if stats["last"] is None:
            return no_rows(spark, COURSE_TOPICS_SCHEMA)
        num_partitions = max(
            stats["prompts"] // DOCUMENTS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        documents = workspace.stage(
            _build_document_vectors(word_counts, vocabulary, num_partitions)
        )
        sorted_docs = documents.repartition(
            num_partitions, "prompt_id"
        ).sortWithinPartitions("prompt_id")
        model = lda.fit(sorted_docs, stats["last"] + 1, topics, passes, seed)
        shares = _compute_course_shares(
            lda.with_topic_mixtures(model, documents), topics
        )
        # The top words are safe to broadcast: there is only one row per topic.
        course_topics = shares.join(
            broadcast(_get_top_words(model, vocabulary)), "topic"
        )
        return stage(course_topics.select(*COURSE_TOPICS_SCHEMA.fieldNames()))


def _build_vocabulary(word_counts: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``uses``, per-use ``weight`` and the total ``prompts``."""
    word_stats = word_counts.groupBy("word").agg(
        count("*").alias("spread"), F.sum("count").alias("uses")
    )
    words = word_stats.withColumn(
        "prompts", word_counts.agg(count_distinct("prompt_id")).scalar()
    )
    is_informative = col("spread").between(2, col("prompts") * MAX_PROMPT_SHARE)
    return words.withColumn("weight", when(is_informative, 1.0).otherwise(FAINT_WEIGHT))


def _with_feature_indices(vocabulary: DataFrame, num_features: int) -> DataFrame:
    """Hash words into ``num_features`` buckets and add ``feature``, a dense index of used ones."""
    hashed = vocabulary.withColumn("hash", pmod(xxhash64("word"), lit(num_features)))
    distinct_hashes = hashed.agg(sort_array(collect_set("hash")).alias("hashes"))
    feature_indices = distinct_hashes.select(
        posexplode("hashes").alias("feature", "hash")
    )
    return hashed.join(broadcast(feature_indices), "hash")


def _build_document_vectors(
    word_counts: DataFrame, vocabulary: DataFrame, num_partitions: int
) -> DataFrame:
    """Build one row per prompt with ``features``, ``weights`` and total weight as ``length``."""
    weighted_counts = word_counts.join(vocabulary, "word").select(
        "course_id",
        "prompt_id",
        "feature",
        (col("count") * col("weight")).alias("weight"),
    )
    # Hash collisions are left as separate entries, since the model sums their weights anyway.
    entries = collect_list(F.struct("feature", "weight")).alias("entries")
    by_prompt = weighted_counts.repartition(num_partitions, "prompt_id").groupBy(
        "course_id", "prompt_id"
    )
    documents = by_prompt.agg(entries, F.sum("weight").alias("length"))
    array_cols = {"features": col("entries.feature"), "weights": col("entries.weight")}
    return documents.withColumns(array_cols).drop("entries")


def _compute_course_shares(mixtures: DataFrame, topics: int) -> DataFrame:
    """Average the prompts' topic mixtures per course, weighted by document length."""
    shares = [
        expr(f"sum(mixture[{topic}] * length) / sum(length)") for topic in range(topics)
    ]
    courses = mixtures.groupBy("course_id").agg(array(*shares).alias("shares"))
    return courses.select("course_id", posexplode("shares").alias("topic", "share"))


def _get_top_words(model: lda.LdaModel, vocabulary: DataFrame) -> DataFrame:
    """Return the highest-weighted word of each of a ``topic``'s top features, comma-separated."""
    weighted_words = vocabulary.withColumn("weight", col("uses") * col("weight"))
    feature_words = weighted_words.groupBy("feature").agg(
        F.max(F.struct("weight", "word")).alias("main")
    )
    topic, feature = np.indices(model.masses.shape, np.int32).reshape(2, -1)
    topic_weights = pa.table(
        {"feature": feature, "topic": topic, "mass": model.masses.ravel()}
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("mass"), "feature")
    )
    ranked_words = sort_array(collect_list(F.struct("place", "main.word")))["word"]
    return (
        feature_words.join(
            vocabulary.sparkSession.createDataFrame(topic_weights), "feature"
        )
        .withColumn("place", rank)
        .filter(col("place") <= NUM_TOP_WORDS)
        .groupBy("topic")
        .agg(array_join(ranked_words, ", ").alias("leading_words"))
    )
