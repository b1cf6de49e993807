"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing ``labels.parquet`` and ``benchmark.parquet``. Every stage
except the last preserves its input columns, regardless of their names. Empty input produces empty
output, and long texts are never truncated. See ``peerlake.llm.documents`` for how nulls, ties and
duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from peerlake.llm import bpe, decontamination, line_runs, quality, simhash
from peerlake.llm.documents import unique_column_name, sanitise_text
from peerlake.llm.queries import load_multilingual_vocabulary, read
from peerlake.workspace import IterationCheckpointer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and a null id
    does not affect the result.
    """
    rules = quality.learn_quality_rules(docs, read(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if they become blank. Texts that
    were already null or empty are kept. Duplicate rows lose the same lines, and null ids sort last.
    """
    removed_lines_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_lines_col) == 0
    deduplicated_df = line_runs.remove_repeated_runs(docs, name=removed_lines_col)
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        deduplicated_df = deduplicated_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(text_length)
        )
    return deduplicated_df.filter(is_unchanged | col("text").rlike(r"\S")).drop(
        removed_lines_col
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Null and empty texts form one group. Duplicate rows collapse to one, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark item.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, token count, token ids and whether its text round-trips.

    Null and empty texts have no tokens. Duplicate rows are kept, and other columns are dropped.
    """
    tokens = bpe.encode_and_decode(load_multilingual_vocabulary()).alias("tokens")
    return docs.select("doc_id", "text", tokens).select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        col("tokens.ids").alias("token_ids"),
        (col("tokens.decoded") == sanitise_text().cast("binary")).alias(
            "decodes_exactly"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage_fn in STAGES:
        docs, _ = checkpointer.advance(stage_fn(spark, docs, sf_dir))
    return docs
