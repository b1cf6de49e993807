"""Queries that take ``(spark, folder)`` and run an operator on a full table with default settings.

The folder contains ``<table>.parquet`` for ``documents`` (doc_id, text, ...), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Every query
returns one row per input row.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from peerlake import files
from peerlake.llm import (
    bpe,
    decontamination,
    html_text,
    line_runs,
    pii,
    quality,
    repeated_units,
    simhash,
    toxicity,
    warc,
)
from peerlake.llm.documents import sanitise_text
from peerlake.session import scale_shuffle_partitions, apply_session_defaults
from peerlake.workspace import Workspace

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.7


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table and scale the session's shuffle partitions to its size."""
    path = f"{folder}/{table}.parquet"
    scale_shuffle_partitions(apply_session_defaults(spark), files.size(spark, path))
    return spark.read.parquet(path)


def load_multilingual_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the BPE vocabulary from ``tokenizer_folder``, defaulting to ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(os.path.join(folder, RANK_FILE))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = read(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = toxicity.train_toxicity(
        docs, read(spark, folder, "labels").filter(~is_held_out)
    )
    return docs.select("doc_id", model.assess().alias("found")).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "found.score",
        (col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "found.spans",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base detector spans."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read(spark, folder, "documents")
    base_spans = F.filter("found", lambda span: span["base"])
    return docs.select("doc_id", pii.detect_pii().alias("found")).select(
        "doc_id",
        *[
            count_base_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in pii.BASE_DETECTORS
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        array_max("found.score").alias("top_score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, filter result and any learned rule that rejects it."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read(spark, folder, "labels"))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    count_cols = [f"counts.{name}" for name in count_fields]
    evaluated_docs = quality.evaluate_quality(docs, rules)
    return evaluated_docs.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages from each document and report their offsets."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    removed_chars = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeated_units.remove_repeated_units(docs).select(
        "doc_id",
        (removed_chars > 0).alias("has_repeats"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    clusters = simhash.cluster_near_duplicates(read(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive in shared storage and read back each record's metadata."""
    archive_path = Workspace(spark).new_path("archive")
    warc.write_archive(read(spark, folder, "pages"), archive_path, datetime.now(UTC))
    records = warc.read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    round_trip = bpe.encode_and_decode(load_multilingual_vocabulary()).alias("tokens")
    tokenized_docs = read(spark, folder, "documents").select("doc_id", round_trip)
    token_ids_csv = concat_ws(",", col("tokens.ids").cast("array<string>"))
    return tokenized_docs.select(
        "doc_id",
        size("tokens.ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their line numbers."""
    text_length = length(sanitise_text()).cast("long")
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", text_length.alias("size_before")
    )
    return line_runs.remove_repeated_runs(docs).select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        (col("size_before") - text_length).alias("removed_chars"),
        "removed_lines",
        "text",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's visible text, laid out as a browser would render it."""
    pages = read(spark, folder, "pages")
    texts = pages.select(
        "page_id", "url", html_text.extract_visible_text().alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination per document, with each match's item, offsets and similarity."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    annotated_docs = decontamination.find_leaks(docs, read(spark, folder, "benchmark"))
    n_leaks = size("leaks").cast("long")
    return annotated_docs.select(
        "doc_id", (n_leaks > 0).alias("contaminated"), n_leaks.alias("n_items"), "leaks"
    )
