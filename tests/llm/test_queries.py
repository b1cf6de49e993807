"""Tests for the corpus queries and pipeline on snapshot, edge-case and empty tables."""

import hashlib
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from peerlake.llm import queries, queries_sql
from peerlake.workspace import stage
from tests.llm.support import make_edge_case_rows, random_text
from tests.support import assert_same_rows, collect_dict, frame

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = [
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.simhash_classes,
    queries.archive_round_trip,
    queries.token_round_trip,
    queries.repeated_line_runs,
    queries.page_texts,
    queries.benchmark_leaks,
    corpus_pipeline.run,
]


def write_folder(spark, folder, **tables) -> str:
    for name, schema in SCHEMAS.items():
        frame(spark, tables.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def column(folder: str, table: str, key_column: str, value_column: str) -> dict:
    return dict(
        duckdb.read_parquet(f"{folder}/{table}.parquet")
        .select(key_column, value_column)
        .fetchall()
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory) -> str:
    return write_folder(spark, tmp_path_factory.mktemp("no_corpus"))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "table"),
    [("archive_round_trip", "pages"), ("repeated_line_runs", "documents")],
)
def test_query_matches_reference_sql(spark, snapshot_folder, name, table):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM '{snapshot_folder}/{table}.parquet'"
    )
    expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, snapshot_folder).toArrow(), expected)


def test_detects_toxicity_in_held_out_documents(spark, snapshot_folder):
    labels = column(snapshot_folder, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, snapshot_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 4 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_quality_verdicts_match_labels(spark, snapshot_folder):
    labels = column(snapshot_folder, "labels", "doc_id", "quality")
    rows = queries.quality_verdicts(spark, snapshot_folder).collect()
    assert sum(labels.get(row.doc_id) == row.kept for row in rows) >= 0.97 * len(labels)


def test_contamination_flags_match_substring_search(spark, snapshot_folder):
    texts = column(snapshot_folder, "documents", "doc_id", "text")
    benchmark_items = column(snapshot_folder, "benchmark", "item_id", "text").values()
    expected = {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_leaks(spark, snapshot_folder)
    assert collect_dict(result_df, "doc_id", "contaminated") == expected and any(
        expected.values()
    )


def test_removes_long_duplicate_passages_and_preserves_unique_texts(
    spark, snapshot_folder
):
    texts = column(snapshot_folder, "documents", "doc_id", "text")

    def find_ids_with_duplicate_ngrams(ngram_size: int) -> set[int]:
        seen, doc_ids = set(), set()
        for doc_id, text in sorted(texts.items()):
            words = re.findall(r"[^\W_]+", text.casefold())
            ngram_hashes = [
                hash(tuple(words[i : i + ngram_size]))
                for i in range(len(words) - ngram_size + 1)
            ]
            if len(set(ngram_hashes) - seen) < len(ngram_hashes):
                doc_ids.add(doc_id)
            seen.update(ngram_hashes)
        return doc_ids

    first_id_by_content = {}
    short_duplicate_ids = set()
    for doc_id, text in sorted(texts.items()):
        words = tuple(re.findall(r"[^\W_]+", text.casefold()))
        if (
            text
            and len(words) < 25
            and first_id_by_content.setdefault(words or text, doc_id) != doc_id
        ):
            short_duplicate_ids.add(doc_id)

    deduplicated = collect_dict(
        queries.repeated_passages(spark, snapshot_folder), "doc_id", "text"
    )
    modified_ids = {
        doc_id for doc_id, text in texts.items() if deduplicated[doc_id] != text
    }
    assert (
        set() < find_ids_with_duplicate_ngrams(51) <= modified_ids
        and modified_ids - find_ids_with_duplicate_ngrams(25) == short_duplicate_ids
    )


def test_token_digests_match_tiktoken(spark, snapshot_folder, tiktoken_encoding):
    texts = column(snapshot_folder, "documents", "doc_id", "text")
    for doc_id, *actual in queries.token_round_trip(spark, snapshot_folder).collect():
        token_ids = tiktoken_encoding.encode_ordinary(text := texts.pop(doc_id))
        assert actual == [
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(text),
        ]
    assert not texts


def test_pii_spans_are_ordered_by_type_and_start_offset(spark, tmp_path):
    # All addresses and numbers are synthetic test data.
    text = "+1 202 555 0143, a@b.org, 10.0.0.1, c@d.org, GB82WEST12345698765432"
    folder = write_folder(spark, tmp_path, documents=[(1, text, None, None, None)])
    base_spans = "email:17:24,email:36:43,ip:26:34,phone:0:15"
    (row,) = queries.personal_data_spans(spark, folder).collect()
    assert row[:7] == (1, 2, 1, 0, 1, sha256(base_spans), f"{base_spans},iban:45:67")


def test_pipeline_applies_all_stages(spark, tmp_path, tiktoken_encoding):
    rng = random.Random(18)
    shared_text, long_text, benchmark_item, prefix = (
        random_text(rng, num_words) for num_words in (60, 3000, 20, 30)
    )
    texts = [
        shared_text,
        "too short",
        f"{prefix}\n{shared_text}",
        shared_text,
        long_text,
        f"{long_text} too",
        f"{prefix} {benchmark_item}",
    ]
    rows = [(n, text, "en", None, len(text)) for n, text in enumerate(texts)]
    folder = write_folder(
        spark, tmp_path, documents=rows, benchmark=[(0, benchmark_item)]
    )
    result_df = corpus_pipeline.run(spark, folder).filter("decodes_exactly")
    expected_texts = {0: shared_text, 2: prefix, 4: long_text}
    expected = {
        doc_id: tiktoken_encoding.encode_ordinary(text)
        for doc_id, text in expected_texts.items()
    }
    assert collect_dict(result_df, "doc_id", "token_ids") == expected


@pytest.mark.parametrize(
    ("apply", "kept"),
    [
        (corpus_pipeline.filter_quality, 5),
        (corpus_pipeline.deduplicate_lines, 10),
        (corpus_pipeline.deduplicate_documents, 6),
        (corpus_pipeline.decontaminate, 11),
        (corpus_pipeline.tokenize, 11),
    ],
)
def test_stages_handle_edge_cases_and_column_name_conflicts(
    spark, no_corpus, apply, kept
):
    rows = [(*row, None, None, None) for row in make_edge_case_rows(random.Random(19))]
    conflicting_columns = [
        "counts",
        "Document",
        "removed_lines",
        "fingerprint",
        "leaks",
        "tokens",
        "a.b",
    ]
    docs = frame(spark, rows, SCHEMAS["documents"]).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    result_df = stage(apply(spark, stage(docs), no_corpus))
    assert result_df.count() == kept
    if apply is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes and result_df.exceptAll(docs).isEmpty()
