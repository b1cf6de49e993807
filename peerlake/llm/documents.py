"""Document model and helpers shared by all operators in this package.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column.

* Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
* Each text is loaded in full by a single task, which needs tens of bytes of memory per character.
* A document is identified by its id and text. Duplicate rows count as one document and all receive
  its result. Rows with the same id but different text are different documents.
* Documents are ordered by id (nulls last), then by text hash. "Earliest" and "later" refer to this
  order, so results do not depend on partitioning.
* Other columns pass through unchanged, unless overwritten by a result column of the same name.
* An empty corpus produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def id_sort_keys(id_column: str) -> list[Column]:
    """Return two non-null sort keys that order rows by id, nulls last."""
    id_value = col(id_column).cast("long")
    return [id_value.isNull().alias("no_id"), coalesce(id_value, lit(0)).alias("id")]


def id_from_sort_key(key: Column) -> Column:
    """Recover the original nullable id from a struct of ``id_sort_keys`` columns."""
    return when(~key["no_id"], key["id"])


def document_key() -> Column:
    """Return a compact, non-null struct key that identifies documents and sorts in corpus order."""
    return struct(*id_sort_keys("doc_id"), xxhash64(sanitise_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``document`` key."""
    join_key = unique_column_name(docs, "document")
    result_columns = [name for name in results.columns if name != "document"]
    keyed_df = docs.withColumn(join_key, document_key()).drop(*result_columns)
    return keyed_df.join(
        _as_hash_build_side(results.withColumnRenamed("document", join_key)),
        join_key,
        "left",
    ).drop(join_key)


def select_one_row_per_document(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ``document`` keys in ``keys_df`` and deduplicate by key.

    Among duplicates, keeps the row whose non-text columns sort first when serialised as JSON.
    """
    join_key = unique_column_name(docs, "document")
    columns = {name: col(f"`{name.replace('`', '``')}`") for name in docs.columns}
    tiebreaker = to_json(struct(*[columns[name] for name in columns if name != "text"]))
    first_row = min_by(struct(*columns.values()), tiebreaker).alias("row")
    distinct_keys_df = keys_df.select(col("document").alias(join_key)).distinct()
    matched_df = docs.withColumn(join_key, document_key()).join(
        _as_hash_build_side(distinct_keys_df), join_key, "left_semi"
    )
    return matched_df.groupBy(join_key).agg(first_row).select("row.*")


def _as_hash_build_side(results: DataFrame) -> DataFrame:
    """Hint ``results`` as the build side of a shuffle hash join to avoid sorting the texts.

    Results grow with the corpus, so they are never broadcast. Rebalancing lets a hot key be split.
    """
    return results.hint("rebalance").hint("shuffle_hash")
