"""Bounded, deterministic sampling of labelled documents for model training."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit

from peerlake.llm.documents import sanitise_text
from peerlake.workspace import Workspace

_SAMPLING_RANGE = 1 << 62


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_per_class: int,
    workspace: Workspace,
) -> DataFrame:
    """Sample up to ``max_per_class`` whole documents per class (0 and 1) of ``labels[label_col]``.

    Returns ``doc_id``, ``text``, a boolean ``label``, the ``class_size`` before sampling, and
    ``draw``, a deterministic pseudo-random sampling key. Each id is labelled by majority vote.
    Ties, nulls, other label values and ids without a document are ignored. If an id has several
    texts, the one that sorts last is used.
    """
    votes = F.sum(col(label_col).cast("int") * 2 - 1).alias("votes")
    majority_labels, class_sizes = workspace.stage_and_measure(
        labels.filter(col(label_col).cast("double").isin(0, 1))
        .groupBy("doc_id")
        .agg(votes)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .filter("votes != 0")
        .selectExpr(
            "doc_id",
            "votes > 0 AS label",
            f"pmod(xxhash64(doc_id), {_SAMPLING_RANGE}) AS draw",
        ),
        false=count_if(~col("label")),
        true=count_if("label"),
    )

    def sample_class(label: str, size: int) -> DataFrame:
        # Prefilter by hash so that few rows reach the global limit, regardless of the task count.
        prefilter = col("draw") <= min(
            _SAMPLING_RANGE * 2 * max_per_class // max(size, 1), _SAMPLING_RANGE
        )
        sample = (
            majority_labels.filter(f"label = {label}")
            .filter(prefilter)
            .orderBy("draw")
            .limit(max_per_class)
        )
        return sample.withColumn("class_size", lit(size).cast("long"))

    sampled_labels = reduce(
        DataFrame.union,
        [sample_class(label, size) for label, size in class_sizes.items()],
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy(*sampled_labels.columns).agg(
        F.max(sanitise_text()).alias("text")
    )
