"""Cluster near-duplicates by exact, tiled comparison of 64-bit SimHash fingerprints.

Distinct fingerprints are packed into size-bounded tiles by popcount. The Hamming distance between
two fingerprints is at least the difference of their popcounts, so tile pairs whose popcounts differ
by more than the radius are skipped. The rest are compared exhaustively using XOR and popcount.

On its own, this would be quadratic in the corpus size. Tiles are therefore built within buckets
(the ``lane`` column) of a few thousand fingerprints that agree under a bit mask. There are enough
masks for any two fingerprints within the radius to share a bucket, so no match is missed,
regardless of bucket and tile sizes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from peerlake.llm.batches import apply_row_udf
from peerlake.llm.documents import (
    document_key,
    id_from_sort_key,
    select_one_row_per_document,
    sanitise_text,
)
from peerlake.operators.graph import connected_components, find_local_components
from peerlake.operators.rows import join_summary
from peerlake.workspace import Workspace, stage

FINGERPRINT_BITS = 64
SEED = 42
BUCKET_SIZE = 16_384
TILE_SIZE = 1024

_MAX_BUCKET_BITS = 32
_SHINGLES_PER_BATCH = 60_000
_ROWS_PER_BATCH = 128


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed long, by bitwise majority vote of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words is a single
    shingle. Null texts and texts without words have fingerprint zero. A tied vote gives a zero bit.
    """
    compute = partial(_compute_fingerprint, shingle_words=shingle_words)
    return apply_row_udf(compute, "long", sanitise_text(text).cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and the ``earliest`` key in its cluster.

    A cluster is a connected component of fingerprints linked within Hamming distance ``radius``.
    ``component_id`` is its smallest ``doc_id``, and is null only if no member has an id. Texts
    without words form one cluster. Exact duplicates share a fingerprint, so they are compared only
    once, however many there are.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    doc_fingerprints = stage(docs.select(document_key().alias("document"), fingerprint))
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.stage(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("document").alias("first")
            )
        )
        labelled = fingerprints.join(
            find_fingerprint_components(fingerprints, radius), "fingerprint", "left"
        )
        labelled = labelled.withColumn(
            "component", coalesce("component", "fingerprint")
        )
        earliest_docs = labelled.groupBy("component").agg(
            F.min("first").alias("earliest")
        )
        clusters = join_summary(labelled, earliest_docs, "component").select(
            "fingerprint", "earliest"
        )
        clusters = stage(clusters)
    return doc_fingerprints.join(clusters, "fingerprint").select(
        id_from_sort_key(col("document")).alias("doc_id"),
        "fingerprint",
        id_from_sort_key(col("earliest")).alias("component_id"),
        "document",
        "earliest",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per cluster, from its earliest document, preserving all columns."""
    clusters = cluster_near_duplicates(docs, shingle_words, radius)
    return select_one_row_per_document(docs, clusters.filter("document = earliest"))


def find_fingerprint_components(
    fingerprints: DataFrame,
    radius: int,
    bucket_size: int = BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Label each distinct ``fingerprint`` that has a neighbour with its component's minimum."""
    if not 0 <= radius < FINGERPRINT_BITS // 2:
        raise ValueError(
            f"the radius must be between 0 and {FINGERPRINT_BITS // 2 - 1} bits"
        )
    masks = build_bucket_masks(fingerprints.count() // bucket_size, radius)
    with Workspace(fingerprints.sparkSession) as workspace:
        tiles = workspace.stage(_build_tiles(fingerprints, masks, tile_size))
        edges = find_candidate_tile_pairs(tiles, radius).mapInArrow(
            partial(_generate_edges, radius), "a long, b long"
        )
        edges = edges.withColumn("corpus", lit(0))
        components = connected_components(edges, "corpus", spread=True)
    return components.select(col("node").alias("fingerprint"), "component")


def build_bucket_masks(num_buckets: int, radius: int) -> list[int]:
    """Build bit masks that each define more than ``num_buckets`` buckets.

    Bits are split into blocks and each mask omits ``radius`` of them, so any ``radius`` bit flips
    leave at least one masked value unchanged.
    """
    bucket_bits = min(num_buckets.bit_length(), _MAX_BUCKET_BITS)
    blocks_per_mask = next(
        n
        for n in range(1, FINGERPRINT_BITS)
        if n * (FINGERPRINT_BITS // (n + radius)) >= bucket_bits
    )
    block_width = -(-bucket_bits // blocks_per_mask)
    blocks = [
        ((1 << block_width) - 1) << (block_width * index)
        for index in range(blocks_per_mask + radius)
    ]
    masks = {sum(subset) for subset in combinations(blocks, blocks_per_mask)}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the ``left`` and ``right`` members of each unique tile pair that may hold a match."""
    candidate_popcounts = explode(sequence("ones", col("ones") + radius)).alias(
        "right_ones"
    )
    shard_counts = tiles.filter("shard = 0").selectExpr(
        "mask", "lane", "ones AS right_ones", "shards"
    )
    first_shard = when(col("ones") == col("right_ones"), col("shard")).otherwise(0)
    pairs = (
        tiles.select("mask", "lane", "ones", "shard", candidate_popcounts)
        .join(shard_counts, ["mask", "lane", "right_ones"])
        .withColumn("right_shard", explode(sequence(first_shard, col("shards") - 1)))
    )
    left = tiles.selectExpr("mask", "lane", "ones", "shard", "members AS left")
    right = left.toDF("mask", "lane", "right_ones", "right_shard", "right")
    return (
        pairs.join(left, left.columns[:4])
        .join(right, right.columns[:4])
        .select("left", "right")
    )


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints by bucket and popcount (``ones``), in shards of about ``tile_size``."""
    fingerprint = col("fingerprint")
    group_keys = ["mask", "lane", "ones"]
    buckets = posexplode(
        array(*[fingerprint.bitwiseAND(mask) for mask in masks])
    ).alias("mask", "lane")
    bucketed = fingerprints.select(
        fingerprint, bit_count(fingerprint).alias("ones"), buckets
    )
    shard_counts = bucketed.groupBy(group_keys).agg(
        ceil(count("*") / tile_size).alias("shards")
    )
    return (
        join_summary(bucketed, shard_counts, group_keys)
        .groupBy(
            *group_keys, "shards", pmod(xxhash64(fingerprint), "shards").alias("shard")
        )
        .agg(collect_list(fingerprint).alias("members"))
    )


def _generate_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            src, dst = _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if len(src):
                yield pa.record_batch([src, dst], ["a", "b"])


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Connect all cross-tile pairs within ``radius``, emitting at most one edge per fingerprint."""
    left_bits = left.view(np.uint64)
    right_bits = right.view(np.uint64)
    matches = []
    for start in range(0, len(left_bits), _ROWS_PER_BATCH):
        distances = np.bitwise_count(
            left_bits[start : start + _ROWS_PER_BATCH, None] ^ right_bits
        )
        matches.append(np.flatnonzero(distances <= radius) + start * len(right_bits))
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right_bits))
    pairs = np.stack([left[left_indices], right[right_indices]])
    nodes, edges = np.unique(pairs[:, pairs[0] != pairs[1]], return_inverse=True)
    roots = find_local_components(edges.reshape(2, -1), len(nodes))
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, n, None) for n in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "big", signed=True)
