import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import input_file_name, lit

from peerlake.llm import simhash
from peerlake.operators import graph
from tests.llm.support import (
    WORD_PATTERN,
    make_corpus,
    make_edge_case_rows,
    random_text,
)
from tests.support import collect_multiset, collect_dict, frame


def reference_fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_clusters(fingerprints: set[int], radius: int) -> dict[int, set[int]]:
    clusters = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


@pytest.mark.parametrize("lanes", [0, 1, 500, 70_000, 10**7, 10**12])
@pytest.mark.parametrize("radius", [0, 3, 6])
def test_fingerprints_within_hamming_radius_share_a_bucket(lanes, radius):
    rng = random.Random(3)
    masks = simhash.build_bucket_masks(lanes, radius)
    used_bits = [
        bit for bit in range(64) if any(mask >> bit & 1 for mask in masks)
    ] or range(64)
    for _ in range(300):
        flipped_bits = sum(1 << bit for bit in rng.sample(used_bits, radius))
        assert any(not mask & flipped_bits for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() > min(lanes, 2**31) for mask in masks)


@pytest.mark.parametrize(("lane_size", "tile_size"), [(10**6, 16), (20, 4)])
def test_connected_components_match_brute_force(
    spark, many_tasks, lane_size, tile_size
):
    rng, fingerprints = random.Random(4), set(range(128))
    for _ in range(60):
        fp = rng.getrandbits(64)
        for _ in range(8):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp)
    fingerprints = set(np.array(list(fingerprints), np.uint64).view(np.int64).tolist())
    fingerprints_df = frame(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    result_df = simhash.find_fingerprint_components(
        fingerprints_df, 3, lane_size, tile_size
    )
    expected = {
        fp: min(cluster)
        for fp, cluster in reference_clusters(fingerprints, 3).items()
        if cluster != {fp}
    }
    assert collect_dict(result_df, "fingerprint", "component") == expected


def test_edge_partitions_are_balanced_without_aqe_skew_splitting(
    spark, many_tasks, settings, monkeypatch
):
    settings({"spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false"})
    rng = random.Random(6)
    staged_dfs = []
    original_stage = graph.stage
    monkeypatch.setattr(
        graph,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    component_ids = [rng.getrandbits(60) << 2 for _ in range(100)]
    expected = {
        component_id + offset: component_id
        for component_id in component_ids
        for offset in range(3)
    }
    fingerprints_df = frame(spark, [(fp,) for fp in expected], "fingerprint long")
    result_df = simhash.find_fingerprint_components(fingerprints_df, 3)
    assert collect_dict(result_df, "fingerprint", "component") == expected
    (contracted_df,) = staged_dfs
    rows_per_file = collect_multiset(contracted_df.select(input_file_name()))
    assert max(rows_per_file.values()) < rows_per_file.total() / 3


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    tile_specs = [(10, 2, 0), (10, 2, 1), (13, 1, 0), (17, 1, 0)]
    schema = (
        "mask int, lane long, ones int, shards long, shard long, members array<long>"
    )
    tiles_df = frame(
        spark, [(0, 0, *spec, [n]) for n, spec in enumerate(tile_specs)], schema
    )
    pairs_df = simhash.find_candidate_tile_pairs(tiles_df, 3).selectExpr(
        "left[0]", "right[0]"
    )
    assert collect_multiset(pairs_df) == Counter(
        [(0, 0), (0, 1), (1, 1), (0, 2), (1, 2), (2, 2), (3, 3)]
    )


def test_clusters_and_drops_near_duplicates_with_edge_cases(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 3000)
    rows = [(n, f"{long_text} {n}") for n in range(5)] + [
        (n, random_text(rng, 50)) for n in range(5, 15)
    ]
    rows += [(n, "The SAME\ttext  again") for n in range(20, 60)] + [
        (19, "the same text again")
    ]
    rows += make_edge_case_rows(rng)
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = reference_clusters(set(fingerprints), 3)
    expected = Counter()
    for (doc_id, _), fp in zip(rows, fingerprints, strict=True):
        member_ids = [
            n
            for (n, _), other_fp in zip(rows, fingerprints, strict=True)
            if other_fp in clusters[fp]
        ]
        expected[doc_id, fp, min(n for n in member_ids if n is not None)] += 1

    docs = make_corpus(spark, rows).withColumns(
        {name: lit(name) for name in ("document", "stays", "row")}
    )
    actual = simhash.cluster_near_duplicates(docs).collect()
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual)
        == expected
    )
    assert {r.component_id for r in actual if r.doc_id in range(5)} == {0}

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (min(clusters[fp]), component_id) for _, fp, component_id in expected
    }
    expected_rows = Counter(
        (doc_id, "document", "stays", "row") for _, doc_id in representatives
    )
    assert collect_multiset(deduplicated_df.drop("text")) == expected_rows
