"""Tests comparing connected components and PageRank with reference results."""

from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from peerlake.operators import graph
from peerlake.operators.rank import page_rank
from peerlake.queries.research import feedback_network_rank
from peerlake.queries.shared_sql import LINKED
from peerlake.workspace import stage
from tests.support import collect_dict, connect_duckdb, frame, collect_tuples


@pytest.mark.parametrize(
    "task_bytes", ["1m", "100b"], ids=["in one task", "in many tasks"]
)
def test_connected_components_of_long_path_star_and_isolated_node(
    spark, settings, monkeypatch, task_bytes
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes})
    monkeypatch.setattr(
        graph, "_large_star", large_star_spy := Mock(wraps=graph._large_star)
    )
    path = Random(1).sample(range(1000, 5000), 150)
    edges = [(1, a, b) for a, b in zip(path, path[1:])] + [(1, 7, 7)]
    edges += [(1, 500, leaf) for leaf in range(100, 400)] * 2 + [(2, path[0], 9000)]
    expected = {(1, node, min(path)) for node in path} | {(1, 7, 7)}
    expected |= {(1, node, 100) for node in [500, *range(100, 400)]}
    expected |= {(2, path[0], path[0]), (2, 9000, path[0])}
    edges_df = stage(frame(spark, edges, "course long, a long, b long").repartition(8))
    assert sorted(
        collect_tuples(graph.connected_components(edges_df, "course"))
    ) == sorted(expected)
    assert large_star_spy.called == (task_bytes == "100b")


def test_page_rank_matches_twenty_dense_power_iterations(spark, odd_folder):
    query = f"WITH {LINKED} SELECT author_id AS a, reviewer_id AS b FROM linked WHERE a <> b"
    edges = connect_duckdb(odd_folder).sql(query).fetchall()
    students = sorted({student for edge in edges for student in edge})
    weights = np.zeros((len(students), len(students)))
    for author, reviewer in edges:
        weights[students.index(author), students.index(reviewer)] += 1
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(students), 1 / len(students))
    for _ in range(20):
        scores = 0.15 / len(students) + 0.85 * scores @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )

    ranks_df = feedback_network_rank(spark, odd_folder)
    assert collect_dict(ranks_df, "student_id", "score") == pytest.approx(
        dict(zip(students, scores)), 1e-9
    )
    expected_counts = dict(zip(students, weights.sum(axis=0)))
    assert collect_dict(ranks_df, "student_id", "comments_given") == expected_counts


def test_page_rank_redistributes_dangling_node_scores_uniformly(spark):
    edges_df = frame(
        spark, [(1, 2, 3), (1, 3, 1)], "source long, target long, weight long"
    )
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    expected = {
        1: base_score,
        2: base_score + 0.85 / 3 * 0.75,
        3: base_score + 0.85 / 3 * 0.25,
    }
    assert collect_dict(page_rank(edges_df, steps=1), "node", "score") == pytest.approx(
        expected
    )
