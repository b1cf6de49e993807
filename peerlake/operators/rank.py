"""PageRank using joins and aggregations, without collecting a node's neighbours in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from peerlake.operators.rows import join_summary
from peerlake.workspace import IterationCheckpointer, Workspace


def page_rank(edges: DataFrame, steps: int, damping: float = 0.85) -> DataFrame:
    """Run ``steps`` iterations of weighted PageRank; return ``node``, ``score`` and ``weight_in``.

    ``edges`` has one row per ``source`` and ``target``, with a positive ``weight``. Dangling nodes
    distribute their score across all nodes. Any score not propagated along an edge is therefore
    spread uniformly, so each iteration stores only the inflows and tracks the rest as a scalar.
    """
    spark = edges.sparkSession
    with Workspace(spark) as workspace:
        out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
        edges = workspace.stage(
            join_summary(edges, out_weights, "source").selectExpr(
                "source", "target", "weight", "weight / total AS share"
            )
        )
        endpoints = edges.selectExpr(
            "stack(2, source, 0L, target, bigint(weight)) AS (node, weight)"
        )
        nodes, graph_metrics = Workspace(spark).stage_and_measure(
            endpoints.groupBy("node").agg(F.sum("weight").alias("weight_in")),
            nodes=count("*"),
        )
        node_count = max(graph_metrics["nodes"], 1)

        def with_score(df: DataFrame, node_col: str) -> DataFrame:
            df = df.join(
                inflows.withColumnRenamed("target", node_col), node_col, "left"
            )
            return df.withColumn("score", coalesce("inflow", lit(0.0)) + base_score)

        inflows, base_score = (
            edges.limit(0).selectExpr("target", "share AS inflow"),
            1 / node_count,
        )
        checkpointer = IterationCheckpointer(spark)
        for _ in range(steps if graph_metrics["nodes"] else 0):
            inflow = (damping * F.sum(col("score") * col("share"))).alias("inflow")
            inflows, step_metrics = checkpointer.advance(
                with_score(edges, "source").groupBy("target").agg(inflow),
                flowed=F.sum("inflow"),
            )
            base_score = (1 - step_metrics["flowed"]) / node_count
    return with_score(nodes, "node").select("node", "score", "weight_in")
