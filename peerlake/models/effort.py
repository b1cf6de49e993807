"""Estimate reviewer and criterion effects on comment length.

The log length of a comment is modelled as the global mean plus a student effect and a criterion
effect, fitted by ridge regression. There is one coefficient per student and per criterion, too
many to hold on one machine, so the coefficients are stored in a DataFrame.

Given the student effects, each criterion effect has a closed form. Substituting it leaves a
positive definite system in the student effects alone, which is solved by preconditioned conjugate
gradients with two joins per iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from peerlake.operators.rows import join_summary
from peerlake.sources.review_data import Sources
from peerlake.workspace import IterationCheckpointer, Workspace


def estimate_effort_effects(
    sources: Sources, penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Estimate a multiplicative ``factor`` for each reviewer and criterion; 1 is the baseline.

    Runs until every effect is within ``tolerance`` of the exact solution, with no iteration limit.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("penalty and tolerance must be positive")
    log_lengths = sources.comments.filter(
        "comment IS NOT NULL AND criterion_id IS NOT NULL"
    ).selectExpr("review_id", "criterion_id", "log1p(length(comment)) AS y")
    pair_totals, metrics = Workspace(log_lengths.sparkSession).stage_and_measure(
        log_lengths.join(sources.reviews.filter("reviewer_id IS NOT NULL"), "review_id")
        .groupBy("reviewer_id", "criterion_id")
        .agg(count("*").alias("n"), F.sum("y").alias("y")),
        mean=expr("coalesce(sum(y) / sum(n), 0)"),
    )
    pair_totals = pair_totals.withColumn("y", col("y") - col("n") * metrics["mean"])

    student_effects = _solve_student_effects(pair_totals, penalty, tolerance)
    criterion_effects = (
        pair_totals.join(student_effects.select("reviewer_id", "effect"), "reviewer_id")
        .groupBy("criterion_id")
        .agg(
            F.sum("n").alias("n"),
            expr(f"sum(y - n * effect) / (sum(n) + {penalty}D) effect"),
        )
    )
    value_cols = ["n AS comment_count", "exp(effect) AS factor"]
    return student_effects.selectExpr(
        "'reviewer' AS kind", "reviewer_id AS id", *value_cols
    ).union(criterion_effects.selectExpr("'criterion'", "criterion_id", *value_cols))


def _with_criterion_residuals(pair_totals: DataFrame, penalty: float) -> DataFrame:
    """Add ``net``, the residual of each reviewer-criterion total ``y`` after criterion effects."""
    effects = pair_totals.groupBy("criterion_id").agg(
        expr(f"sum(y) / (sum(n) + {penalty}D) AS shared")
    )
    return join_summary(pair_totals, effects, "criterion_id").withColumn(
        "net", expr("y - n * shared")
    )


def _solve_student_effects(
    pair_totals: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve by conjugate gradients. ``image`` is the system matrix times the search direction."""
    checkpointer = IterationCheckpointer(pair_totals.sparkSession)
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    preconditioner = col("n") + penalty
    metric_exprs = {
        "worst": coalesce(F.max(F.abs(residual)), lit(0.0)),
        "energy": F.sum(residual * residual / preconditioner),
        "curvature": F.sum(direction * matvec),
        "overlap": F.sum(residual * matvec / preconditioner),
        "image_size": F.sum(matvec * matvec / preconditioner),
    }
    initial_state = (
        _with_criterion_residuals(pair_totals, penalty)
        .groupBy("reviewer_id")
        .agg(F.sum("n").alias("n"), F.sum("net").alias("residual"))
        .withColumns(dict.fromkeys(["effect", "direction", "image"], lit(0.0)))
    )
    state, metrics = checkpointer.advance(initial_state, **metric_exprs)
    alpha = beta = 0.0

    # The full system is diagonally dominant by the penalty, so max error <= max residual / penalty.
    while metrics["worst"] > tolerance * penalty:
        next_state = state.select(
            "reviewer_id",
            "n",
            (col("effect") + alpha * direction).alias("effect"),
            (residual - alpha * matvec).alias("residual"),
            ((residual - alpha * matvec) / preconditioner + beta * direction).alias(
                "direction"
            ),
        )
        terms = pair_totals.drop("y").join(
            next_state.select("reviewer_id", "direction"), "reviewer_id"
        )
        terms = _with_criterion_residuals(
            terms.withColumn("y", col("n") * direction), penalty
        )
        reviewer_totals = terms.groupBy("reviewer_id").agg(F.sum("net").alias("net"))
        next_state = next_state.join(reviewer_totals, "reviewer_id")
        next_state = next_state.withColumn("image", col("net") + penalty * direction)
        state, metrics = checkpointer.advance(next_state.drop("net"), **metric_exprs)

        if metrics["curvature"] > 0:
            alpha = metrics["energy"] / metrics["curvature"]
            next_energy = metrics["energy"] - alpha * (
                2 * metrics["overlap"] - alpha * metrics["image_size"]
            )
            beta = max(next_energy, 0.0) / metrics["energy"]
    return state
