"""Two-way fixed effects least squares for categorical factors of any cardinality.

Given the effects of the small factor, those of the large factor are weighted means. This leaves a
linear system with one unknown per level of the small factor, which is solved by matrix-free
conjugate gradients. The vectors are stored in a DataFrame, and only scalar aggregates are collected
to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.operators.joins import attach
from gradyield.session import materialize

# Convergence tolerance for the mean residual of each level.
_TOLERANCE = 1e-9


def fit_two_way_fixed_effects(
    cells: DataFrame,
    large_factor: str,
    small_factor: str,
    weight_col: str,
    mean_col: str,
) -> DataFrame:
    """Add ``fitted``, the sum of the two factors' least-squares effects, to each cell.

    ``cells`` has one row per pair of non-null levels, with the mean of its observations in
    ``mean_col`` and their count in ``weight_col``.
    """
    columns = (large_factor, small_factor, weight_col, mean_col)
    cells = materialize(
        cells.select(*columns).toDF("large", "small", "weight", "mean"), "cells"
    )
    residuals_df = _demean(cells.join(_solve_effects(cells), "small"), "mean - effect")
    fitted_df = residuals_df.selectExpr(
        "large", "small", "weight", "mean", "mean - deviation"
    )
    return fitted_df.toDF(*columns, "fitted")


def _demean(cells: DataFrame, value_sql: str) -> DataFrame:
    """Add ``deviation``: ``value_sql`` minus its weighted mean within each large-factor level."""
    means_df = cells.groupBy("large").agg(
        F.expr(f"sum(weight * ({value_sql})) / sum(weight) AS centre")
    )
    return attach(cells, means_df, ["large"]).withColumn(
        "deviation", F.expr(f"{value_sql} - centre")
    )


def _solve_effects(cells: DataFrame) -> DataFrame:
    """Solve for the ``effect`` of each small-factor level, preconditioning by the level's weight."""
    weighted_sum = F.expr("sum(weight * deviation)")
    levels = _demean(cells, "mean").groupBy("small")
    levels = levels.agg(F.sum("weight").alias("scale"), weighted_sum.alias("residual"))
    state_df = materialize(
        levels.selectExpr("*", "0D AS effect", "0D AS direction"), "effects"
    )
    prev_squared_norm = float("inf")
    for _ in range(10 * state_df.count() + 1):
        max_residual, squared_norm = state_df.selectExpr(
            "max(abs(residual / scale))", "sum(residual * residual / scale)"
        ).first()
        if not max_residual or max_residual <= _TOLERANCE:
            return state_df.select("small", "effect")
        search_direction = F.expr("residual / scale") + F.col("direction") * (
            squared_norm / prev_squared_norm
        )
        state_df = state_df.withColumn("direction", search_direction)
        demeaned_by_level = _demean(cells.join(state_df, "small"), "direction").groupBy(
            *state_df.columns
        )
        state_df = materialize(
            demeaned_by_level.agg(weighted_sum.alias("image")), "effects"
        )
        step_size = (
            squared_norm / state_df.selectExpr("sum(direction * image)").first()[0]
        )
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + step_size * F.col("direction"),
                "residual": F.col("residual") - step_size * F.col("image"),
            }
        ).drop("image")
        prev_squared_norm = squared_norm
    raise ArithmeticError("the factor effects did not converge")
