"""Adjust hotel ratings for reviewer bias.

The model is rating = mean + hotel offset + reviewer offset, fitted by least squares with an L2
penalty on the offsets. Reviewer offsets have a closed form given the hotel offsets, which leaves a
linear system in the hotel offsets alone. It is solved with the conjugate gradient variant of
Chronopoulos and Gear (1989), which takes one Spark job per iteration.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from lodgelens.operators.joins import lookup_join
from lodgelens.staging import stage


class RatingFitResult(NamedTuple):
    """``ratings`` has review_count, average_rating and adjusted_rating per hotel_id."""

    ratings: DataFrame
    converged: bool
    steps: int
    error_bound: float


def fit_adjusted_ratings(
    reviews: DataFrame, penalty: float, tolerance: float, max_iterations: int
) -> RatingFitResult:
    """Fit until every adjusted rating is provably within relative ``tolerance`` of its optimum."""
    totals = reviews.groupBy("hotel_id", "user_id").agg(
        count("*").alias("reviews"), F.sum("rating").alias("stars")
    )
    staged = stage(totals, mean=try_divide(F.sum("stars"), F.sum("reviews")))
    mean = staged.figures["mean"] or 0.0
    pairs = stage(_with_reviewer_weights(staged.frame, mean, penalty)).frame

    state = _initialize_solver_state(pairs, mean, penalty)
    adjusted = col("offset") + mean
    # Starting at infinity makes the momentum term (beta) zero on the first iteration.
    prev_rho = prev_step_size = math.inf
    for iteration in range(max_iterations + 1):
        state, _, stats = stage(
            _with_matrix_vector_product(state, pairs, penalty),
            progress=F.sum(col("trial") * col("residual")),
            curvature=F.sum(col("trial") * col("trial_image")),
            # The system is diagonally dominant, so max(|residual| / margin) bounds the error.
            error_bound=coalesce(F.max(F.abs("residual") / col("margin")), lit(0.0)),
            lowest=coalesce(F.min(F.abs(adjusted)), lit(0.0)),
        )
        error_bound = stats["error_bound"]
        rho = stats["progress"]
        converged = error_bound <= tolerance * (stats["lowest"] - error_bound)
        if converged or iteration == max_iterations:
            break
        beta = rho / prev_rho
        step_size = rho / (stats["curvature"] - beta * rho / prev_step_size)
        state = _update_solver_state(state, beta, step_size)
        prev_rho, prev_step_size = rho, step_size

    ratings = state.select(
        "hotel_id", "review_count", "average_rating", adjusted.alias("adjusted_rating")
    )
    return RatingFitResult(ratings, converged, iteration, error_bound)


def _with_reviewer_weights(pairs: DataFrame, mean: float, penalty: float) -> DataFrame:
    """Add ``share`` and ``reviewer_surplus`` to each hotel-reviewer pair.

    These are the pair's weight in the reviewer offset and the sum of the reviewer's mean-centred
    ratings.
    """
    reviewers = pairs.groupBy("user_id").agg(
        (F.sum("reviews") + penalty).alias("mass"),
        (F.sum("stars") - F.sum("reviews") * mean).alias("reviewer_surplus"),
    )
    joined = lookup_join(pairs, reviewers, "user_id", "inner")
    return joined.withColumn("share", col("reviews") / col("mass")).drop("mass")


def _initialize_solver_state(
    pairs: DataFrame, mean: float, penalty: float
) -> DataFrame:
    """Compute each hotel's matrix diagonal, row sum (``margin``) and residual at zero offset."""
    review_count = col("reviews")
    weight = col("share")
    pair_residual = (
        col("stars") - review_count * mean - weight * col("reviewer_surplus")
    )
    state = pairs.groupBy("hotel_id").agg(
        F.sum(review_count).alias("review_count"),
        (F.sum("stars") / F.sum(review_count)).alias("average_rating"),
        (F.sum(review_count * (1 - weight)) + penalty).alias("diagonal"),
        ((F.sum(weight) + 1) * penalty).alias("margin"),
        F.sum(pair_residual).alias("residual"),
    )
    zeros = dict.fromkeys(("offset", "direction", "direction_image"), lit(0.0))
    return state.withColumns(zeros)


def _with_matrix_vector_product(
    state: DataFrame, pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add the Jacobi-preconditioned residual (``trial``) and its product with the system matrix."""
    state = state.withColumn("trial", col("residual") / col("diagonal"))
    reviewer_sums = (
        lookup_join(pairs, state.select("hotel_id", "trial"), "hotel_id", "inner")
        .groupBy("user_id")
        .agg(F.sum(col("reviews") * col("trial")).alias("pull"))
    )
    corrections = (
        lookup_join(pairs, reviewer_sums, "user_id", "inner")
        .groupBy("hotel_id")
        .agg(F.sum(col("share") * col("pull")).alias("absorbed"))
    )
    product = (col("review_count") + penalty) * col("trial") - col("absorbed")
    return (
        state.join(corrections, "hotel_id")
        .withColumn("trial_image", product)
        .drop("absorbed")
    )


def _update_solver_state(state: DataFrame, beta: float, step_size: float) -> DataFrame:
    direction = col("trial") + col("direction") * beta
    direction_product = col("trial_image") + col("direction_image") * beta
    return state.withColumns(
        {
            "offset": col("offset") + direction * step_size,
            "residual": col("residual") - direction_product * step_size,
            "direction": direction,
            "direction_image": direction_product,
        }
    )
