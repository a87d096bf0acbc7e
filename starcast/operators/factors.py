"""Latent factor model: biases plus alternating least squares (ALS) on the residuals.

With one side's vectors fixed, each vector on the other side solves a small linear system whose
terms are sums over its ratings (Zhou et al. 2008). Spark computes these sums by partial
aggregation, so each user or business gets one vector fitted on all its ratings, however many.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import uniform
from starcast.operators.biases import fit_biases
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborSettings
from starcast.operators.ratings import distinct_pairs, drop_null_ids
from starcast.operators.skew import (
    repartition_with_salt,
    lookup_join,
    join_lookup_tables,
    join_user_and_business,
)
from starcast.schema import PAIR_KEYS
from starcast.sources.scratch import materialize, drop_materialized

_BIAS_TOLERANCE = 0.01


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. ``penalty`` must be positive and is scaled by each id's rating count."""

    n_factors: int = 8
    n_rounds: int = 5
    penalty: float = 0.3
    seed: int = 42


class FactorModel:
    """Predicts the global mean plus user and business biases plus the dot product of their vectors.

    ``users`` and ``businesses`` have one row per id, with its mean, bias and factor vector.
    """

    def __init__(
        self, matrix: RatingMatrix, settings: FactorSettings = FactorSettings()
    ):
        if settings.n_rounds < 1 or settings.penalty <= 0:
            raise ValueError("Factors need at least one round and a positive penalty")
        users, businesses = fit_biases(matrix, tolerance=_BIAS_TOLERANCE)
        users = users.selectExpr("user_id", "user", "user_mean", "bias AS user_bias")
        businesses = businesses.selectExpr(
            "business_id", "item", "mean AS business_mean", "bias AS business_bias"
        )
        self._baseline = matrix.mean + F.col("user_bias") + F.col("business_bias")
        ratings = matrix.cells.select("user", "item", "stars")
        residuals = join_lookup_tables(
            ratings, {"user": users, "item": businesses}
        ).select("user", "item", (F.col("stars") - self._baseline).alias("residual"))
        residuals = materialize(residuals, "residuals")

        seeds = (F.lit(f"{settings.seed} {i}") for i in range(settings.n_factors))
        initial_vector = F.array(
            *(uniform("business_id", seed) - 0.5 for seed in seeds)
        )
        vectors = {"item": businesses.select("item", initial_vector.alias("vector"))}
        for side, fixed_side in [
            ("user", "item"),
            ("item", "user"),
        ] * settings.n_rounds:
            joined = lookup_join(residuals, vectors[fixed_side], [fixed_side])
            # Each join task sees few ratings per id, so partial aggregation would inflate the data.
            repartitioned = repartition_with_salt(joined, [side], skew_from=residuals)
            updated_vectors = _fit_factors(repartitioned, side, settings)
            if side in vectors:
                drop_materialized(vectors[side])
            vectors[side] = materialize(updated_vectors, "vectors", large=True)

        def with_vectors(entities: DataFrame, side: str, vector_col: str) -> DataFrame:
            return materialize(
                entities.join(vectors[side].toDF(side, vector_col), side).drop(side),
                vector_col,
            )

        self.users = with_vectors(users, "user", "user_vector")
        self.businesses = with_vectors(businesses, "item", "business_vector")
        drop_materialized(residuals, *vectors.values())

    def predict(self, requests: DataFrame) -> DataFrame:
        """Return a ``prediction`` for each distinct pair.

        If ``is_known`` is false, fall back to the known side's mean, or else to the default.
        """
        pairs = join_user_and_business(
            distinct_pairs(requests),
            self.users,
            self.businesses,
            skew_from=drop_null_ids(requests),
        )
        products = F.zip_with("user_vector", "business_vector", lambda a, b: a * b)
        model_prediction = F.aggregate(products, self._baseline, lambda acc, x: acc + x)
        default_prediction = F.lit(NeighborSettings.unseen_prediction)
        return pairs.select(
            *PAIR_KEYS,
            self._baseline.isNotNull().alias("is_known"),
            F.coalesce(
                model_prediction, "user_mean", "business_mean", default_prediction
            ).alias("prediction"),
        )


def _fit_factors(ratings: DataFrame, side: str, settings: FactorSettings) -> DataFrame:
    """Fit a ridge regression of ``residual`` on the fixed ``vector`` for each id in ``side``."""
    factors = [F.col("vector")[i] for i in range(settings.n_factors)]
    gram_terms = (F.sum(a * b) for a, b in combinations_with_replacement(factors, 2))
    rhs_terms = (F.sum(factor * F.col("residual")) for factor in factors)
    sums = ratings.groupBy(side).agg(
        F.array(F.count("*"), *rhs_terms, *gram_terms).alias("sums")
    )
    return sums.select(
        side,
        _solve_normal_equations(settings.n_factors, settings.penalty).alias("vector"),
    )


def _solve_normal_equations(n_factors: int, penalty: float) -> Column:
    """Solve the regularised normal equations packed in the ``sums`` column.

    Each array holds the rating count, the right-hand side and the Gram matrix's upper triangle.
    """

    def solve(batch: pa.Array) -> pa.Array:
        row_idx, col_idx = np.triu_indices(n_factors)
        sums = batch.flatten().to_numpy().reshape(-1, 1 + n_factors + len(row_idx))
        counts, rhs, gram_terms = np.split(sums, [1, 1 + n_factors], axis=1)
        matrices = np.empty((len(sums), n_factors, n_factors))
        matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = gram_terms
        matrices += penalty * counts[:, :, None] * np.eye(n_factors)
        solutions = np.linalg.solve(matrices, rhs[:, :, None]).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, solutions.size + 1, n_factors), solutions
        )

    return F.arrow_udf(solve, "array<double>")("sums")
