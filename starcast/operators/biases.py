"""Fit user and business biases by ridge regression, with a guaranteed error bound.

The biases minimise ``sum((stars - mean - user bias - business bias)^2) + penalty * sum(bias^2)``.
Given the business biases, each user's bias has a closed form. Substituting it leaves a linear
system ``S x = b`` over the businesses alone, which is solved by the preconditioned conjugate
gradient variant of Chronopoulos and Gear (1989), with one Spark action per iteration.

``S`` has non-positive off-diagonal entries and positive row sums, so the error of every bias is
bounded by the maximum ratio of a row's residual to its sum. This is the convergence criterion.
"""

from contextlib import closing
from math import isfinite

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count, assign_shard
from starcast.operators.matrix import RatingMatrix
from starcast.session import get_block_size, choose_partition_count
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

REG_PARAM = 5.0
_RATINGS_PER_TASK = 4_000_000


def fit_biases(
    matrix: RatingMatrix, penalty: float = REG_PARAM, tolerance: float = 1e-7
) -> tuple[DataFrame, DataFrame]:
    """Return ``matrix.users`` and ``matrix.businesses`` with a ``bias`` fitted to ``tolerance``."""
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive")
    size = F.col("size")
    users = matrix.users.selectExpr(
        "user AS node", "n_rated AS size", "user_mean AS mean"
    )
    businesses = matrix.businesses.selectExpr("item AS node", "mean")
    deviation_sum = size * (F.col("mean") - matrix.mean)
    edges = matrix.cells.select("user", "n_rated", "item", "n_raters")
    edges = materialize(edges, "links", large=True)

    with (
        closing(
            _PartitionedRatings(edges, matrix.n_cells, "user", "n_rated", "item")
        ) as by_user,
        closing(
            _PartitionedRatings(edges, matrix.n_cells, "item", "n_raters", "user")
        ) as by_business,
    ):
        user_terms = users.select(
            "node",
            "size",
            (1 / (size + penalty)).alias("share"),
            (deviation_sum / (size + penalty)).alias("explained"),
        )
        business_sums = by_user.send(user_terms).join(businesses, "node")
        initial_state = business_sums.select(
            "node",
            "size",
            (size + penalty - F.col("share")).alias("diagonal"),
            (penalty + penalty * F.col("share")).alias("row_sum"),
            (deviation_sum - F.col("explained")).alias("residual"),
        )
        initial_state = materialize(initial_state, "biases")
        solution = _solve_biases(
            initial_state, by_business, by_user, penalty, tolerance
        )
        bias_sums = by_business.send(solution.select("node", "size", "bias"))
        user_biases = bias_sums.join(users.drop("size"), "node").select(
            F.col("node").alias("user"),
            ((deviation_sum - F.col("bias")) / (size + penalty)).alias("bias"),
        )
        users_with_bias = materialize(
            matrix.users.join(user_biases, "user"), "user_biases"
        )
    drop_materialized(edges)
    return users_with_bias, matrix.businesses.join(
        solution.selectExpr("node AS item", "bias"), "item"
    )


def adjusted_means(matrix: RatingMatrix, penalty: float = REG_PARAM) -> DataFrame:
    """Return the global mean plus the bias of each user and business.

    The output columns are ``kind, entity_id, n_ratings, adjusted_mean``.
    """
    users, businesses = fit_biases(matrix, penalty)
    adjusted_mean = matrix.mean + F.col("bias")
    entities = users.select(F.lit("user"), "user_id", "n_rated", adjusted_mean).union(
        businesses.select(F.lit("business"), "business_id", "n_raters", adjusted_mean)
    )
    return entities.toDF("kind", "entity_id", "n_ratings", "adjusted_mean")


class _PartitionedRatings:
    """Ratings as adjacency lists, partitioned by source and cached so only vectors are shuffled."""

    def __init__(
        self, ratings: DataFrame, n_ratings: int, src_col: str, size: str, dst_col: str
    ):
        self._limit = get_block_size(ratings.sparkSession)
        self._n_partitions = choose_partition_count(
            ratings.sparkSession, n_ratings, _RATINGS_PER_TASK
        )
        block = assign_shard(shard_count(size, self._limit), dst_col)
        edges = ratings.select(src_col, block, dst_col).toDF("node", "block", "end")
        blocks = self._placed(edges).groupBy("node", "block")
        self._blocks = blocks.agg(F.collect_list("end").alias("ends")).persist()

    def send(self, values: DataFrame) -> DataFrame:
        """Sum each value column per destination node; ``size`` is the node's rating count."""
        value_cols = values.drop("node", "size").columns
        block = explode_shards(shard_count("size", self._limit)).alias("block")
        block_values = self._placed(values.select("node", block, *value_cols))
        return (
            self._blocks.join(block_values.hint("shuffle_hash"), ["node", "block"])
            .select(F.explode("ends").alias("node"), *value_cols)
            .groupBy("node")
            .agg(
                F.count("*").alias("size"),
                *(F.sum(name).alias(name) for name in value_cols),
            )
        )

    def close(self) -> None:
        self._blocks.unpersist()

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._n_partitions, "node", "block")


def _solve_biases(
    initial_state: DataFrame,
    by_business: _PartitionedRatings,
    by_user: _PartitionedRatings,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Run conjugate gradient iterations until ``bias`` converges.

    A column named ``s_x`` holds the matrix-vector product ``S x``.
    """
    residual, size = F.col("residual"), F.col("size")
    preconditioned = residual / F.col("diagonal")
    state = initial_state.withColumns(
        dict.fromkeys(("bias", "direction", "s_direction"), F.lit(0.0))
    )
    prev_norm = alpha = None
    checkpoint = initial_state
    while True:
        user_sums = by_business.send(
            state.select("node", "size", preconditioned.alias("echo"))
        )
        business_sums = by_user.send(
            user_sums.withColumn("echo", F.col("echo") / (size + penalty))
        )
        joined = business_sums.drop("size").join(state.hint("shuffle_hash"), "node")
        state, metrics = materialize_with_metrics(
            joined.withColumn(
                "s_guess", (size + penalty) * preconditioned - F.col("echo")
            ).drop("echo"),
            "biases",
            error=F.max(F.abs(residual) / F.col("row_sum")),
            norm=F.sum(residual * preconditioned),
            curvature=F.sum(F.col("s_guess") * preconditioned),
        )
        drop_materialized(checkpoint)
        checkpoint = state
        if (metrics["error"] or 0.0) <= tolerance:
            return state
        if not isfinite(metrics["norm"]):
            raise ArithmeticError("The stars are too large for biases to be fitted")

        beta = metrics["norm"] / prev_norm if prev_norm else 0.0
        alpha = metrics["norm"] / (
            metrics["curvature"] - (beta * metrics["norm"] / alpha if alpha else 0.0)
        )
        prev_norm = metrics["norm"]
        direction = preconditioned + beta * F.col("direction")
        s_direction = F.col("s_guess") + beta * F.col("s_direction")
        state = state.withColumns(
            {
                "direction": direction,
                "s_direction": s_direction,
                "bias": F.col("bias") + alpha * direction,
                "residual": residual - alpha * s_direction,
            }
        )
