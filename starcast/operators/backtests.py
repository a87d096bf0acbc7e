"""Offline evaluation on a rating history: a temporal holdout split and a walk-forward backtest."""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import rmse, total
from starcast.operators.evaluation import with_ground_truth
from starcast.operators.neighbors import NeighborModel
from starcast.operators.ranking import distributed_row_number
from starcast.operators.ratings import DEFAULT_MEAN, latest_ratings, filter_valid_rows
from starcast.operators.skew import lookup_join
from starcast.schema import PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize, drop_materialized, scratch_scope
from starcast.sources.tables import create_small_dataframe


class Holdout(NamedTuple):
    """Training ratings, held-out ratings, and the reviews that do not leak a held-out rating."""

    train: DataFrame
    request: DataFrame
    review: DataFrame


def hold_out_latest(
    ratings: DataFrame, reviews: DataFrame, fraction: float = 0.2
) -> Holdout:
    """Hold out the most recently rated ``fraction`` of each user's pairs, rounded down.

    A held-out pair keeps only its latest rating. The valid ratings of all other pairs are used for
    training, including duplicates.
    """
    if not 0 <= fraction < 1:
        raise ValueError("The held-out share must be at least 0 and below 1")
    numerator, denominator = Fraction(fraction).limit_denominator().as_integer_ratio()
    ranked = distributed_row_number(
        latest_ratings(ratings), ["user_id"], [F.desc("last_seq")], "no", "n_pairs"
    )
    latest = ranked.filter(F.col("no") * denominator <= F.col("n_pairs") * numerator)
    held_out = materialize(
        latest.selectExpr("last_seq AS seq", *PAIR_KEYS, "stars"), "held_out"
    )

    def exclude_held_out(df: DataFrame) -> DataFrame:
        remaining = lookup_join(
            df, held_out.select(PAIR_KEYS), PAIR_KEYS, "left_anti", salt_by=["seq"]
        )
        return remaining.select(df.columns)

    return Holdout(
        exclude_held_out(filter_valid_rows(ratings)),
        held_out,
        exclude_held_out(reviews.filter(F.isnotnull("user_id"))),
    )


def with_periods(df: DataFrame, n_periods: int) -> DataFrame:
    """Add ``period_no``, which splits the rows into equal-sized periods in ``seq`` order.

    Only the ``seq`` column is sorted to find the period boundaries. Full rows are numbered only if
    a boundary falls on a null or duplicate ``seq``.
    """

    def assign_periods(input_df: DataFrame) -> DataFrame:
        period = F.expr(f"{n_periods} * (no - 1) DIV n_rows")
        return distributed_row_number(input_df, [], ["seq"], "no", "n_rows").withColumn(
            "period_no", period
        )

    is_boundary = f"no > 1 AND period_no > {n_periods} * (no - 2) DIV n_rows"
    boundaries = (
        assign_periods(df.select("seq"))
        .filter(is_boundary)
        .select("period_no", "seq")
        .collect()
    )
    boundary_seqs = list({seq for _, seq in boundaries} - {None})
    if (
        len(boundaries)
        == len(boundary_seqs)
        == df.filter(F.col("seq").isin(boundary_seqs)).count()
    ):
        cases = (
            F.when(F.col("seq") >= seq, period_no)
            for period_no, seq in sorted(boundaries, reverse=True)
        )
        return df.withColumn("period_no", F.coalesce(*cases, F.lit(0)).cast("long"))
    return materialize(assign_periods(df).select(*df.columns, "period_no"), "periods")


def walk_forward_backtest(ratings: DataFrame, n_periods: int = 5) -> DataFrame:
    """Split the history into equal periods by ``seq`` and predict each from all earlier periods."""
    spark = ratings.sparkSession
    period_ratings = with_periods(
        filter_valid_rows(ratings).select("seq", *PAIR_KEYS, "stars"), n_periods
    )

    def evaluate_period(period_no: int) -> tuple:
        history, test = (
            period_ratings.filter(f"period_no {op} {period_no}") for op in "<="
        )
        n_history, mean = history.agg(F.count("*"), F.avg("stars")).first()
        baseline = DEFAULT_MEAN if mean is None else mean
        weight = F.col("n_requests")
        both_known = F.isnotnull("user_mean") & F.isnotnull("business_mean")
        with scratch_scope(spark):
            metrics = with_ground_truth(
                NeighborModel.fit(history, test).predict(test), test
            ).agg(
                total(weight),
                total(F.when(both_known, weight)),
                rmse(F.col("stars") - F.col("prediction"), weight),
                rmse(F.col("stars") - baseline, weight),
            )
            return period_no, n_history, *metrics.first()

    results = run_concurrently(
        spark, *(partial(evaluate_period, i) for i in range(1, n_periods))
    )
    drop_materialized(period_ratings)
    return create_small_dataframe(
        spark,
        "period_no int, n_history bigint, n_test bigint, n_both_known bigint, rmse double, "
        "baseline_rmse double",
        results,
    )
