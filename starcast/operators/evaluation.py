"""Evaluate predictions and recommendations against held-out ratings."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import BUCKET_COLUMNS, bucket_counts, mae, rmse, total
from starcast.functions.numbers import floor_power_of_ten, round9
from starcast.operators.quantiles import weighted_quantiles
from starcast.operators.ratings import (
    REQUEST_CASES,
    distinct_pairs,
    request_case,
    filter_valid_rows,
)
from starcast.operators.skew import lookup_join, join_user_and_business, repeat_rows
from starcast.schema import PAIR_KEYS

GROUND_TRUTH_COLUMNS = ["stars", "n_requests"]


def with_ground_truth(scores: DataFrame, requests: DataFrame | None) -> DataFrame:
    """Add each pair's true ``stars`` and ``n_requests``, the number of requests with that label.

    Duplicate requests are aggregated before the join, so they increase the weight instead of the
    row count. Pairs without a labelled request are dropped. If ``scores`` already has the
    ``GROUND_TRUTH_COLUMNS``, ``requests`` can be ``None`` and no id columns are required.
    """
    if requests is None:
        return scores
    labels = (
        filter_valid_rows(requests)
        .groupBy(*PAIR_KEYS, "stars")
        .agg(F.count("*").alias("n_requests"))
    )
    return lookup_join(scores, labels, PAIR_KEYS)


def join_scores_to_labels(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Join the finite predictions in ``scores`` to their ground truth and add ``abs_error``."""
    matched = with_ground_truth(filter_valid_rows(scores, "prediction"), requests)
    return matched.withColumn("abs_error", F.abs(F.col("stars") - F.col("prediction")))


def build_summary_rows(
    df: DataFrame, row_exprs: Iterable[Sequence[Column]]
) -> DataFrame:
    """Compute one row per list of named aggregates in a single pass, even if ``df`` is empty."""
    aggregated = df.agg(
        F.array(*(F.struct(*exprs) for exprs in row_exprs)).alias("lines")
    )
    return aggregated.select(F.inline("lines"))


def error_list(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row for every match between a score and a labelled request."""
    matches = join_scores_to_labels(scores, requests)
    columns = ["scorer", *PAIR_KEYS, "stars", "prediction", "abs_error"]
    return repeat_rows(matches, "n_requests").select(columns)


def error_report(
    scores: DataFrame, requests: DataFrame, rounded: bool = False
) -> DataFrame:
    """Return each scorer's counts in the five error buckets, with its match count and RMSE.

    If ``rounded`` is set, errors are rounded to nine decimals so that floating-point noise cannot
    change their bucket.
    """
    error = F.col("abs_error")
    weight = F.col("n_requests")
    if rounded:
        error = round9(error)
    metrics = (
        join_scores_to_labels(scores, requests)
        .groupBy("scorer")
        .agg(
            total(weight).alias("n_matched"),
            rmse(error, weight).alias("rmse"),
            *bucket_counts(error, weight),
        )
    )
    scorers = scores.select("scorer").distinct().join(metrics, "scorer", "left")
    buckets = F.posexplode(F.array(*BUCKET_COLUMNS)).alias("bucket", "n_errors")
    return scorers.fillna(0, ["n_matched", *BUCKET_COLUMNS]).select(
        "scorer", buckets, "n_matched", "rmse"
    )


def error_quantiles(
    scores: DataFrame, requests: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of each scorer's absolute errors."""
    errors = join_scores_to_labels(scores, requests).select(
        "scorer", F.col("abs_error").alias("value"), F.col("n_requests").alias("weight")
    )
    return weighted_quantiles(errors, "scorer", percentiles).selectExpr(
        "scorer", "pct", "n_values AS n_matched", "quantile_value AS abs_error"
    )


def errors_by_activity(
    scores: DataFrame, requests: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Compute error metrics by user and business rating count, binned as 0, 1+, 10+, 100+, ..."""
    band_cols = {"user_id": "user_band", "business_id": "business_band"}
    users, businesses = (
        filter_valid_rows(ratings)
        .groupBy(key)
        .agg(floor_power_of_ten(F.count("*")).alias(band_col))
        for key, band_col in band_cols.items()
    )
    binned = join_user_and_business(
        join_scores_to_labels(scores, requests), users, businesses, skew_from=scores
    )
    error = F.col("abs_error")
    weight = F.col("n_requests")
    return (
        binned.fillna(0, list(band_cols.values()))
        .groupBy("scorer", *band_cols.values())
        .agg(
            total(weight).alias("n_matched"),
            rmse(error, weight).alias("rmse"),
            mae(error, weight).alias("mae"),
        )
    )


def errors_by_case(
    predictions: DataFrame, requests: DataFrame | None = None
) -> DataFrame:
    """Compute RMSE and error buckets of ``NeighborModel.predict`` per request case and ``all``."""
    labelled = with_ground_truth(predictions, requests).select(
        request_case(F.isnotnull("user_mean"), F.isnotnull("business_mean")).alias(
            "case"
        ),
        round9(F.abs(F.col("stars") - F.col("prediction"))).alias("error"),
        "n_requests",
    )

    def build_metric_exprs(case: str) -> list[Column]:
        weight = F.when(F.lit(case).isin("all", F.col("case")), F.col("n_requests"))
        return [
            F.lit(case).alias("request_case"),
            total(weight).alias("n_labelled"),
            rmse(F.col("error"), weight).alias("rmse"),
            *bucket_counts(F.col("error"), weight),
        ]

    return build_summary_rows(
        labelled, map(build_metric_exprs, (*REQUEST_CASES, "all"))
    )


def compare_predictors(
    predictions: DataFrame,
    requests: DataFrame | None,
    predictors: Mapping[tuple, Column],
    *key_cols: str,
) -> DataFrame:
    """Compute ``n_labelled, rmse, mae`` per predictor, with its key tuple in ``key_cols``."""
    weight = F.col("n_requests")

    def build_metric_exprs(key: tuple, prediction: Column) -> list[Column]:
        error = F.col("stars") - prediction
        return [
            *(
                F.lit(value).alias(name)
                for name, value in zip(key_cols, key, strict=True)
            ),
            total(weight).alias("n_labelled"),
            rmse(error, weight).alias("rmse"),
            mae(error, weight).alias("mae"),
        ]

    row_exprs = (
        build_metric_exprs(key, prediction) for key, prediction in predictors.items()
    )
    return build_summary_rows(with_ground_truth(predictions, requests), row_exprs)


def with_precision_recall(counts: DataFrame, found: str, wanted: str) -> DataFrame:
    """Add precision (``n_hits / found``) and recall (``n_hits / wanted``), or null for 0 / 0."""
    return counts.withColumns(
        {
            "pair_precision": F.try_divide("n_hits", found),
            "pair_recall": F.try_divide("n_hits", wanted),
        }
    )


def relevant_pairs(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the pairs rated in the held-out data but not in the training data."""
    return distinct_pairs(filter_valid_rows(requests)).join(
        distinct_pairs(filter_valid_rows(ratings)), PAIR_KEYS, "left_anti"
    )


def recommendation_quality(
    recommendations: DataFrame, relevant: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute micro-averaged precision and recall per cutoff, over users with a relevant pair."""
    users = relevant.select("user_id").distinct()
    labelled = recommendations.join(users, "user_id").join(
        relevant.withColumn("is_relevant", F.lit(True)), PAIR_KEYS, "full"
    )
    pairs_and_users = labelled.unionByName(
        users.withColumn("is_user", F.lit(True)), allowMissingColumns=True
    )

    def build_metric_exprs(cutoff: int) -> list[Column]:
        is_recommended = F.col("rank_no") <= cutoff
        return [
            F.lit(cutoff).alias("cutoff"),
            F.count("is_user").alias("n_users"),
            F.count("is_relevant").alias("n_relevant"),
            F.count_if(is_recommended).alias("n_recommended"),
            F.count_if(is_recommended & F.col("is_relevant")).alias("n_hits"),
        ]

    counts = build_summary_rows(pairs_and_users, map(build_metric_exprs, cutoffs))
    return with_precision_recall(counts, found="n_recommended", wanted="n_relevant")
