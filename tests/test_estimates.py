"""Tests that compare approximate jobs with exact results."""

from itertools import combinations

import numpy as np
import pytest

from starcast.operators import pearson
from starcast.operators.matrix import RatingMatrix
from starcast.operators.quantiles import weighted_quantiles
from starcast.plans import features, loading, scores
from starcast.plans.collaborative_sql import PEARSON_PAIRS
from starcast.plans.features_sql import TRAINING_TABLE
from starcast.plans.profiles_sql import HAS_IDS
from starcast.plans.scores_sql import PREDICTION_ERRORS
from starcast.schema import FEATURES
from starcast.sources.tables import read_table, create_small_dataframe
from tests.support import collect_sorted_rows, run_sql, fetch_single_row


def index_by_pair(table, value_column) -> dict:
    return {
        (r["business_id_1"], r["business_id_2"]): r[value_column]
        for r in table.to_pylist()
    }


def count_matching_bands(signatures, rows_per_band) -> dict:
    counts = {
        (a, b): (signatures[a] == signatures[b])
        .reshape(-1, rows_per_band)
        .all(axis=1)
        .sum()
        for a, b in combinations(sorted(signatures), 2)
    }
    return {pair: count for pair, count in counts.items() if count}


def assert_near_rank(values, quantile, pct, slack):
    assert quantile in values
    assert (values < quantile).sum() <= (pct / 100 + slack) * len(values) + 1
    assert (values <= quantile).sum() >= (pct / 100 - slack) * len(values) - 1


def test_sampled_correlations_approximate_exact_values(spark, medium_dir):
    matrix = RatingMatrix.from_ratings(read_table(spark, medium_dir, "ratings"))
    comparison_sql = f"""
        SELECT count(s.pearson) / count(e.pearson) AS coverage,
               avg(abs(s.pearson - e.pearson)) AS error,
               count(*) FILTER (e.pearson IS NULL OR n_sampled > n_common) AS invented
        FROM sampled s FULL JOIN ({PEARSON_PAIRS}) e USING (business_id_1, business_id_2)
    """
    high_cap_table, low_cap_table = (
        pearson.sampled_pearson_table(matrix, cap).toArrow() for cap in (1000, 150)
    )
    assert fetch_single_row(
        medium_dir, comparison_sql, sampled=high_cap_table
    ) == pytest.approx((1, 0, 0), abs=1e-9)
    coverage, mean_abs_error, n_spurious = fetch_single_row(
        medium_dir, comparison_sql, sampled=low_cap_table
    )
    assert 0.75 < coverage < 1 and mean_abs_error < 0.1 and n_spurious == 0


def test_error_quantiles(spark, messy_dir):
    errors = run_sql(messy_dir, PREDICTION_ERRORS).to_pandas()
    rows = scores.approx_error_quantiles(spark, messy_dir).collect()
    assert len(rows) == 6 * errors.scorer.nunique()
    for scorer, pct, n_matched, quantile in rows:
        values = errors.abs_error[errors.scorer == scorer].to_numpy()
        assert n_matched == len(values)
        assert_near_rank(values, quantile, pct, slack=0.001)


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_feature_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    training_table = run_sql(data_dir, TRAINING_TABLE)
    rows = features.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(FEATURES)
    for feature, pct, n_values, n_missing, quantile in rows:
        values = training_table[feature].to_numpy()
        values = values[np.isfinite(values)]
        assert (n_values, n_missing) == (
            len(values),
            training_table.num_rows - len(values),
        )
        if n_values:
            assert_near_rank(values, quantile, pct, slack=0.001)
        else:
            assert quantile is None


def test_weighted_quantiles_do_not_explode_large_weights_into_rows(spark):
    rows = [
        ("g", 1.0, 3 * 10**15),
        ("g", 2.0, 10**15 + 1),
        ("g", 3.0, 7),
        ("g", None, 5),
    ]
    weighted_df = create_small_dataframe(
        spark, "g string, value double, weight bigint", rows
    )
    assert collect_sorted_rows(weighted_quantiles(weighted_df, "g", [74, 76])) == [
        ("g", 74, 4 * 10**15 + 8, 5, 1.0),
        ("g", 76, 4 * 10**15 + 8, 5, 2.0),
    ]


@pytest.mark.parametrize("folder", ["messy_dir", "medium_dir"])
def test_matrix_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_sorted_rows(loading.approx_matrix_size(spark, data_dir))
    assert [row[0] for row in rows] == ["both", "rating_requests", "ratings"]
    for name, n_rows, *approx_counts in rows:
        source = (
            "(FROM ratings UNION ALL BY NAME FROM rating_requests)"
            if name == "both"
            else name
        )
        exact_n_rows, *exact_counts = fetch_single_row(
            data_dir,
            "SELECT count(*), count(DISTINCT user_id), count(DISTINCT business_id), "
            f"count(DISTINCT [user_id, business_id]) FROM {source} WHERE {HAS_IDS}",
        )
        assert n_rows == exact_n_rows
        assert approx_counts == pytest.approx(exact_counts, rel=0.02)
