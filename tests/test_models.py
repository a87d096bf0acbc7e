"""Tests for tree, bias and factor models: held-out accuracy, round trips and closed-form solutions."""

from dataclasses import replace
from inspect import signature
from math import sqrt

import numpy as np
import pytest
from starcast.operators.factors import FactorModel, FactorSettings
from starcast.operators.matrix import RatingMatrix
from starcast.plans import profiles
from starcast.plans.profiles_sql import (
    LATEST_RATINGS,
    REQUEST_CASES,
)
from starcast.session import session_settings
from starcast.sources.tables import read_table
from tests.support import (
    LARGE_SCALE_CONF,
    assert_tables_equal,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


def test_biases_match_closed_form_solution(spark, messy_dir, as_if_huge):
    ratings = run_sql(messy_dir, LATEST_RATINGS).to_pylist()
    entity_pairs = [
        (("user", row["user_id"]), ("business", row["business_id"])) for row in ratings
    ]
    entities = sorted({entity for pair in entity_pairs for entity in pair})
    design_matrix = np.array(
        [[entity in pair for entity in entities] for pair in entity_pairs], dtype=float
    )
    stars = np.array([row["stars"] for row in ratings])
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(len(entities))
    expected = stars.mean() + np.linalg.solve(
        normal_matrix, design_matrix.T @ (stars - stars.mean())
    )

    rows = collect_sorted_rows(profiles.bias_adjusted_means(spark, messy_dir))
    assert [row[:3] for row in rows] == [
        (*e, n) for e, n in zip(entities, design_matrix.sum(axis=0))
    ]
    np.testing.assert_allclose([row[3] for row in rows], expected, rtol=0, atol=1e-7)


def test_factor_model_learns_interactions_that_biases_cannot(spark, as_if_huge):
    ratings = [
        (u, b, 5.0 if u % 2 == b % 2 else 1.0) for u in range(120) for b in range(16)
    ]
    train_rows, holdout_rows = (
        [
            (f"u{u}", f"b{b}", stars)
            for u, b, stars in ratings
            if ((u + 3 * b) % 7 == 0) == held_out
        ]
        for held_out in (False, True)
    )
    matrix = RatingMatrix.from_ratings(make_dataframe(spark, "ratings", train_rows))
    model = FactorModel(matrix, FactorSettings(n_rounds=10, penalty=0.1))
    predictions = collect_sorted_rows(
        model.predict(make_dataframe(spark, "rating_requests", holdout_rows))
    )
    errors = [
        row[3] - stars
        for row, (_, _, stars) in zip(predictions, sorted(holdout_rows), strict=True)
    ]
    assert sqrt(np.mean(np.square(errors))) < 0.5


def test_each_id_has_one_vector_regardless_of_hot_key_partitioning(spark, messy_dir):
    matrix = RatingMatrix.from_ratings(read_table(spark, messy_dir, "ratings"))
    predictions = []
    for conf in ({}, LARGE_SCALE_CONF):
        with session_settings(spark, conf):
            model = FactorModel(
                matrix, FactorSettings(n_factors=3, n_rounds=2, penalty=0.05)
            )
            predictions.append(model.predict(matrix.ratings).toArrow())
        assert_tables_equal(
            model.businesses.select("business_id"),
            matrix.businesses.select("business_id"),
        )
    assert_tables_equal(*predictions)
