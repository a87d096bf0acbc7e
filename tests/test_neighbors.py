"""Tests for item-based collaborative filtering on a hand-checkable matrix and very long rating histories."""

import random

import pytest

from starcast.operators import pearson
from starcast.operators.matrix import RatingMatrix
from tests.support import make_dataframe, collect_sorted_rows

STARS = {
    "A": {"u1": 5, "u2": 3, "u3": 1, "u4": 5},
    "B": {"u1": 4, "u2": 3, "u3": 2, "u5": 5},
    "C": {"u1": 1, "u2": 3, "u3": 5, "u5": 2, "u6": 4},
    "D": {"u1": 4, "u2": 4, "u3": 4, "u7": 4},
    "E": {"u5": 2},
}
RATINGS = [
    (user, b, float(stars))
    for b, stars_by_user in STARS.items()
    for user, stars in stars_by_user.items()
]

# (user_id, business_id) -> (prediction with ten neighbours, prediction with two neighbours)
EXPECTED_PREDICTIONS = {
    ("u5", "A"): (1.649557, 3.741256),
    ("u1", "E"): (3.392857, 2.866667),
    ("u6", "A"): (-4.0, -4.0),
    ("u7", "C"): (3.5, 3.5),
    ("u4", "A"): (5.0, 5.0),
    ("u2", "Z"): (3.25, 3.25),
    ("u9", "C"): (3.0, 3.0),
    ("u9", "Z"): (3.75, 3.75),
}


@pytest.fixture(scope="module")
def matrix(spark):
    return RatingMatrix.from_ratings(make_dataframe(spark, "ratings", RATINGS))


def collect_predictions(spark, model):
    predictions_df = model.predict(
        make_dataframe(spark, "rating_requests", list(EXPECTED_PREDICTIONS) * 2)
    )
    assert predictions_df.count() == len(EXPECTED_PREDICTIONS)
    return {
        (row.user_id, row.business_id): row.prediction
        for row in predictions_df.collect()
    }


def test_constant_ratings_have_zero_variance_despite_rounding_error(spark):
    rows = [(f"u{i}", business, 3.3) for i in range(3) for business in "AB"]
    correlations_df = pearson.pearson_table(
        RatingMatrix.from_ratings(make_dataframe(spark, "ratings", rows))
    )
    assert collect_sorted_rows(correlations_df) == [("A", "B", 3, 0.0)]
