"""Work on large duplicate groups and hot users must scale with output size and run in parallel."""

import random

import pytest
from starcast.operators.matrix import RatingMatrix


def test_pair_count_estimate_does_not_overflow_for_long_history(spark):
    cells_df = spark.range(50_000).selectExpr(
        "'u' AS user_id", "string(id) business_id", "1D stars"
    )
    assert RatingMatrix.from_cells(cells_df).history_sizes["n_pairs"] == 1.25e9
