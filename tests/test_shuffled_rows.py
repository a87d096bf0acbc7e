"""Tests for the number of shuffles and the width of shuffled rows in the rating jobs."""

import random
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starcast.operators import backtests, biases, pearson
from starcast.operators.matrix import RatingMatrix
from starcast.operators.upserts import update_correlations, update_similar_pairs
from starcast.schema import BUSINESS_PAIR_KEYS, PAIR_KEYS
from starcast.session import session_settings
from starcast.sources.keyed_table import KeyedTable
from tests.support import assert_tables_equal, make_dataframe, collect_sorted_rows

RATINGS = [
    (f"u{user}", f"b{business}", float(1 + user * business % 5))
    for user in range(30)
    for business in random.Random(user).sample(range(12), 6)
]


class WrittenTable(NamedTuple):
    plan: str
    rows: pa.Table


@pytest.fixture
def ratings(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield make_dataframe(spark, "ratings", RATINGS)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan and rows of each Parquet write, grouped by table name."""
    tables = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)
        rows = pq.read_table(path.removeprefix("file:"))
        tables[path.rpartition("/")[2].rpartition("-")[0]].append(
            WrittenTable(plan, rows)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


def make_keyed_table(df, path, keys) -> KeyedTable:
    table = KeyedTable(df.sparkSession, path, keys)
    table.replace(df)
    return table


def test_ratings_are_shuffled_by_user_id_once(ratings, written):
    assert RatingMatrix.from_ratings(ratings).histories.flat().count() == len(RATINGS)
    assert written["cells"][0].plan.count("Exchange") == 1
    assert "hashpartitioning(user_id" not in written["histories"][0].plan


def test_hot_user_gets_one_encoded_id_and_keeps_latest_ratings(spark, as_if_huge):
    hot_ratings = [("hot", f"b{i}", stars) for stars in (1.0, 4.0) for i in range(80)]
    matrix = RatingMatrix.from_ratings(
        make_dataframe(spark, "ratings", RATINGS + hot_ratings)
    )
    assert_tables_equal(
        matrix.cells.select(matrix.users.columns).distinct(), matrix.users
    )
    assert (
        collect_sorted_rows(matrix.cells.filter("user_id = 'hot'"), "n_rated", "stars")
        == [(80, 4.0)] * 80
    )


def test_update_correlations_shuffles_stored_ratings_once(
    spark, ratings, tmp_path, written
):
    cells = make_keyed_table(ratings.drop("seq"), tmp_path / "cells", PAIR_KEYS)
    initial_pairs_df = pearson.pearson_table(RatingMatrix.from_cells(cells.read()))
    pairs = make_keyed_table(initial_pairs_df, tmp_path / "pairs", BUSINESS_PAIR_KEYS)
    update_correlations(
        cells, pairs, make_dataframe(spark, "ratings", [(*RATINGS[0][:2], 4.5)])
    )
    assert "Join" not in written["cells"][-1].plan
    assert_tables_equal(
        pairs.read(), pearson.pearson_table(RatingMatrix.from_cells(cells.read()))
    )


def test_periods_are_assigned_without_materializing_ratings(ratings, written):
    assert collect_sorted_rows(
        backtests.walk_forward_backtest(ratings, 2), "n_history", "n_test"
    ) == [(90, 90)]
    assert (
        "periods" not in written
        and "user_id" not in written["placed"][0].rows.column_names
    )


@pytest.mark.parametrize(
    "seqs", [[], [7], [9, 2, 4], [1, 1, 2, 2, 3, 3, 3], [None, None, 1, 2]]
)
def test_periods_are_evenly_sized_with_few_duplicate_or_null_seqs(spark, seqs):
    periods_df = backtests.with_periods(
        make_dataframe(spark, "ratings", [{"seq": seq} for seq in seqs]), 5
    )
    ranked_seqs = enumerate(sorted(seqs, key=lambda seq: seq or 0))
    assert collect_sorted_rows(periods_df, "seq", "period_no") == [
        (s, 5 * rank // len(seqs)) for rank, s in ranked_seqs
    ]


def test_update_similar_pairs_shuffles_stored_raters_once(
    spark, ratings, tmp_path, written
):
    raters = make_keyed_table(ratings.select(PAIR_KEYS), tmp_path / "raters", PAIR_KEYS)
    empty_df = (
        ratings.limit(0)
        .select(*PAIR_KEYS, "stars")
        .toDF(*BUSINESS_PAIR_KEYS, "similarity")
    )
    duplicate_df = make_dataframe(
        spark, "ratings", [(u, "twin", 3.0) for u, b, _ in RATINGS if b == "b0"]
    )
    changes_df = update_similar_pairs(
        raters,
        make_keyed_table(empty_df, tmp_path / "pairs", BUSINESS_PAIR_KEYS),
        duplicate_df,
    )
    assert ("b0", "twin", None, 1.0, "added") in collect_sorted_rows(changes_df)
    assert "Join" not in written["rated_pairs"][-1].plan


def test_sample_is_materialized_once_as_user_histories(ratings, written):
    pearson.sampled_pearson_table(RatingMatrix.from_ratings(ratings))
    assert written["sample"][0].rows.num_rows == 30 and "blocks" not in written


def test_fit_biases_reuses_encoded_ratings_for_users_and_businesses(ratings, written):
    biases.fit_biases(RatingMatrix.from_ratings(ratings), tolerance=0.1)
    assert written["biases"] and all(
        "business_id" not in plan for plan, _ in written["biases"]
    )


def test_non_skewed_users_are_aggregated_without_shuffle(ratings, written):
    assert (
        collect_sorted_rows(RatingMatrix.from_ratings(ratings).users, "n_rated")
        == [(6,)] * 30
    )
    assert "Exchange" not in written["users"][0].plan
