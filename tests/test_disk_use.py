"""Tests for the intermediate tables and shuffles that the rating jobs produce."""

import random
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starcast.operators import pearson
from starcast.operators.factors import FactorModel, FactorSettings
from starcast.operators.matrix import RatingMatrix
from starcast.plans import collaborative_sql
from starcast.session import BLOCK_SIZE_KEY, session_settings
from starcast.sources.tables import read_table
from tests.support import assert_tables_equal, run_sql, fetch_single_row, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a dataset with many typical users and one whose rating count just exceeds the block size."""
    rng = random.Random(4)
    rating_counts = {"busy": 21} | {f"u{i}": 8 for i in range(60)}
    ratings = [
        (user, f"b{i}", float(rng.randint(1, 5)))
        for user, n_ratings in rating_counts.items()
        for i in rng.sample(range(40), n_ratings)
    ]
    requests = [
        (user, f"b{rng.randrange(40)}", 4.0) for user in list(rating_counts)[::2]
    ]
    with session_settings(spark, {BLOCK_SIZE_KEY: "20"}):
        output_dir = tmp_path_factory.mktemp("busy")
        yield write_tables(output_dir, ratings=ratings, rating_requests=requests)


@pytest.fixture(scope="module")
def matrix(spark, data_dir):
    return RatingMatrix.from_ratings(read_table(spark, data_dir, "ratings"))


@pytest.fixture
def stored(monkeypatch, tmp_path):
    """Record the row count of every Parquet write, keyed by table name."""
    row_counts = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        sql = f"SELECT count(*) FROM '{path.removeprefix('file:')}/*.parquet'"
        row_counts[path.rpartition("/")[2].rpartition("-")[0]] += fetch_single_row(
            tmp_path, sql
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return row_counts


def test_single_heavy_user_does_not_materialize_all_co_rated_pairs(
    data_dir, matrix, stored
):
    assert_tables_equal(
        pearson.pearson_table(matrix),
        run_sql(data_dir, collaborative_sql.PEARSON_PAIRS),
    )
    assert matrix.histories.any_split and "found_pairs" not in stored


def test_building_matrix_leaves_no_shuffle_files(spark, data_dir):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    assert RatingMatrix.from_ratings(
        read_table(spark, data_dir, "ratings")
    ).histories.n_pairs
    assert list_shuffle_files() <= files_before and spark.conf.getAll == conf_before


def test_stripe_partition_count_scales_with_pair_count(matrix):
    small_histories = matrix.histories.small()
    scaled_stripes_df = replace(small_histories, n_pairs=9e7).stripes()
    assert scaled_stripes_df.rdd.getNumPartitions() == 9
    assert sorted(scaled_stripes_df.collect()) == sorted(
        small_histories.stripes().collect()
    )


def test_normal_equations_are_aggregated_after_shuffle(matrix, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        if "/vectors-" in path:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    FactorModel(matrix, FactorSettings(n_factors=2, n_rounds=1))
    assert plans and all(
        "Exchange" not in plan.partition("partial_sum")[0] for plan in plans
    )
