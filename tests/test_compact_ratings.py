"""Tests that collaborative filtering jobs encode ratings compactly without changing results."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starcast.operators import matrix, packing, pearson
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import store_with_row_index
from starcast.plans import backtests, backtests_sql, collaborative_sql
from starcast.session import HOT_KEY_ROWS_KEY, session_settings
from starcast.sources.tables import read_table
from starcast.streaming import jobs, jobs_sql
from tests.support import (
    assert_tables_equal,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

RATINGS = [
    (f"u{user}", f"b{business}", (1.0, 2.5, 3.3, 4.0, -7.25)[user * business % 5])
    for user in range(30)
    for business in random.Random(user).sample(range(12), 6)
]
REQUESTS = [
    (f"u{user}", f"b{user % 14}", stars)
    for user in range(45)
    for stars in (4.0, 4.0, 2.0, None)
]


@pytest.fixture
def data_dir(spark, tmp_path):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_tables(tmp_path / "data", ratings=RATINGS, rating_requests=REQUESTS)


@pytest.fixture
def written(monkeypatch):
    """Record the name and schema of every Parquet table written during the test."""
    tables = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        table_name = path.rpartition("/")[2].partition("-")[0]
        tables.append((table_name, pq.read_table(path.removeprefix("file:")).schema))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return tables


def get_written_schemas(written_tables, table_name) -> list[pa.Schema]:
    return [schema for name, schema in written_tables if name == table_name]


def test_streaming_model_is_written_once_with_compact_encoding(
    spark, data_dir, written
):
    scored_df = jobs.stream_cf_scoring(spark, data_dir)
    assert_tables_equal(scored_df, run_sql(data_dir, jobs_sql.SCORED_REQUESTS))
    (cells_schema,), (histories_schema,) = get_written_schemas(
        written, "cells"
    ), get_written_schemas(written, "histories")
    assert (
        cells_schema.types.count(pa.string()) == 1
        and pa.binary() in histories_schema.types
    )
    assert len(
        get_written_schemas(written, "correlations")
    ) == 1 and not get_written_schemas(written, "ratings")


def test_co_ratings_are_packed_with_minimal_byte_width(spark, data_dir):
    stripes_df = RatingMatrix.from_ratings(
        read_table(spark, data_dir, "ratings")
    ).histories.stripes()
    assert stripes_df.agg(F.sum(F.length("packed"))).first()[0] == 30 * 21 * 2


@pytest.mark.parametrize("limit", ["_MAX_STARS", "_MAX_MEANS"])
def test_unpacked_fallback_and_hash_collisions_do_not_change_results(
    spark, data_dir, monkeypatch, limit
):
    monkeypatch.setattr(packing, limit, 2)
    monkeypatch.setattr(matrix, "_business_hash", lambda: F.xxhash64("business_id") % 3)
    unpacked_matrix = RatingMatrix.from_ratings(read_table(spark, data_dir, "ratings"))
    assert "entries" in unpacked_matrix.histories.rows.columns
    assert_tables_equal(
        pearson.pearson_table(unpacked_matrix),
        run_sql(data_dir, collaborative_sql.PEARSON_PAIRS),
    )


def test_row_index_is_contiguous_across_empty_partitions(spark):
    df = spark.range(0, 12, 1, 6).filter("id IN (2, 3, 7, 10)")
    indexed_df, n_rows = store_with_row_index(df, "no", "numbered")
    assert n_rows == 4 and collect_sorted_rows(indexed_df) == [
        (2, 0),
        (3, 1),
        (7, 2),
        (10, 3),
    ]


def test_delivery_impact_stages_share_one_pass_over_ratings(
    spark, data_dir, tmp_path, written
):
    new_ratings = [(*RATINGS[0][:2], 5.0), ("u1", "b12", 2.0), ("u31", "b3", 1.0)]
    new_ratings += [("u40", f"b{i}", 1.0 + i % 4) for i in range(40)]
    rows_by_file = {
        "rating_lines": new_ratings,
        "request_lines": [row for row in REQUESTS if row[2]],
    }
    for name, rows in rows_by_file.items():
        lines = [
            "user_id,business_id,stars",
            *(",".join(map(str, row)) for row in rows),
        ]
        (tmp_path / name).write_text("\n".join(lines))
        write_tables(
            tmp_path / "data", **{name: [{"raw_line": line} for line in lines]}
        )
    paths = (str(tmp_path / name) for name in (*rows_by_file, "output"))
    with session_settings(spark, {HOT_KEY_ROWS_KEY: "35"}):
        report_df = backtests.evaluate_delivery_impact(
            read_table(spark, data_dir, "ratings"), *paths
        )
    assert_tables_equal(
        report_df, run_sql(data_dir, backtests_sql.ERRORS_BEFORE_AFTER_DELIVERY)
    )
    assert len(get_written_schemas(written, "cells")) == 1
