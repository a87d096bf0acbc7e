"""Tests for the input and output files of the backtest jobs."""

import pyarrow.parquet as pq

from starcast.plans import backtests
from starcast.plans.backtests_sql import ERRORS_BEFORE_AFTER_DELIVERY
from starcast.schema import PAIR_KEYS
from starcast.sources.tables import read_table
from tests.support import assert_tables_equal, run_sql, fetch_single_row, write_delivery


def test_holdout_is_written_as_data_dir_and_overwritten_on_rerun(
    spark, small_dir, tmp_path
):
    backtests.prepare_holdout_job(spark, small_dir, str(tmp_path))
    holdout_df = backtests.prepare_holdout_job(
        spark, small_dir, str(tmp_path), share=0.5
    )
    table_names = {
        "train": "ratings",
        "request": "rating_requests",
        "review": "reviews",
    }
    for dataset, table_name in table_names.items():
        written_df = spark.read.parquet(f"{tmp_path}/{table_name}.parquet")
        assert (
            written_df.columns
            == pq.read_schema(f"{small_dir}/{table_name}.parquet").names
        )
        expected_df = holdout_df.filter(holdout_df.dataset == dataset)
        assert_tables_equal(
            written_df.select(*PAIR_KEYS, "stars"),
            expected_df.select(*PAIR_KEYS, "stars"),
        )
    split_size_diff_sql = """
        SELECT min(kept - held), max(kept - held)
        FROM (SELECT user_id, count(DISTINCT business_id) AS kept FROM ratings GROUP BY 1)
        JOIN (SELECT user_id, count(*) AS held FROM rating_requests GROUP BY 1) USING (user_id)
    """
    assert fetch_single_row(tmp_path, split_size_diff_sql) == (0, 1)


def test_delivery_impact_handles_part_files_with_single_header(
    spark, messy_dir, tmp_path
):
    delivery_dir = write_delivery(messy_dir, tmp_path / "in")
    for name in ("train", "requests"):
        lines = (delivery_dir / f"{name}.csv").read_text().splitlines(keepends=True)
        (delivery_dir / name).mkdir()
        (delivery_dir / name / "a").write_text("".join(lines[:20]))
        (delivery_dir / name / "b").write_text("".join(lines[20:]))
    ratings_df = read_table(spark, messy_dir, "ratings")
    report_df = backtests.evaluate_delivery_impact(
        ratings_df, f"{delivery_dir}/train", f"{delivery_dir}/requests", tmp_path
    )
    assert_tables_equal(report_df, run_sql(messy_dir, ERRORS_BEFORE_AFTER_DELIVERY))
    for stage in ("before", "after"):
        part_file = next((tmp_path / stage).glob("*.csv"))
        assert part_file.read_text().startswith("user_id,business_id,prediction\n")
