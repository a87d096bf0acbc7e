"""End-to-end tests for the CLI and the jobs that combine both predictors."""

import csv
import shutil
from math import isfinite

import pytest
from pyspark.sql import functions as F

from starcast import cli
from starcast.plans.scores import evaluate_files
from starcast.schema import PAIR_KEYS
from starcast.sources.tables import read_table
from tests.support import (
    run_sql,
)


def read_published_rows(output_dir) -> list[tuple]:
    rows_per_file = [
        list(csv.reader(part_file.read_text().splitlines()))
        for part_file in output_dir.glob("*.csv")
    ]
    return sorted(
        (a, b, float(value)) for rows in rows_per_file for a, b, value in rows[1:]
    )


def build_delivered_table(data_dir, lines_sql, stored_table=None):
    """Return the valid lines as a table, unioned with and sequenced after ``stored_table`` if given."""
    sql = f"SELECT * REPLACE (seq + 1e12 AS seq) FROM ({lines_sql}) WHERE status = 'ok'"
    return run_sql(
        data_dir,
        f"{sql} UNION ALL BY NAME FROM {stored_table}" if stored_table else sql,
    )


def select_cf_predictions(predictions_df):
    return predictions_df.select(*PAIR_KEYS, F.col("cf_prediction").alias("prediction"))


def stop(*_):
    raise RuntimeError("stopped on purpose")


def test_cli_commands(spark, messy_dir, tmp_path, capsys):
    ratings_path = tmp_path / "train.csv"
    requests_path = tmp_path / "requests.csv"
    ratings_path.write_text("user,business,stars\nu1,A,4\nu1,B,2\nu2,A,5\n")
    requests_path.write_text("user,business,stars\nu2,B,3\n")

    cli.main(["neighbors", str(ratings_path), str(requests_path), f"{tmp_path}/scores"])
    assert read_published_rows(tmp_path / "scores") == [("u2", "B", 5.0)]
    cli.main(["evaluate", str(requests_path), f"{tmp_path}/scores"])
    assert "|predictions|2|1|1|2.0|" in capsys.readouterr().out.replace(" ", "")
    cli.main(["similar", str(ratings_path), f"{tmp_path}/similar"])
    assert read_published_rows(tmp_path / "similar") == [("A", "B", 0.5)]

    cli.main(["jobs"])
    assert "stream_rating_means" in capsys.readouterr().out
    cli.main(["run", "audit_inputs", messy_dir, "--result", f"{tmp_path}/audit"])
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 6
    with pytest.raises(SystemExit, match="takes no --store"):
        cli.main(["run", "user_means", messy_dir, "--store", str(tmp_path)])
