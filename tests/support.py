"""Helpers for comparing results and building small test data directories."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from starcast.plans.profiles_sql import LABELLED_REQUESTS, VALID_RATINGS
from starcast.schema import TABLE_SCHEMAS
from starcast.session import BLOCK_SIZE_KEY, HOT_KEY_ROWS_KEY

LARGE_SCALE_CONF = {
    BLOCK_SIZE_KEY: "6",
    HOT_KEY_ROWS_KEY: "25",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def parametrize_jobs(jobs):
    """Parametrize a test by ``job``."""
    return pytest.mark.parametrize("job", list(jobs), ids=lambda job: job.__name__)


def run_sql(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def fetch_single_row(data_dir: str | Path, sql: str, **extra_tables: pa.Table) -> tuple:
    """Run a query that must produce exactly one row and return that row as a tuple."""
    (row,) = run_sql(data_dir, sql, **extra_tables).to_pylist()
    return tuple(row.values())


def compute_holdout_rmse(
    data_dir: str, predictions_df: DataFrame
) -> tuple[float, float]:
    """Return the RMSE of the predictions and of a baseline that predicts the training mean."""
    sql = f"""
        SELECT sqrt(avg((stars - prediction) ** 2)) AS rmse,
               sqrt(avg((stars - (SELECT avg(stars) FROM ({VALID_RATINGS}))) ** 2)) AS baseline
        FROM ({LABELLED_REQUESTS}) JOIN predictions USING (user_id, business_id)
    """
    return fetch_single_row(data_dir, sql, predictions=predictions_df.toArrow())


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, tolerance=5e-9
):
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values may differ by ``tolerance``.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls in {name} differ"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-12,
            tolerance,
            err_msg=name,
        )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_arrow_table(table_name: str, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``.

    ``seq`` defaults to the 1-based row number, and missing columns are null.
    """
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    data_columns = [column for column in schema.names if column != "seq"]
    records = (
        row if isinstance(row, dict) else dict(zip(data_columns, row)) for row in rows
    )
    return pa.Table.from_pylist(
        [{"seq": seq, **row} for seq, row in enumerate(records, 1)], schema
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: list[tuple | dict]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_delivery(data_dir: str, output_dir: Path) -> Path:
    """Write the raw line tables in ``data_dir`` as the five text files of a delivery."""
    file_names = {
        "rating_lines": "train.csv",
        "request_lines": "requests.csv",
        "user_lines": "user.json",
        "business_lines": "business.json",
        "review_lines": "review_train.json",
    }
    output_dir.mkdir(parents=True)
    for table_name, file_name in file_names.items():
        lines = run_sql(data_dir, f"SELECT raw_line FROM {table_name} ORDER BY seq")[
            "raw_line"
        ]
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in lines.to_pylist()), "utf-8"
        )
    return output_dir


def write_tables(output_dir: Path, **tables: list[tuple | dict]) -> str:
    """Write each table as Parquet to ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
