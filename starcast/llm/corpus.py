"""Helpers for reading corpus tables and joining per-document results back to the documents."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = ("doc", "version")
N_FOLDS = 5

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out() -> Column:
    """Check whether a document is in the 20% holdout set. Returns null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def document_key(content: Sequence[str] = ("text",)) -> list[Column]:
    """Build the ``DOC_KEY`` columns: two non-null longs that sort by ``doc_id``, nulls last.

    Rows with the same ID are distinguished by a hash of their ``content`` columns. Rows with the
    same ID and content share a key.
    """
    null_flags = [F.isnull(name) for name in ("doc_id", *content)]
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc"),
        F.xxhash64(*content, *null_flags).alias("version"),
    ]


def temp_column_name() -> str:
    """Generate a unique temporary column name that does not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def attach(
    docs: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
    content: Sequence[str] = ("text",),
) -> DataFrame:
    """Join ``results_df``, unique on ``DOC_KEY``, and add ``build_columns`` of each result row."""
    result_col = temp_column_name()
    key_cols = [temp_column_name() for _ in DOC_KEY]
    result = F.col(result_col)
    # Precompute the join key so the content columns are shuffled only if needed downstream.
    keyed_df = docs.withColumns(dict(zip(key_cols, document_key(content))))
    join_condition = [
        F.col(column) == result[field] for column, field in zip(key_cols, DOC_KEY)
    ]
    joined_df = keyed_df.join(
        results_df.select(F.struct("*").alias(result_col)), join_condition, how
    )
    return joined_df.withColumns(build_columns(result)).drop(result_col, *key_cols)
