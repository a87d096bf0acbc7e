"""Shared helpers for Python UDFs: shipping the library to executors and chunking Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starcast.sources.shipping import ship_library

CHUNK_BYTES = 2 << 20


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a ``func`` that yields lists of columns (any array type, or lists)."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                list(map(_to_arrow_array, columns, arrow_schema.types)), arrow_schema
            )

    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` in chunks, sized by the bytes of its first argument.

    ``func`` takes Arrow arrays and returns an array or a list with one value per row.
    """
    ship_library(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        ]
        return pa.concat_arrays(
            [_to_arrow_array(result, arrow_type) for result in results or [[]]]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of at most ``n_bytes`` each, not counting a slice's last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches.

    Each batch is yielded with its group offsets. The caller must keep group sizes bounded.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = run_starts(*(rows[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
        pending = [rows[start:] for start in starts[-1:]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _to_arrow_array(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
