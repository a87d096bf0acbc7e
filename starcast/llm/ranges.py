"""Helpers for line or byte ranges to remove from documents. Ranges are 0-based and half-open."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.corpus import DOC_KEY


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` ranges into sorted ``runs`` per ``DOC_KEY``."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn("opens", F.col("start") > max_previous_end)
    numbered = flagged.withColumn("run_no", F.count_if("opens").over(doc_window))
    runs = numbered.groupBy(*DOC_KEY, "run_no").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("run")
    )
    return runs.groupBy(*DOC_KEY).agg(F.sort_array(F.collect_list("run")).alias("runs"))


def map_gaps(
    runs: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(start, length)`` to each gap left by ``runs``, with a 1-based ``start``."""
    starts = F.array_prepend(runs["end"], 0)
    ends = F.array_append(runs["start"], size)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def total_length(runs: Column) -> Column:
    """Return the total length covered by ``runs``."""
    return F.aggregate(
        runs, F.lit(0).cast("long"), lambda acc, run: acc + run["end"] - run["start"]
    )
