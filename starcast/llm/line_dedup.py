"""Deduplication of repeated runs of lines, using only DataFrame operations.

Lines are mapped to integer ids, and a suffix array over the id sequences groups identical runs.
Each LCP interval is one repeated run; its first occurrence is kept and the others are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.binding import let
from starcast.llm.corpus import DOC_KEY, attach, document_key, text_or_empty
from starcast.llm.prefix_doubling import lcp_intervals, build_suffix_array
from starcast.llm.ranges import map_gaps, merge_ranges, total_length
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, drop_materialized

_TRIM_CHARS = " \t\r"


def dedup_lines(docs: DataFrame, min_lines: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines``, ``n_removed`` and ``removed_runs``.

    A run of lines is removed if it has at least ``min_lines`` lines or ``min_chars`` characters and
    the same run starts earlier, in the same document or one with a lower ``doc_id`` (nulls last).
    The first occurrence of a line is always kept. By default every later duplicate is removed,
    however short or rare; raise both minimums to keep short runs.

    Lines are split on ``\\n`` and compared after trimming spaces, tabs and ``\\r``. Blank lines
    neither count towards a run nor break it, and are removed only from inside one. ``removed_runs``
    holds the maximal removed ranges as zero-based, half-open ``start, end`` line numbers.

    Null and empty texts are unchanged and have no lines. Rows with the same id and text are treated
    as one document and get the same result; other rows that share an id are ordered by text hash.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        runs = F.coalesce(match["runs"], F.array())
        text = text_or_empty()
        return {
            "text": _remove_line_runs(match["runs"]),
            "n_lines": F.when(text == "", 0)
            .otherwise(F.size(F.split(text, "\n")))
            .cast("long"),
            "n_removed": total_length(runs),
            "removed_runs": runs,
        }

    return attach(docs, _find_duplicate_runs(docs, min_lines, min_chars), build_columns)


def without_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Deduplicate ``text`` like ``dedup_lines``, without adding the statistics columns."""
    runs = _find_duplicate_runs(docs, min_lines, min_chars)
    return attach(docs, runs, lambda match: {"text": _remove_line_runs(match["runs"])})


def _find_duplicate_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return ``DOC_KEY`` and ``runs`` for each document that has lines to remove."""
    sequences = _build_line_sequences(docs)
    suffix_array = materialize(build_suffix_array(sequences), "suffix_array")
    # A longer run is covered by its sub-runs of min_lines lines, so deeper intervals are redundant.
    # The depth must be at least 2 to cover the blank lines between two duplicate lines.
    depth = max(min_lines, 2)
    repeats = (
        lcp_intervals(suffix_array, depth)
        .filter("suffix != first")
        .select("suffix.*", "length")
    )
    first = F.col("lines")[F.col("pos")]
    last = F.col("lines")[F.col("pos") + F.col("length") - 1]
    n_chars = last["chars_so_far"] - first["chars_so_far"] + first["n_chars"]
    duplicates = repeats.join(sequences.drop("symbols"), "seq").filter(
        (F.col("length") >= min_lines) | (n_chars >= min_chars)
    )
    ranges = duplicates.select(*DOC_KEY, first["line_no"], last["line_no"] + 1).toDF(
        *DOC_KEY, "start", "end"
    )
    runs = materialize(merge_ranges(ranges), "removed_runs")
    drop_materialized(sequences, suffix_array)
    return runs


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return a 128-bit hash of each non-blank line, with its index among them as ``place``."""
    numbered = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line, i: F.struct(
            i.alias("no"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("text")
        ),
    )
    non_blank = F.filter(numbered, lambda line: line["text"] != "")
    keyed = docs.select(*document_key(), "text")
    return keyed.select(
        *DOC_KEY, F.posexplode(non_blank).alias("place", "line")
    ).select(
        *DOC_KEY,
        "place",
        F.col("line.no").alias("line_no"),
        F.length("line.text").alias("n_chars"),
        F.xxhash64("line.text").alias("hash_1"),
        F.xxhash64(F.lit(1), "line.text").alias("hash_2"),
    )


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences of line ids, numbered by ``seq`` in corpus order.

    A unique line cannot be part of a repeated run, so it ends the current sequence and is left out
    of the suffix array.
    """
    lines = materialize(_hash_lines(docs), "lines")
    hash_cols = ["hash_1", "hash_2"]
    position_hash = F.xxhash64(*DOC_KEY, "place")
    is_repeated = F.min(position_hash) < F.max(position_hash)
    repeated = (
        lines.groupBy(hash_cols).agg(is_repeated.alias("repeats")).filter("repeats")
    )
    ids = materialize(
        repeated.select(*hash_cols, F.monotonically_increasing_id().alias("id")), "ids"
    )
    lines_with_ids = lookup_join(lines, ids, hash_cols).drop(*hash_cols).distinct()
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("place")
    annotated = lines_with_ids.withColumns(
        {
            "stretch": F.col("place") - F.row_number().over(doc_window),
            "chars_so_far": F.sum("n_chars").over(doc_window),
        }
    )
    line = F.struct("line_no", "id", "n_chars", "chars_so_far")
    sorted_lines = F.sort_array(F.collect_list(line)).alias("lines")
    grouped = annotated.groupBy(*DOC_KEY, "stretch").agg(sorted_lines)
    numbered = grouped.orderBy(*DOC_KEY, "stretch").select(
        *DOC_KEY,
        "lines",
        F.col("lines.id").alias("symbols"),
        F.monotonically_increasing_id().alias("seq"),
    )
    sequences = materialize(numbered, "stretches")
    drop_materialized(lines, ids)
    return sequences


def _remove_line_runs(runs: Column) -> Column:
    """Return ``text`` with the lines in ``runs`` removed."""

    def join_remaining_lines(lines: Column) -> Column:
        def slice_lines(first: Column, n_lines: Column) -> Column:
            # Avoid F.slice: inside a lambda it would copy the whole array for every gap.
            return F.transform(
                F.array_repeat(first, n_lines), lambda start, i: lines[start + i - 1]
            )

        return F.array_join(F.flatten(map_gaps(runs, F.size(lines), slice_lines)), "\n")

    return F.when(runs.isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )
