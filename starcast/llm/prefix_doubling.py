"""Build the suffix array and LCP array of many integer sequences using only DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers 1993). Only irreducible LCP values, which
cannot be derived from the suffix one position earlier, are computed directly (Kärkkäinen, Manzini
and Puglisi 2009), so the work stays O(n log n) even if sequences are long copies of each other.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.ranking import distributed_row_number
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize, drop_materialized

_END_SENTINEL = -1


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return ``index, suffix, previous, lcp`` for all suffixes, indexed lexicographically from 1.

    ``sequences`` is a materialized table with a unique ``seq`` and ``symbols``, a non-empty array
    of non-negative longs. ``suffix`` and ``previous``, its predecessor in sort order, are structs
    of ``seq`` and ``pos``. ``lcp`` is the length of their longest common prefix, which never
    extends past the end of a sequence.
    """
    sequences = sequences.select("seq", "symbols")
    rounds = _run_prefix_doubling(sequences)
    ranked = reduce(
        DataFrame.union,
        (
            round_df.filter(F.col("length") <= 2**level)
            for level, round_df in enumerate(rounds)
        ),
    )
    suffixes = ranked.select("seq", "pos", "length", "before", "ranks")
    sorted_suffixes = distributed_row_number(
        suffixes, [], [F.col("ranks")[0], "ranks", "seq"], "index"
    )
    drop_materialized(*rounds)
    return _with_lcp(sorted_suffixes, sequences)


def lcp_intervals(suffix_array: DataFrame, max_depth: int) -> DataFrame:
    """Return ``suffix, length, first`` for the members of each LCP interval.

    ``suffix_array`` is the output of ``build_suffix_array``. An interval of depth ``d`` is a
    maximal range of the array whose suffixes share at least ``d`` leading symbols. It represents a
    repeated substring: ``length`` is the length of its members' common prefix, and ``first`` is the
    member with the lowest ``seq, pos``. Depths range from 1 to ``max_depth``, and a member may be
    listed more than once.
    """
    depths = F.explode(F.sequence(F.lit(1), F.least("lcp", F.lit(max_depth))))
    neighbors = suffix_array.filter("lcp > 0").withColumn("depth", depths)
    pairs = distributed_row_number(neighbors, ["depth"], ["index"], "n")
    pairs = pairs.withColumn("interval", F.col("index") - F.col("n")).drop("index", "n")
    intervals = pairs.groupBy("depth", "interval").agg(
        F.min("lcp").alias("length"),
        F.min(F.least("suffix", "previous")).alias("first"),
    )
    members = lookup_join(
        pairs, materialize(intervals, "intervals"), ["depth", "interval"]
    )
    member_suffix = F.explode(F.array("suffix", "previous")).alias("suffix")
    return members.select(member_suffix, "length", "first")


def _run_prefix_doubling(sequences: DataFrame) -> list[DataFrame]:
    """Return the suffixes after each round; ``ranks[k]`` ranks their first ``2 ** k`` symbols.

    A sequence drops out once the prefix length covers it, so one long sequence adds no work for the
    others. Only distinct rank pairs are sorted, so a very frequent prefix costs a single row.
    """
    symbols = F.col("symbols")
    length = F.size("symbols")
    sentinel = F.lit(_END_SENTINEL).cast("long")
    symbols_with_neighbors = F.arrays_zip(
        F.slice(F.array_prepend(symbols, sentinel), 1, length).alias("before"),
        symbols.alias("rank"),
        F.slice(F.array_append(symbols, sentinel), 2, length).alias("next"),
    )
    exploded = sequences.select(
        "seq", length.alias("length"), F.posexplode(symbols_with_neighbors)
    )
    rounds = [
        exploded.select(
            "seq", "length", "pos", "col.*", F.array("col.rank").alias("ranks")
        )
    ]
    max_length = sequences.agg(F.max(length)).first()[0] or 0
    prefix_length = 1
    while prefix_length < max_length:
        unsorted = rounds[-1].filter(F.col("length") > prefix_length)
        rank_pairs = unsorted.select("rank", "next").distinct().orderBy("rank", "next")
        new_ranks = materialize(
            rank_pairs.withColumn("name", F.monotonically_increasing_id()), "names"
        )
        prefix_length *= 2
        reranked = lookup_join(unsorted, new_ranks, ["rank", "next"]).withColumns(
            {
                "rank": F.col("name"),
                "next": F.lead("name", prefix_length, _END_SENTINEL).over(
                    Window.partitionBy("seq").orderBy("pos")
                ),
                "ranks": F.array_append("ranks", F.col("name")),
            }
        )
        rounds.append(materialize(reranked.select(unsorted.columns), "ranks"))
        drop_materialized(new_ranks)
    return rounds


def _with_lcp(sorted_suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    fields = ("seq", "pos", "length", "before", "ranks")
    shifted = sorted_suffixes.select(
        (F.col("index") + 1).alias("index"), F.struct(*fields).alias("other")
    )
    pairs = sorted_suffixes.join(shifted, "index", "left")
    previous = F.col("other")

    # If the ranks match for k rounds, the LCP is between 2 ** (k - 1) and 2 ** k - 1.
    power = F.pow(2, _common_prefix_length(F.col("ranks"), previous["ranks"])).cast(
        "long"
    )
    remaining_length = F.least(
        F.col("length") - F.col("pos"), previous["length"] - previous["pos"]
    )
    min_lcp = F.least(F.floor(power / 2), remaining_length)
    max_lcp = F.least(power - 1, remaining_length)
    is_reducible = F.col("before").eqNullSafe(previous["before"]) & (
        F.col("before") != _END_SENTINEL
    )
    bounded = pairs.select(
        "index",
        "seq",
        "pos",
        F.when(previous.isNotNull(), F.struct("other.seq", "other.pos")).alias(
            "previous"
        ),
        F.when(~is_reducible, min_lcp.cast("int")).alias("known"),
        (max_lcp - min_lcp).cast("int").alias("n_open"),
    )

    def with_symbols_to_compare(
        df: DataFrame, seq_col: str, pos_col: str, output_col: str
    ) -> DataFrame:
        symbol_lookup = sequences.toDF("owner", "symbols")
        symbol_slice = F.slice(
            "symbols", F.col(pos_col) + F.col("known") + 1, F.col("n_open")
        )
        # The generator keeps the slice next to the join, so no row is built with the full array.
        joined = df.join(symbol_lookup, F.col(seq_col) == F.col("owner"), "left")
        return joined.select(
            *df.columns, F.explode_outer(F.array(symbol_slice)).alias(output_col)
        )

    with_previous_symbols = with_symbols_to_compare(
        bounded, "previous.seq", "previous.pos", "theirs"
    )
    irreducible_lcp = F.col("known") + _common_prefix_length(
        F.col("own"), F.col("theirs")
    )
    match_ends = with_symbols_to_compare(
        with_previous_symbols, "seq", "pos", "own"
    ).select(
        "index",
        "seq",
        "pos",
        "previous",
        (F.col("pos") + irreducible_lcp).alias("reach"),
    )
    match_end = F.last("reach", ignorenulls=True).over(
        Window.partitionBy("seq").orderBy("pos")
    )
    suffix = F.struct("seq", "pos").alias("suffix")
    return match_ends.select(
        "index", suffix, "previous", (match_end - F.col("pos")).alias("lcp")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays, or 0 if either is null."""
    is_equal = F.array_append(
        F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
    )
    return F.coalesce(F.array_position(is_equal, False) - 1, F.lit(0)).cast("int")
