"""Resampling of corpus sources to target weights, using only DataFrame operations.

A source's sampling rate is its target divided by its size, both in words. Each of its documents is
repeated ``floor(rate)`` times, and pivotal sampling selects the documents that get an extra copy.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import DOC_KEY, attach, document_key, text_or_empty
from starcast.llm.pivotal import pivotal_sample
from starcast.operators.ranking import distributed_row_number
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source``."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONTENT_COLUMNS = ("text", "source")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key ``None`` matches the null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = distributed_row_number(
            sources, [], [F.asc_nulls_last("source")], "place"
        )
        index = ((F.col("place") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, cycle)))[index]
        ).drop("place")

    return assign_weights


@dataclass(frozen=True)
class Mixture:
    """Allocates ``budget`` times the corpus word count to sources in proportion to ``weights``.

    Each target is capped at ``max_repeats`` times the size of its source, and the excess is
    redistributed to the other sources by weight. A null source is treated like any other. Texts
    that are null or have no words have size 0 and are never sampled. Rows with the same id, text
    and source all count towards the size and are sampled as one unit. The result is deterministic
    for the same rows and ``seed``, regardless of row order and partitioning.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 42

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target`` and ``copies`` to every row.

        The number of words sampled from a source is within half a document of its target.
        """
        columns = ("size", "source_size", "target", "copies")
        return attach(
            docs,
            self._copies(docs),
            lambda row: {c: row[c] for c in columns},
            content=_CONTENT_COLUMNS,
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, numbered by ``copy_no`` starting at 1."""
        sampled = self._copies(docs).filter("copies > 0").select(*DOC_KEY, "copies")
        rows = attach(
            docs,
            sampled,
            lambda row: {"copy_no": row["copies"]},
            "inner",
            _CONTENT_COLUMNS,
        )
        return rows.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "copy_no")))

    def _copies(self, docs: DataFrame) -> DataFrame:
        size = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
        # Wrap the source in a struct to make the join key null-safe.
        group = F.struct(F.col("source").cast("string").alias("source"))
        doc_sizes = docs.select(
            *document_key(_CONTENT_COLUMNS), group.alias("group"), size.alias("size")
        )
        units = materialize(doc_sizes.groupBy(*doc_sizes.columns).count(), "sizes")
        with_targets = lookup_join(units, self._targets(units), ["group"])

        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        fractional = with_targets.filter(rate % 1 > 0).select(
            F.struct(*DOC_KEY).alias("unit"),
            (F.col("size") * F.col("count")).alias("size"),
            (rate % 1).alias("chance"),
            "group",
            "n_units",
        )
        extra = pivotal_sample(fractional, self.seed).select(
            "unit.*", F.lit(1).alias("extra")
        )
        copies = (F.floor(rate) + F.coalesce("extra", F.lit(0))).cast("int")
        return with_targets.join(extra, list(DOC_KEY), "left").select(
            *DOC_KEY, "size", "source_size", "target", copies.alias("copies")
        )

    def _targets(self, units: DataFrame) -> DataFrame:
        """Compute source targets by water-filling.

        Increases the words per unit of weight until the set of capped sources stops changing.
        """
        totals = units.groupBy("group").agg(
            F.sum(F.col("size") * F.col("count")).alias("source_size"),
            F.count("*").alias("n_units"),
        )
        sources = materialize(
            self.weights(totals.select("*", "group.source")), "sources"
        )
        cap = F.col("source_size") * self.max_repeats
        weight = F.col("weight")
        scale = 0.0
        while True:
            is_capped = weight * scale > cap
            remaining = F.sum("source_size") * self.budget - F.sum(
                F.when(is_capped, cap).otherwise(0)
            )
            (next_scale,) = sources.agg(
                F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
            ).first()
            if next_scale is None or next_scale <= scale:
                target = F.least(weight * scale, cap).alias("target")
                return sources.select("group", "source_size", "n_units", target)
            scale = next_scale
