"""Store groups as arrays of bounded size, so that no task ever holds an entire large group.

Blocks are never empty, but they are still exploded with the ``*_outer`` generators: for the
non-outer variants, Spark adds an emptiness check that evaluates the array two more times.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count, assign_shard
from starcast.operators.skew import lookup_join
from starcast.session import (
    get_block_size,
    choose_partition_count,
    get_shuffle_partitions,
)
from starcast.sources.scratch import materialize

_STRIPE_PAIRS_PER_TASK = 10_000_000
# Approximate cost of materializing and reshuffling a pair, relative to aggregating it locally.
_STORED_PAIR_COST = 4


@dataclass(frozen=True)
class Blocks:
    """Grouped rows packed into blocks of bounded size.

    ``rows`` has the ``group`` columns, ``n_blocks``, ``block`` and an array of ``entries``. An
    entry is a struct with at least ``item``, which is unique within the group, and ``in_focus``.
    Each block is sorted with in-focus entries first, then by ascending item. ``any_split`` is true
    if any group spans multiple blocks, and ``n_pairs`` estimates the pair count across all groups.
    """

    rows: DataFrame
    group: Sequence[str]
    any_split: bool
    n_pairs: float

    # Column holding the item of a stripe's lead entry, in both stripes and their exploded pairs.
    lead = "a.item"

    @classmethod
    def pack(cls, df: DataFrame, group_cols: Sequence[str]) -> "Blocks":
        """Pack the non-grouping columns of ``df`` into entries, dropping single-row groups."""
        block_size = get_block_size(df.sparkSession)
        observation = Observation()
        sizes = df.groupBy(*group_cols).agg(
            F.count("*").alias("_size"), F.count_if("in_focus").alias("_leads")
        )
        sizes = sizes.observe(
            observation, *group_size_aggregates("_size", block_size, "_leads")
        ).drop("_leads")
        large_groups = materialize(
            sizes.filter(F.col("_size") > block_size), "large_groups"
        )
        if observation.get["any_split"]:
            sized_df = lookup_join(df, large_groups, group_cols, "left")
        else:
            sized_df = df.withColumn("_size", F.lit(1))
        blocks = pack_sized_groups(sized_df, group_cols, "_size").filter(
            "size(entries) > 1 OR n_blocks > 1"
        )
        return cls(materialize(blocks, "blocks"), group_cols, **observation.get)

    def with_large(self, entries: DataFrame) -> "Blocks":
        """Return a copy with large groups rebuilt from ``entries`` and ``n_pairs`` recomputed."""
        updated = replace(
            self, rows=self.small().rows.unionByName(self._gather(entries))
        )
        counts = F.count("*").alias("_size"), F.count_if("in_focus").alias("_leads")
        sizes = updated.flat().groupBy(*self.group).agg(*counts)
        block_size = get_block_size(entries.sparkSession)
        stats = sizes.agg(*group_size_aggregates("_size", block_size, "_leads")).first()
        return replace(updated, n_pairs=stats.n_pairs)

    def entries(self) -> DataFrame:
        """Explode to one row per ``entry`` struct. The inverse of ``collect_entries``."""
        return self.rows.withColumn("entry", F.explode_outer("entries")).drop("entries")

    def flat(self) -> DataFrame:
        """Flatten to one row per entry, with the group columns and the entry's fields."""
        return self.rows.select(*self.group, F.inline_outer("entries"))

    def small(self) -> "Blocks":
        """Return the groups that fit in one block."""
        return replace(self, rows=self.rows.filter("n_blocks = 1"), any_split=False)

    def large(self) -> "Blocks":
        """Return the groups that span multiple blocks."""
        return replace(self, rows=self.rows.filter("n_blocks > 1"))

    def is_worth_sparing_large(self) -> bool:
        """Return whether pairing the large groups costs more than materializing all other pairs."""
        if not self.any_split:
            return False
        n_pairs = F.pow(self._size(), 2) * F.col("n_blocks")
        savings_per_pair = F.when(F.col("n_blocks") > 1, 1).otherwise(
            -_STORED_PAIR_COST
        )
        return (
            self.rows.agg(F.zeroifnull(F.sum(savings_per_pair * n_pairs))).first()[0]
            > 0
        )

    def with_field(self, name: str, value_fn: Callable[[Column], Column]) -> "Blocks":
        """Add a field to every entry."""
        entries = F.transform(
            "entries", lambda entry: entry.withField(name, value_fn(entry))
        )
        return replace(self, rows=self.rows.withColumn("entries", entries))

    def bundles(self) -> DataFrame:
        """Return the group columns, ``block`` and per-field arrays, which are cheap to shuffle."""
        array_cols = (
            f"entries.{name}" for name in self._fields() if name != "in_focus"
        )
        return self.rows.select(*self.group, "block", *array_cols)

    def unbundle(self, bundles: DataFrame) -> DataFrame:
        """Explode the arrays of ``bundles`` to one row per entry, keeping all other columns."""
        fields = [name for name in self._fields() if name not in ("item", "in_focus")]
        other_cols = bundles.drop("item", *fields).columns
        exploded = bundles.select(
            *other_cols, *fields, F.posexplode_outer("item").alias("place", "item")
        )
        values = (F.get(name, "place").alias(name) for name in fields)
        return exploded.filter(F.isnotnull("place")).select(
            *other_cols, "item", *values
        )

    def stripes(self) -> DataFrame:
        """Return each in-focus entry ``a`` with up to a block of partners, as one array per field.

        A stripe is far cheaper to shuffle than the pairs it encodes; ``meet`` explodes it into
        those pairs. Large groups are split into block-by-block tiles that run in different tasks.
        """
        fields = self._fields()
        array_cols = [f"entries.{name}" for name in fields]
        small_df = self._spread_small().select("entries", *array_cols)
        small_df = small_df.select(
            F.posexplode_outer("entries").alias("place", "a"), *fields
        )
        tail_slices = (
            F.expr(f"slice({name}, place + 1, size(item)) AS {name}") for name in fields
        )
        stripes = small_df.filter("a.in_focus").select("a", *tail_slices)
        if not self.any_split:
            return stripes

        leads = F.filter("entries", lambda entry: entry["in_focus"]).alias("leads")
        tiles = self._tiles(F.col("entries")[0]["in_focus"], leads, array_cols)
        return stripes.union(tiles.select(F.explode("leads").alias("a"), *fields))

    def meet(self, stripes: DataFrame) -> DataFrame:
        """Explode the stripes of these blocks into pairs. See the module-level ``meet``."""
        return meet(stripes)

    def _fields(self) -> list[str]:
        return self.rows.schema["entries"].dataType.elementType.names

    def _size(self) -> Column:
        return F.size("entries")

    def _gather(self, entries: DataFrame) -> DataFrame:
        return collect_entries(entries)

    def _n_striping_tasks(self) -> int:
        return choose_partition_count(
            self.rows.sparkSession, self.n_pairs, _STRIPE_PAIRS_PER_TASK
        )

    def _spread_small(self) -> DataFrame:
        small_df = self.small().rows
        n_tasks = self._n_striping_tasks()
        if n_tasks > small_df.sparkSession.sparkContext.defaultParallelism:
            # Stripes are much larger than their blocks, so tasks sized by input bytes would spill.
            small_df = small_df.repartition(n_tasks, *self.group)
        return small_df

    def _tiles(
        self, has_leads: Column, leads: Column, partner_cols: Sequence[str]
    ) -> DataFrame:
        """Within each large group, join each block's ``leads`` to every block's partner columns."""
        large_df = self.large().rows
        own_block = F.col("block")
        other_block = explode_shards(F.col("n_blocks"))
        tile_keys = [*self.group, "_row", "_column"]
        lead_blocks = large_df.filter(has_leads)
        left = lead_blocks.select(
            *self.group, own_block.alias("_row"), other_block.alias("_column"), leads
        )
        right = large_df.select(
            *self.group,
            other_block.alias("_row"),
            own_block.alias("_column"),
            *partner_cols,
        )
        n_tasks = max(
            self._n_striping_tasks(), get_shuffle_partitions(large_df.sparkSession)
        )
        return left.repartition(n_tasks, *tile_keys).join(
            right.hint("merge"), tile_keys
        )


def meet(stripes: DataFrame) -> DataFrame:
    """Explode stripes into pairs of entries ``a, b`` from the same group.

    Each pair with an in-focus entry appears once, including self-pairs. ``a`` is always in focus,
    and has the lower item if both entries are.
    """
    fields = stripes.drop("a").columns
    exploded = stripes.select("*", F.posexplode_outer("item").alias("place", "partner"))
    b = F.struct(*(F.get(name, "place").alias(name) for name in fields))
    return exploded.select("a", b.alias("b")).filter(
        "a.item <= b.item OR NOT b.in_focus"
    )


def group_size_aggregates(
    size_col: str, block_size: int, focus_count_col: str | None = None
) -> list[Column]:
    """Return aggregate expressions that compute ``any_split`` and ``n_pairs`` from group sizes."""
    lead_count_col = focus_count_col or size_col
    return [
        F.expr(f"count_if({size_col} > {block_size}) > 0 AS any_split"),
        F.expr(
            f"coalesce(sum({lead_count_col} * ({size_col} - {lead_count_col} / 2)), 0) AS n_pairs"
        ),
    ]


def pack_sized_groups(
    df: DataFrame, group_cols: Sequence[str], size_col: str
) -> DataFrame:
    """Build ``Blocks.rows`` from rows that already have their group's size in ``size_col``."""
    n_blocks = shard_count(size_col, get_block_size(df.sparkSession))
    entry = F.struct(
        *(name for name in df.columns if name not in (*group_cols, size_col))
    )
    sharded_df = df.select(
        *group_cols,
        n_blocks.alias("n_blocks"),
        assign_shard(n_blocks, "item").alias("block"),
        entry.alias("entry"),
    )
    return collect_entries(sharded_df.repartition(*group_cols, "block"))


def collect_entries(entries: DataFrame) -> DataFrame:
    """Collect ``entry`` into a sorted ``entries`` array, grouping by all other columns.

    The grouping columns must identify a single block of bounded size.
    """
    sorted_entries = F.expr(
        "sort_array(collect_list(struct(NOT entry.in_focus, entry.item, entry)))"
    )
    return entries.groupBy(entries.drop("entry").columns).agg(
        sorted_entries["entry"].alias("entries")
    )
