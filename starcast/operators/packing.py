"""Compact binary encoding of rating histories, using a few bytes per rating.

Pair generation and scoring replicate each history many times, so its size drives shuffle volume.
Each entry is encoded as one integer combining its item with the dictionary indices of its stars and
its business's mean. The encoding is lossless. Ratings with too many distinct values are not packed.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.blocks import Blocks, collect_entries, pack_sized_groups
from starcast.operators.ranking import store_with_row_index

# Cardinality limits: star values are inlined in the query plan, and the means are broadcast.
_MAX_STARS = 256
_MAX_MEANS = 1_000_000


@dataclass(frozen=True)
class ItemCodec:
    """Encodes each entry's ``item`` as an integer of ``width`` bytes, preserving sort order."""

    width: int

    def pack(self, entries: DataFrame, size: str) -> DataFrame:
        """Build ``PackedBlocks`` rows from entries with ``user`` and a group ``size`` column."""
        encoded = self.encode(entries).selectExpr(
            "user", size, "number AS item", "in_focus"
        )
        return self.to_bytes(pack_sized_groups(encoded, ["user"], size))

    def to_bytes(self, blocks: DataFrame) -> DataFrame:
        """Serialize already encoded ``entries`` into ``n_in_focus`` and ``packed``."""
        hex_strings = F.transform(
            "entries.item", lambda x: F.lpad(F.hex(x), 2 * self.width, "0")
        )
        return blocks.select(
            *blocks.drop("entries").columns,
            F.size(F.array_remove("entries.in_focus", False)).alias("n_in_focus"),
            F.unhex(F.concat_ws("", hex_strings)).alias("packed"),
        )

    def number_at(self, start: str) -> Column:
        """Read the integer at the 1-based byte offset ``start`` of ``packed``."""
        return F.expr(
            f"bigint(conv(hex(substring(packed, {start}, {self.width})), 16, 10))"
        )

    def item_of(self, number: Column) -> Column:
        """Extract the item from an encoded entry."""
        return number

    def encode(self, entries: DataFrame) -> DataFrame:
        """Add each entry's encoded value as ``number``."""
        return entries.withColumn("number", F.col("item"))

    def decode(self, encoded: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the rows with any lookups needed to decode ``number``, and the decoded columns."""
        return encoded, [F.col("number").alias("item")]


@dataclass(frozen=True)
class RatingCode(ItemCodec):
    """Codec for ``item, stars, mean``. ``means`` is a lookup table of ``mean, mean_no``."""

    stars: list[float]
    n_means: int
    means: DataFrame

    @classmethod
    def fit(
        cls, cells: DataFrame, businesses: DataFrame, n_items: int
    ) -> "RatingCode | None":
        """Fit a codec, or return ``None`` if it can't encode the ratings (e.g. too many values)."""
        stars = [
            value for (value,) in cells.select("stars").distinct().take(_MAX_STARS + 1)
        ]
        if not 0 < len(stars) <= _MAX_STARS or None in stars:
            return None
        means, n_means = store_with_row_index(
            businesses.select("mean").distinct(), "mean_no", "means"
        )
        n_codes = n_items * n_means * len(stars)
        if n_means > _MAX_MEANS or n_codes >= 2**63:
            return None
        return cls(required_byte_width(n_codes), sorted(stars), n_means, means)

    def item_of(self, number: Column) -> Column:
        return F.call_function("div", number, F.lit(self.n_means * len(self.stars)))

    def encode(self, entries: DataFrame) -> DataFrame:
        business_code = F.col("item") * self.n_means + F.col("mean_no")
        stars_idx = F.array_position(F.lit(self.stars), F.col("stars")) - 1
        with_mean_idx = entries.join(F.broadcast(self.means), "mean", "left")
        return with_mean_idx.withColumn(
            "number", business_code * len(self.stars) + stars_idx
        )

    def decode(self, encoded: DataFrame) -> tuple[DataFrame, list[Column]]:
        n_stars = len(self.stars)
        with_mean_idx = encoded.withColumn(
            "mean_no", F.expr(f"(number div {n_stars}) % {self.n_means}")
        )
        return with_mean_idx.join(F.broadcast(self.means), "mean_no", "left"), [
            self.item_of(F.col("number")).alias("item"),
            F.get(F.lit(self.stars), F.expr(f"int(number % {n_stars})")).alias("stars"),
            F.col("mean"),
        ]


@dataclass(frozen=True)
class PackedBlocks(Blocks):
    """Blocks that store a binary ``packed`` column and ``n_in_focus`` instead of ``entries``.

    ``added`` holds derived fields, which are computed each time an entry is decoded.
    """

    code: ItemCodec
    added: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    lead = "lead"

    def entries(self) -> DataFrame:
        in_focus = (F.col("place") < F.col("n_in_focus")).alias("in_focus")
        rows, entry = self._read(
            self._places(self.rows), "start", in_focus, F.col("number")
        )
        return rows.select(*self.group, "n_blocks", "block", entry.alias("entry"))

    def flat(self) -> DataFrame:
        return self.entries().select(*self.group, "entry.*").drop("number")

    def with_field(
        self, name: str, field_fn: Callable[[Column], Column]
    ) -> "PackedBlocks":
        return replace(self, added=self.added | {name: field_fn})

    def bundles(self) -> DataFrame:
        return self.rows.select(*self.group, "block", "packed")

    def unbundle(self, bundles: DataFrame) -> DataFrame:
        exploded = self._places(bundles).filter(F.isnotnull("place"))
        rows, fields = self.code.decode(
            exploded.withColumn("number", self.code.number_at("start"))
        )
        return rows.select(*bundles.drop("packed").columns, *self._with_added(fields))

    def stripes(self) -> DataFrame:
        """Build stripes: a leading entry, whose item is ``lead``, then the entries to pair it with.

        In a tile, entries before ``n_checked`` are in focus and may have a lower item than the
        lead, so ``meet`` must check their order.
        """
        width = self.code.width
        has_leads = F.col("n_in_focus") > 0
        leads = F.expr(f"substring(packed, 1, n_in_focus * {width}) AS leads")
        unsplit_blocks = self._spread_small().filter(has_leads).select("packed", leads)
        stripes = self._places(unsplit_blocks, "leads").selectExpr(
            "0 AS n_checked", "substring(packed, start) AS packed"
        )
        if self.any_split:
            tiles = self._places(
                self._tiles(has_leads, leads, ["packed", "n_in_focus"]), "leads"
            )
            lead_bytes = f"substring(leads, start, {width})"
            stripes = stripes.union(
                tiles.selectExpr("n_in_focus + 1", f"concat({lead_bytes}, packed)")
            )
        lead = self.code.item_of(self.code.number_at("1"))
        return stripes.select("n_checked", lead.alias("lead"), "packed")

    def meet(self, stripes: DataFrame) -> DataFrame:
        width = self.code.width
        rows, a = self._read(stripes, "1")
        is_ordered = (
            f"substring(packed, start, {width}) >= substring(packed, 1, {width})"
        )
        exploded = self._places(rows.select(*stripes.columns, a.alias("a")))
        rows, b = self._read(
            exploded.filter(f"place >= n_checked OR place > 0 AND {is_ordered}")
        )
        return rows.select("lead", "a", b.alias("b"))

    def _size(self) -> Column:
        return F.length("packed") / self.code.width

    def _gather(self, entries: DataFrame) -> DataFrame:
        encoded_entry = F.expr(
            "struct(entry.number AS item, entry.in_focus AS in_focus)"
        )
        return self.code.to_bytes(
            collect_entries(entries.withColumn("entry", encoded_entry))
        )

    def _places(self, rows: DataFrame, packed_col: str = "packed") -> DataFrame:
        """Explode to one row per entry, with 0-based ``place`` and 1-based ``start`` byte."""
        offsets = F.expr(f"sequence(1, length({packed_col}), {self.code.width})")
        return rows.select("*", F.posexplode_outer(offsets).alias("place", "start"))

    def _read(
        self, rows: DataFrame, start: str = "start", *more: Column
    ) -> tuple[DataFrame, Column]:
        rows, fields = self.code.decode(
            rows.withColumn("number", self.code.number_at(start))
        )
        return rows, F.struct(*self._with_added([*fields, *more]))

    def _with_added(self, fields: list[Column]) -> list[Column]:
        for name, field_fn in self.added.items():
            fields = [*fields, field_fn(F.struct(*fields)).alias(name)]
        return fields


def required_byte_width(n_codes: int) -> int:
    """Return a byte width large enough for every non-negative integer below ``n_codes``."""
    return max(ceil(n_codes.bit_length() / 8), 1)
