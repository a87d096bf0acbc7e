"""Decode item codes to business ids for pair counts that far outnumber the businesses.

Businesses are split into bands of consecutive item codes. An item's partners within a band are
shuffled as one row of two short arrays to a task that holds the band's ids. Ids are therefore
joined last, and each task emits so few distinct ids that its output compresses well.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, assign_shard
from starcast.operators.matrix import RatingMatrix
from starcast.session import MAX_PARTITIONS, get_block_size, choose_partition_count

_BLOCKS_PER_BAND = 32
# An offset within a band must fit in a 16-bit integer.
_MAX_BAND = 2**15
_PAIRS_PER_TASK = 10_000_000


class PairIdDecoder:
    """Decodes ``item_1, item_2, n_common`` to ids in two steps, with one shuffle between them."""

    def __init__(self, matrix: RatingMatrix):
        self._ids = matrix.businesses.select("item", "business_id")
        self._band = min(_BLOCKS_PER_BAND * get_block_size(matrix.spark), _MAX_BAND)
        n_bands = max(ceil(matrix.n_businesses / self._band), 1)
        n_tasks = choose_partition_count(
            matrix.spark, matrix.history_sizes["n_pairs"], _PAIRS_PER_TASK
        )
        self._n_parts = ceil(n_tasks / n_bands)
        self._n_tasks = min(n_bands * self._n_parts, MAX_PARTITIONS)

    def bundle(self, pairs: DataFrame) -> DataFrame:
        """Pack pairs into one row per first item and band.

        Pairs already partitioned by ``item_1`` are not shuffled again.
        """
        band_size = self._band
        encoded = pairs.selectExpr(
            "item_1 AS item",
            f"item_2 div {band_size} AS band",
            f"n_common * {band_size} + item_2 % {band_size} AS partner",
        )
        grouped = encoded.groupBy("item", "band").agg(
            F.collect_list("partner").alias("partners")
        )
        tile = F.col("band") * self._n_parts + assign_shard(
            F.lit(self._n_parts), "item"
        )
        sorted_partners = grouped.withColumn("partners", F.sort_array("partners"))
        return sorted_partners.join(
            self._ids.hint("shuffle_hash"), "item", "left"
        ).select(
            tile.cast("int").alias("tile"),
            "business_id",
            F.expr(f"transform(partners, p -> smallint(p % {band_size})) AS places"),
            F.expr(f"transform(partners, p -> p div {band_size}) AS counts"),
        )

    def name(self, bundles: DataFrame) -> DataFrame:
        """Unpack bundles into ``business_id_1, business_id_2, n_common``, the lower id first."""
        sorted_ids = F.sort_array(F.collect_list(F.struct("item", "business_id")))[
            "business_id"
        ]
        bands = self._ids.groupBy(F.expr(f"item div {self._band} AS band"))
        replicated = bands.agg(sorted_ids.alias("ids")).withColumn(
            "no", explode_shards(F.lit(self._n_parts))
        )
        tiles = replicated.selectExpr(
            f"int(band * {self._n_parts} + no) AS tile", "ids"
        )
        bundles, tiles = (
            df.repartitionById(self._n_tasks, "tile") for df in (bundles, tiles)
        )
        # Generated code reads a band's ids directly from the hash table, without copying them.
        joined = bundles.join(tiles.hint("shuffle_hash"), "tile", "left")
        pairs = joined.select(
            "business_id", "ids", "counts", F.posexplode_outer("places")
        )
        return pairs.selectExpr(
            "least(business_id, ids[col]) AS business_id_1",
            "greatest(business_id, ids[col]) AS business_id_2",
            "counts[pos] AS n_common",
        )
