"""The encoded rating matrix used by the collaborative filtering methods.

Ids are encoded as longs once, so large intermediate results contain no strings. Business indices
(``item``) are zero-based and follow id order, so ties can be broken without decoding.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.operators.blocks import Blocks, pack_sized_groups, group_size_aggregates
from starcast.operators.packing import (
    ItemCodec,
    PackedBlocks,
    RatingCode,
    required_byte_width,
)
from starcast.operators.ranking import store_with_row_index
from starcast.operators.ratings import DEFAULT_MEAN, with_focus_flag, filter_valid_rows
from starcast.operators.skew import (
    repartition_by_group,
    is_broadcastable,
    lookup_join,
    join_lookup_tables,
)
from starcast.schema import PAIR_KEYS
from starcast.session import get_block_size, run_concurrently, lean_shuffles
from starcast.sources.filesystem import Location
from starcast.sources.scratch import materialize, materialize_with_metrics

_TABLE_FIELDS = ("users", "businesses")
_STAT_FIELDS = (
    "has_focus",
    "history_sizes",
    "n_cells",
    "mean",
    "largest_stars",
    "n_businesses",
)
_CELL_KEY = ["user_id", "business_key"]


@dataclass(frozen=True)
class RatingMatrix:
    """One rating per user-business pair, with summary statistics for each user and business.

    Attributes:
        users: ``user_id, user, n_rated, user_mean``.
        businesses: ``business_id, business_key, item, n_raters, mean, has_spread, in_focus``.
        has_focus: whether a focus subset of businesses was given. Similarities are computed only
            for pairs with at least one business in the subset, but still use all ratings.
        history_sizes: statistics on the number of ratings per user, required by ``Blocks``.
        n_cells: the number of ratings.
        mean: the global mean rating.
        largest_stars: the maximum absolute rating.
        n_businesses: the number of rated businesses.
        with_users: each rating's ``business_key`` and ``stars`` with the columns of ``users``.
        saved_histories: the persisted histories, which replace ``with_users`` in a loaded matrix.
    """

    users: DataFrame
    businesses: DataFrame
    has_focus: bool
    history_sizes: dict
    n_cells: int
    mean: float
    largest_stars: float
    n_businesses: int | None = None
    with_users: DataFrame | None = None
    saved_histories: Blocks | None = None

    @classmethod
    def from_ratings(
        cls, ratings: DataFrame, focus: DataFrame | None = None
    ) -> "RatingMatrix":
        """Build from raw ratings, dropping invalid rows and keeping each pair's highest ``seq``."""
        return cls.in_stages(ratings, [F.lit(True)], focus)[0]

    @classmethod
    def in_stages(
        cls,
        ratings: DataFrame,
        conditions: Sequence[Column],
        focus: DataFrame | None = None,
    ) -> list["RatingMatrix"]:
        """Build one matrix per filter condition, as ``from_ratings`` does, sharing one shuffle."""
        keyed, ids = _with_business_keys(filter_valid_rows(ratings))
        seq_cols = {
            f"seq_{i}": F.when(condition, F.col("seq"))
            for i, condition in enumerate(conditions)
        }
        projected = keyed.withColumns(seq_cols).select(
            *seq_cols, "stars", "business_key", "user_id"
        )
        partitioned, group_keys = repartition_by_group(projected, *_CELL_KEY)
        latest_stars = (
            F.max_by("stars", seq).alias(f"stars_{i}") for i, seq in enumerate(seq_cols)
        )
        cells = partitioned.groupBy(*group_keys, "business_key").agg(*latest_stars)
        return cls._from_placed(cells, group_keys, ids, focus)

    @classmethod
    def from_cells(
        cls, cells: DataFrame, focus: DataFrame | None = None
    ) -> "RatingMatrix":
        """Build from valid, deduplicated ratings. ``focus`` lists target ``business_id`` values."""
        keyed, ids = _with_business_keys(cells)
        return cls._from_placed(
            *repartition_by_group(keyed.select(*_CELL_KEY, "stars"), *_CELL_KEY),
            ids,
            focus,
        )[0]

    @classmethod
    def _from_placed(
        cls,
        cells: DataFrame,
        group_keys: list[str],
        ids: DataFrame | None,
        focus: DataFrame | None,
    ) -> list["RatingMatrix"]:
        """Build one matrix per stars column of the partitioned ``cells``. Null means unrated.

        Users are encoded within their partitions, so ratings are never shuffled with an id again.
        """
        spark = cells.sparkSession
        user_window = Window.partitionBy(*group_keys)
        stars_cols = cells.drop(*group_keys, "business_key").columns
        encoded = cells.withColumn("slot", F.monotonically_increasing_id()).select(
            *cells.columns,
            *(
                F.count(stars).over(user_window).alias(f"n_{stars}")
                for stars in stars_cols
            ),
            *(
                F.avg(stars).over(user_window).alias(f"mean_{stars}")
                for stars in stars_cols
            ),
            F.min("slot").over(user_window).alias("user"),
            (F.min("slot").over(user_window) == F.col("slot")).alias("is_first"),
        )
        encoded, metrics = materialize_with_metrics(
            encoded, "cells", *map(_rating_stats, stars_cols), large=True
        )

        def build_matrix(stars: str) -> "RatingMatrix":
            exprs = (
                f"{stars} AS stars",
                f"n_{stars} AS n_rated",
                f"mean_{stars} AS user_mean",
            )
            stage_df = encoded.selectExpr(
                *group_keys, "business_key", *exprs, "user", "is_first"
            )
            rated = stage_df.filter(F.isnotnull("stars")).drop("is_first")
            (users, history_sizes), (businesses, n_businesses) = run_concurrently(
                spark,
                lambda: _summarize_users(stage_df),
                lambda: _summarize_businesses(rated, ids, focus),
            )
            stats = focus is not None, history_sizes, *metrics[stars], n_businesses
            return cls(
                users,
                businesses,
                *stats,
                with_users=_merge_hot_user_parts(rated, users),
            )

        with lean_shuffles(spark):
            return run_concurrently(
                spark, *(partial(build_matrix, stars) for stars in stars_cols)
            )

    def save(self, folder: str) -> None:
        """Write the matrix to a new folder. Ratings are stored only once, as user histories."""
        tables = {name: getattr(self, name) for name in _TABLE_FIELDS}
        metadata = {name: getattr(self, name) for name in _STAT_FIELDS}
        cached_histories = self.saved_histories or vars(self).get("histories")
        histories = (
            cached_histories.rows if cached_histories else self._pack(self._code)
        )
        tables[f"histories-{get_block_size(self.spark)}"] = histories
        if self._code:
            metadata["code"] = dict(vars(self._code))
            tables["means"] = metadata["code"].pop("means")
        with lean_shuffles(self.spark):
            for name, df in tables.items():
                df.write.parquet(f"{folder}/{name}", compression="zstd")
        Location(self.spark, f"{folder}/matrix.json").create_json(metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingMatrix":
        """Load a matrix written by ``save``, repacking the histories if the block size differs."""

        def read_table(name: str) -> DataFrame:
            return spark.read.parquet(f"{folder}/{name}")

        metadata = Location(spark, f"{folder}/matrix.json").read_json()
        code = (
            RatingCode(**metadata.pop("code"), means=read_table("means"))
            if "code" in metadata
            else None
        )
        matrix = cls(**metadata, **{name: read_table(name) for name in _TABLE_FIELDS})
        (histories_dir,) = (
            name
            for name in Location(spark, folder).names()
            if name.startswith("histories")
        )
        matrix = replace(
            matrix, saved_histories=matrix._as_blocks(read_table(histories_dir), code)
        )
        if histories_dir == f"histories-{get_block_size(spark)}":
            return matrix
        sizes = matrix.users.agg(
            *group_size_aggregates("n_rated", get_block_size(spark))
        ).first()
        matrix = replace(matrix, history_sizes=sizes.asDict())
        return replace(matrix, saved_histories=matrix._store_histories(code))

    @property
    def spark(self) -> SparkSession:
        return self.users.sparkSession

    @property
    def ratings(self) -> DataFrame:
        """``user_id, business_id, stars``."""
        return self.cells.select(*PAIR_KEYS, "stars")

    @cached_property
    def cells(self) -> DataFrame:
        """The ratings joined with all user and business columns."""
        if self.with_users is None:
            encoded = self.saved_histories.flat().select("user", "item", "stars")
            return join_lookup_tables(
                encoded, {"user": self.users, "item": self.businesses}
            )
        return lookup_join(self.with_users, self.businesses, ["business_key"], "left")

    @cached_property
    def histories(self) -> Blocks:
        """The ``(item, stars, mean, in_focus)`` entries, grouped by ``user``."""
        return self.saved_histories or self._store_histories(self._code)

    @cached_property
    def rated_items(self) -> Blocks:
        """``histories`` without stars and means, for jobs that only need counts."""
        return self._store_histories(ItemCodec(required_byte_width(self.n_businesses)))

    def decode(self, rows: DataFrame, **names: str) -> DataFrame:
        """Replace encoded columns with id columns. ``names`` maps input to output column names.

        Every column other than ``user`` is decoded as an item.
        """
        users = self.users.select("user", "user_id")
        businesses = self.businesses.select("item", "business_id")
        lookups = {
            encoded_col: (users if encoded_col == "user" else businesses).toDF(
                encoded_col, id_col
            )
            for encoded_col, id_col in names.items()
        }
        return join_lookup_tables(rows, lookups).drop(*names)

    @cached_property
    def _code(self) -> RatingCode | None:
        if self.saved_histories:
            return getattr(self.saved_histories, "code", None)
        with lean_shuffles(self.spark):
            return RatingCode.fit(self.ratings, self.businesses, self.n_businesses)

    def _pack(self, code: ItemCodec | None) -> DataFrame:
        entries = self.cells.select(
            "user", "n_rated", "item", "stars", "mean", "in_focus"
        )
        return (
            code.pack(entries, "n_rated")
            if code
            else pack_sized_groups(entries, ["user"], "n_rated")
        )

    def _as_blocks(self, rows: DataFrame, code: ItemCodec | None) -> Blocks:
        if code:
            return PackedBlocks(rows, ["user"], **self.history_sizes, code=code)
        return Blocks(rows, ["user"], **self.history_sizes)

    def _store_histories(self, code: ItemCodec | None) -> Blocks:
        return self._as_blocks(
            materialize(self._pack(code), "histories", large=True), code
        )


def _business_hash() -> Column:
    return F.xxhash64("business_id")


def _with_business_keys(ratings: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Add a ``business_key`` that is cheap to shuffle, and also return a key-to-id lookup table.

    The key is the hash of the id. On a hash collision, or if the ratings are small enough to
    broadcast, the key is the id itself and the lookup table is ``None``.
    """
    if not is_broadcastable(ratings):
        keyed = ratings.withColumn("business_key", _business_hash())
        distinct_ids = materialize(
            ratings.select("business_id").distinct(), "rated_ids", large=True
        )
        ids = distinct_ids.withColumn("business_key", _business_hash())
        with lean_shuffles(ratings.sparkSession):
            (max_ids_per_key,) = (
                ids.groupBy("business_key").count().agg(F.max("count")).first()
            )
        if max_ids_per_key == 1:
            return keyed, ids
    return ratings.withColumn("business_key", F.col("business_id")), None


def _rating_stats(stars: str) -> Column:
    return F.struct(
        F.count(stars).alias("n_cells"),
        F.coalesce(F.avg(stars), F.lit(DEFAULT_MEAN)).alias("mean"),
        F.coalesce(F.max(F.abs(stars)), F.lit(0.0)).alias("largest_stars"),
    ).alias(stars)


def _summarize_users(encoded: DataFrame) -> tuple[DataFrame, dict]:
    """Take each user's statistics from their first row, re-aggregating only the split hot users."""
    first_rows = encoded.filter("is_first")
    columns = ["user_id", "n_rated", "user_mean", "user"]
    users = first_rows.select(columns)
    if "part" in encoded.columns:
        by_hot_user = encoded.filter(F.isnotnull("part")).groupBy("user_id")
        hot_users = by_hot_user.agg(F.count("stars"), F.avg("stars"), F.min("user"))
        users = first_rows.filter(F.isnull("part")).select(columns).union(hot_users)
    size_aggs = group_size_aggregates("n_rated", get_block_size(encoded.sparkSession))
    return materialize_with_metrics(
        users.filter("n_rated > 0"), "users", *size_aggs, large=True
    )


def _merge_hot_user_parts(encoded: DataFrame, users: DataFrame) -> DataFrame:
    """Replace the per-``part`` user columns on hot users' ratings with the user-level values."""
    if "part" not in encoded.columns:
        return encoded
    hot_ratings = encoded.filter(F.isnotnull("part")).select(*_CELL_KEY, "stars")
    hot_users = users.join(
        F.broadcast(hot_ratings.select("user_id").distinct()), "user_id"
    )
    regular_ratings = encoded.filter(F.isnull("part")).drop("part")
    return regular_ratings.unionByName(
        hot_ratings.join(F.broadcast(materialize(hot_users, "hot_users")), "user_id")
    )


def _summarize_businesses(
    ratings: DataFrame, ids: DataFrame | None, focus: DataFrame | None
) -> tuple[DataFrame, int]:
    has_spread = F.min("stars") < F.max("stars")
    # Identical ratings must deviate from their mean by exactly 0, despite floating-point error.
    mean = F.when(has_spread, F.avg("stars")).otherwise(F.min("stars"))
    businesses = ratings.groupBy("business_key").agg(
        F.count("*").alias("n_raters"),
        mean.alias("mean"),
        has_spread.alias("has_spread"),
    )
    if ids is None:
        with_ids = businesses.withColumn("business_id", F.col("business_key"))
    else:
        with_ids = businesses.join(ids, "business_key")
    return store_with_row_index(
        with_focus_flag(with_ids, focus).orderBy("business_id"), "item", "businesses"
    )
