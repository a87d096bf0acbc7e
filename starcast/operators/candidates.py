"""Generate candidates by joining requests to user rating histories and target correlations.

Candidates far outnumber requests, so shuffling them is avoided where possible. Each request takes
one of three routes:

- By default, it is shuffled with the user's bundled history to the partition that holds its
  target's correlations, then exploded and reduced locally.
- If its target is a hot key, or its user's history spans multiple blocks, its candidates are
  distributed by a join on (target, item).
- If the history is much longer than the request needs, only a shortlist is distributed.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count
from starcast.operators.blocks import Blocks
from starcast.operators.long_histories import LongHistories, count_partners
from starcast.operators.skew import is_broadcastable, lookup_join
from starcast.session import (
    get_block_size,
    get_hot_key_threshold,
    choose_partition_count,
    session_settings,
)
from starcast.sources.scratch import materialize, materialize_with_metrics

_CORRELATION_KEY = ["target", "item"]
# Lets a join on (target, item) run on inputs that are partitioned by target alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Load is measured in candidates. Correlations cost more because they go in the join's hash table.
_LOAD_PER_TASK = 1_500_000
_LOAD_PER_CORRELATION = 8


class CandidateRouter:
    """Routes encoded requests (``user, n_rated, target, target_mean``), one row per pair."""

    def __init__(self, histories: Blocks, correlations: DataFrame):
        self._spark = correlations.sparkSession
        self._histories = histories
        self._correlations = correlations
        self._long = (
            LongHistories(histories, correlations) if histories.any_split else None
        )
        self._partner_counts = (
            self._long.partner_counts if self._long else count_partners(correlations)
        )

    def reduce(
        self,
        requests: DataFrame,
        k: int,
        reduce_fn: Callable[[DataFrame], DataFrame],
        fast_reduce_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Apply ``reduce_fn`` to each request's candidates and materialize the result.

        The candidates include each request's top ``k``. A candidate has ``user, target,
        target_mean``, the rated ``item`` with its ``stars`` and ``mean``, and ``n_common`` and
        ``pearson`` if it is correlated with the target. ``reduce_fn`` receives one route at a time,
        within which ``ticket`` and ``target`` uniquely identify a request. ``fast_reduce_fn`` is a
        cheaper equivalent for requests with at most ``k`` candidates. If few targets are
        requested, only their correlations are shuffled.
        """
        skewed_parts = []
        is_short_history = F.col("n_rated") <= get_block_size(self._spark)
        n_partitions, targets, hot_targets = self._plan_targets(
            requests, is_short_history
        )
        correlations = self._correlations
        if is_broadcastable(targets):
            correlations = correlations.join(targets, "target", "left_semi")

        def flag_hot_targets(df: DataFrame) -> DataFrame:
            if hot_targets is None:
                return df.withColumn("crowded", F.lit(None).cast("boolean"))
            return df.join(F.broadcast(hot_targets), "target", "left")

        is_regular = is_short_history & F.isnull("crowded")
        if hot_targets is not None or self._long:
            skewed_requests = materialize(
                flag_hot_targets(requests).filter(~is_regular).drop("crowded"), "apart"
            )
            skewed_targets = materialize(
                skewed_requests.select("target").distinct(), "apart_targets"
            )
            if self._long:
                skewed_requests, shortlisted = self._long.split(skewed_requests, k)
                skewed_parts.append(shortlisted.withColumn("ticket", F.col("user")))
            # Using the same partition count lets both routes reuse one shuffle of the histories.
            bundles = self._bundle(skewed_requests, n_partitions)
            skewed_parts.append(self._unbundle(bundles, ticket=F.col("user")))
        regular_requests = flag_hot_targets(requests).filter(is_regular).drop("crowded")
        regular_correlations = (
            flag_hot_targets(correlations).filter(F.isnull("crowded")).drop("crowded")
        )
        regular_correlations = regular_correlations.repartition(
            n_partitions, "target"
        ).hint("shuffle_hash")

        def join_copartitioned(request_subset: DataFrame) -> DataFrame:
            # Tickets increase in row order, so ranking only has to sort within each request.
            bundles = self._bundle_by_target(request_subset, n_partitions)
            exploded = self._unbundle(bundles, ticket=F.monotonically_increasing_id())
            return exploded.join(regular_correlations, _CORRELATION_KEY, "left")

        if fast_reduce_fn:
            has_at_most_k = F.col("n_rated") <= k
            results = [
                reduce_fn(join_copartitioned(regular_requests.filter(~has_at_most_k)))
            ]
            results.append(
                fast_reduce_fn(
                    join_copartitioned(regular_requests.filter(has_at_most_k))
                )
            )
        else:
            results = [reduce_fn(join_copartitioned(regular_requests))]
        if skewed_parts:
            candidates = reduce(DataFrame.unionByName, skewed_parts)
            skewed_correlations = self._correlations.join(
                skewed_targets, "target", "left_semi"
            )
            results.append(
                reduce_fn(
                    lookup_join(
                        candidates, skewed_correlations, _CORRELATION_KEY, "left"
                    )
                )
            )

        with session_settings(self._spark, _COPARTITION_JOIN_CONF):
            return materialize(
                reduce(DataFrame.unionByName, results), "scores", large=True
            )

    def _plan_targets(
        self, requests: DataFrame, is_short_history: Column
    ) -> tuple[int, DataFrame, DataFrame | None]:
        """Return the partition count, the requested targets, and the hot targets or ``None``.

        A hot target would fill more than half a partition by itself. There are therefore fewer
        than two per partition, so they can be broadcast.
        """
        n_candidates = F.sum(F.when(is_short_history, F.col("n_rated"))).alias(
            "n_candidates"
        )
        candidate_counts = requests.groupBy("target").agg(n_candidates)
        load = F.col("n_candidates") + _LOAD_PER_CORRELATION * F.zeroifnull(
            "n_partners"
        )
        loads, metrics = materialize_with_metrics(
            candidate_counts.join(self._partner_counts, "target", "left").select(
                "target", load.alias("load")
            ),
            "targets",
            total=F.zeroifnull(F.sum("load")),
            highest=F.zeroifnull(F.max("load")),
        )
        n_partitions = choose_partition_count(
            self._spark, metrics["total"], _LOAD_PER_TASK
        )
        threshold = max(
            metrics["total"] / n_partitions / 2, get_hot_key_threshold(self._spark)
        )
        hot_targets = loads.filter(F.col("load") > threshold).select(
            "target", F.lit(True).alias("crowded")
        )
        return (
            n_partitions,
            loads.select("target"),
            hot_targets if metrics["highest"] > threshold else None,
        )

    def _bundle_by_target(self, requests: DataFrame, n_partitions: int) -> DataFrame:
        """Join histories and partition by target, shuffling first if they can be broadcast."""
        if is_broadcastable(self._histories.rows):
            return self._bundle(requests.repartition(n_partitions, "target"))
        return self._bundle(requests, n_partitions).repartition(n_partitions, "target")

    def _bundle(
        self, requests: DataFrame, n_partitions: int | None = None
    ) -> DataFrame:
        """Join each request to its user's history, returning one row per request and block."""
        n_blocks = shard_count("n_rated", get_block_size(self._spark))
        request_blocks = requests.withColumn("block", explode_shards(n_blocks)).drop(
            "n_rated"
        )
        histories = self._histories.bundles()
        bundles = lookup_join(
            request_blocks,
            histories,
            ["user", "block"],
            "left",
            n_partitions=n_partitions,
        )
        return bundles.drop("block")

    def _unbundle(self, bundles: DataFrame, ticket: Column) -> DataFrame:
        entries = self._histories.unbundle(bundles.withColumn("ticket", ticket))
        return entries.select(
            "ticket", "target", "user", "target_mean", "item", "stars", "mean"
        )
