"""Dependent rounding by the pivotal method (Deville and Tillé 1998), for units of unequal size.

A unit with inclusion probability ``p`` and size ``w`` has mass ``p * w``. Each step transfers mass
between two units until one reaches probability 0 or 1, in a random direction that preserves both
expected masses. That unit is decided, and the other is carried over to the next step. Total mass is
conserved, so the sizes of the selected units sum to the mass of their group, up to the rounding of
the last undecided unit.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.binding import let
from starcast.functions.shards import uniform
from starcast.sources.scratch import materialize_with_metrics


def pivotal_sample(units: DataFrame, seed: int, fan_in: int = 64) -> DataFrame:
    """Return the ``unit`` of each row selected by pivotal sampling.

    ``units`` must have a unique ``unit``, a positive ``size``, an inclusion probability ``chance``,
    a ``group`` and ``n_units``, the approximate row count of that group. Sampling runs as a tree
    reduction: each node processes about ``fan_in`` units and passes its one undecided unit to the
    next level, so a group of any size is distributed across tasks. The unit left at the root is
    rounded to the nearer of 0 and 1, which keeps the group within half a unit of its mass. All
    random draws are deterministic hashes of the unit and ``seed``.
    """
    undecided = units.withColumn("mass", F.col("chance") * F.col("size"))
    selected, level = [], 0
    while True:
        nodes, metrics = materialize_with_metrics(
            _reduce_level(undecided, seed, level, fan_in),
            "duels",
            widest=F.max("n_units"),
        )
        selected.append(nodes.select(F.explode("filled").alias("unit")))
        undecided = nodes.select("group", "n_units", "open.*")
        level = level + 1
        if (metrics["widest"] or 1) == 1:
            rounded_up = undecided.filter(2 * F.col("mass") >= F.col("size")).select(
                "unit"
            )
            return reduce(DataFrame.union, selected, rounded_up)


def _reduce_level(
    undecided: DataFrame, seed: int, level: int, fan_in: int
) -> DataFrame:
    """Return one row per node with its selected units (``filled``) and undecided one (``open``)."""
    n_nodes = F.ceil(F.col("n_units") / fan_in)
    node = F.floor(uniform("unit", F.lit(f"node {seed} {level}")) * n_nodes)
    # Process large units first, while many others remain to exchange mass with. The sort order
    # must not depend on the random draw, or the sample would be biased.
    candidate = F.struct(
        (-F.col("size")).alias("order"),
        "unit",
        "size",
        "mass",
        uniform("unit", F.lit(f"duel {seed} {level}")).alias("draw"),
    )
    nodes = undecided.groupBy(
        "group", n_nodes.alias("n_units"), node.alias("node")
    ).agg(F.sort_array(F.collect_list(candidate)).alias("queue"))
    queue = F.col("queue")
    initial_state = F.struct(
        F.slice(queue["unit"], 1, 0).alias("filled"), queue[0].alias("open")
    )
    final_state = F.aggregate(
        F.slice(queue, 2, F.size(queue)), initial_state, _pivotal_step
    )
    return nodes.select("group", "n_units", F.inline(F.array(final_state)))


def _pivotal_step(state: Column, entrant: Column) -> Column:
    current = state["open"]
    mass = current["mass"] + entrant["mass"]
    min_mass = F.greatest(mass - entrant["size"], F.lit(0.0))
    max_mass = F.least(mass, current["size"])
    current_receives = (
        entrant["draw"] * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def transfer_mass(pair: Column) -> Column:
        receiver, donor = pair[0], pair[1]
        receiver_selected = F.struct(
            F.array_append(state["filled"], receiver["unit"]).alias("filled"),
            donor.withField("mass", mass - receiver["size"]).alias("open"),
        )
        donor_rejected = state.withField("open", receiver.withField("mass", mass))
        return F.when(mass >= receiver["size"], receiver_selected).otherwise(
            donor_rejected
        )

    pair = F.when(current_receives, F.array(current, entrant)).otherwise(
        F.array(entrant, current)
    )
    return let(pair, transfer_mass)
