"""Approximate quantiles of rows with integer weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.errors import total

_SUMMARY_POINTS = 1000
_SKETCH_ACCURACY = 10_000
_WEIGHT_POWERS_OF_TWO_SQL = (
    "filter(transform(sequence(0, length(bin(weight)) - 1), bit -> shiftleft(1L, bit)),"
    " power -> (weight & power) != 0)"
)


def weighted_quantiles(
    df: DataFrame, group: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate weighted quantiles per group from ``group, value, weight`` rows.

    Returns ``group, pct, n_values, n_missing, quantile_value``. Each quantile is one of the group's
    values, within 0.001 of the exact rank. Null values count as missing.

    Spark's sketch does not support weights, and repeating rows could have quadratic cost. Instead,
    each weight is decomposed into powers of two, each power gets its own sketch, and the sketches'
    evenly spaced points are merged. That leaves at most 63,000 rows per group.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / _SUMMARY_POINTS}D" for i in range(_SUMMARY_POINTS)
    )
    sketch = F.percentile_approx(
        "value", F.expr(f"array({midpoints})"), _SKETCH_ACCURACY
    )
    summaries = (
        df.select(
            group,
            "value",
            F.explode_outer(F.expr(_WEIGHT_POWERS_OF_TWO_SQL)).alias("power"),
        )
        .groupBy(group, "power")
        .agg(
            (F.count("value") * F.col("power")).alias("n_values"),
            (F.count_if(F.isnull("value")) * F.col("power")).alias("n_missing"),
            sketch.alias("points"),
        )
    )
    group_window = Window.partitionBy(group)
    weight_sum = F.sum(F.col("n_values").cast("double"))
    points = summaries.select(
        group,
        "n_values",
        "n_missing",
        F.posexplode_outer("points").alias("point_no", "value"),
    ).withColumn(
        "share",
        F.try_divide(
            weight_sum.over(group_window.orderBy("value")),
            weight_sum.over(group_window),
        ),
    )

    is_first_point = F.coalesce("point_no", F.lit(0)) == 0
    quantile_structs = (
        F.struct(
            F.lit(pct).alias("pct"),
            F.min(F.when(F.col("share") >= pct / 100, F.col("value"))).alias(
                "quantile_value"
            ),
        )
        for pct in percentiles
    )
    count_cols = ["n_values", "n_missing"]
    aggregated = points.groupBy(group).agg(
        *(
            total(F.when(is_first_point, F.col(name))).alias(name)
            for name in count_cols
        ),
        F.array(*quantile_structs).alias("picks"),
    )
    return aggregated.select("*", F.inline("picks")).select(
        group, "pct", *count_cols, "quantile_value"
    )
