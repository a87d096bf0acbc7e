"""Data quality checks and size estimates to run on the input tables before a job."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import total
from starcast.functions.numbers import is_finite
from starcast.operators.evaluation import build_summary_rows
from starcast.operators.ratings import explode_by_entity, drop_null_ids
from starcast.schema import ENTITY_KEYS, PAIR_KEYS

# The key columns and the star rating column of each stored table.
AUDITED_TABLES = {
    "ratings": (PAIR_KEYS, "stars"),
    "rating_requests": (PAIR_KEYS, "stars"),
    "past_scores": (["scorer", *PAIR_KEYS], "prediction"),
    "user_profiles": (["user_id"], "average_stars"),
    "businesses": (["business_id"], "stars"),
    "reviews": (["review_id"], "stars"),
}
# The table that each entity type's ids are checked against for referential integrity.
_REFERENCE_TABLES = {"user": "user_profiles", "business": "businesses"}
_KEY_COLUMNS = ["key_1", "key_2", "key_3"]
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table in ``AUDITED_TABLES`` with row counts for each type of violation."""
    combined = reduce(
        DataFrame.union,
        (_to_audit_schema(name, tables[name]) for name in AUDITED_TABLES),
    )
    key_violations = _count_key_violations(combined)
    id_violations = _count_id_violations(combined)
    violations = id_violations.join(key_violations, "table_no", "left").fillna(0)
    name = F.get(F.lit(list(AUDITED_TABLES)), "table_no").alias("table_name")
    return violations.select(
        name, *key_violations.columns[1:], *id_violations.columns[1:]
    )


def _to_audit_schema(name: str, table: DataFrame) -> DataFrame:
    """Project a table onto a common schema so that all tables share the same two shuffles."""
    keys, value_col = AUDITED_TABLES[name]
    padded_keys = [*map(F.col, keys), F.lit(""), F.lit("")]
    return table.select(
        F.lit(list(AUDITED_TABLES).index(name)).alias("table_no"),
        *(key.alias(alias) for alias, key in zip(_KEY_COLUMNS, padded_keys)),
        F.col(value_col).alias("value"),
        *(
            F.col(key) if key in table.columns else F.lit(None).alias(key)
            for key in PAIR_KEYS
        ),
    )


def _count_key_violations(df: DataFrame) -> DataFrame:
    per_key = df.groupBy("table_no", *_KEY_COLUMNS).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~is_finite("value")).alias("n_no_value"),
        F.count_if(is_finite("value") & ~F.col("value").between(1, 5)).alias(
            "n_off_scale"
        ),
    )
    n_rows = F.col("n_rows")
    has_full_key = F.concat(*_KEY_COLUMNS).isNotNull()
    return per_key.groupBy("table_no").agg(
        total(n_rows).alias("n_rows"),
        total(F.when(~has_full_key, n_rows)).alias("n_null_key"),
        total(F.when(has_full_key, n_rows - 1)).alias("n_repeats"),
        total(F.col("n_no_value")).alias("n_no_value"),
        total(F.col("n_off_scale")).alias("n_off_scale"),
    )


def _count_id_violations(df: DataFrame) -> DataFrame:
    """Count each table's rows whose user or business id is missing from the reference table.

    Counting each id's rows in all tables at once also shows whether the reference table has it.
    """
    counts = (
        F.count_if(F.col("table_no") == i).alias(name)
        for i, name in enumerate(AUDITED_TABLES)
    )
    per_id = (
        explode_by_entity(df)
        .filter(F.isnotnull("entity_id"))
        .groupBy(ENTITY_KEYS)
        .agg(*counts)
    )

    def count_orphans(table: str, kind: str) -> Column:
        is_orphan = (F.col("kind") == kind) & (F.col(_REFERENCE_TABLES[kind]) == 0)
        return total(F.when(is_orphan, F.col(table))).alias(f"n_unknown_{kind}")

    row_exprs = (
        [
            F.lit(i).alias("table_no"),
            *(count_orphans(table, kind) for kind in _REFERENCE_TABLES),
        ]
        for i, table in enumerate(AUDITED_TABLES)
    )
    return build_summary_rows(per_id, row_exprs)


def estimate_matrix_size(
    tables: Mapping[str, DataFrame], total_label: str = "both"
) -> DataFrame:
    """Count rows and estimate distinct users, businesses and pairs, per table and overall.

    Each table is scanned once; only its HyperLogLog sketches are shuffled and merged.
    """
    keys_by_metric = {
        "n_users": ["user_id"],
        "n_businesses": ["business_id"],
        "n_pairs": PAIR_KEYS,
    }
    sketches = (
        drop_null_ids(table).agg(
            F.lit(name).alias("source"),
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), _SKETCH_BITS).alias(column)
                for column, keys in keys_by_metric.items()
            ),
        )
        for name, table in tables.items()
    )

    def build_row_exprs(name: str) -> list[Column]:
        is_included = F.lit(name).isin(total_label, F.col("source"))
        return [
            F.lit(name).alias("source_table"),
            total(F.when(is_included, F.col("n_rows"))).alias("n_rows"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(is_included, F.col(column)))
                ).alias(column)
                for column in keys_by_metric
            ),
        ]

    return build_summary_rows(
        reduce(DataFrame.union, sketches), map(build_row_exprs, (*tables, total_label))
    )
