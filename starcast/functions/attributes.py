"""Column expressions for the 20 business features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcast.functions.numbers import finite_or, parse_integer
from starcast.schema import BUSINESS_FIELDS, FLAG_ATTRIBUTES, PRICE_ATTRIBUTE


def business_feature_columns() -> dict[str, Column]:
    """Build feature expressions from the numeric columns and the ``attributes`` string map.

    Missing or unparseable values default to 0. A flag is 1 only for the exact string ``True``.
    """
    attributes = F.col("attributes")
    price = parse_integer(attributes[PRICE_ATTRIBUTE]).cast("double")
    return {
        **{f"b_{field}": finite_or(field, 0.0) for field in BUSINESS_FIELDS},
        "b_price_range": F.coalesce(price, F.lit(0.0)),
        **{
            name: attributes[key].eqNullSafe("True").cast("double")
            for key, name in FLAG_ATTRIBUTES.items()
        },
    }
