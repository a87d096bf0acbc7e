"""Jobs that parse raw lines into typed tables and run data quality checks on the stored inputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import audit
from starcast.sources import parsers
from starcast.sources.delivery import write_parsed
from starcast.sources.tables import read_table


def load_rating_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered ratings and return every line with its parse status."""
    return _parse_and_write(
        spark, data_dir, "rating_lines", parsers.parse_ratings, output
    )


def load_request_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered prediction requests, in which the ``stars`` label is optional."""
    return _parse_and_write(
        spark, data_dir, "request_lines", parsers.parse_requests, output
    )


def load_user_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered user records and extract their 15 features."""
    return _parse_and_write(spark, data_dir, "user_lines", parsers.parse_users, output)


def load_business_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered business records and flatten them into their 20 features."""
    return _parse_and_write(
        spark, data_dir, "business_lines", parsers.parse_businesses, output
    )


def load_review_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the delivered reviews and extract the user ID and four features."""
    return _parse_and_write(
        spark, data_dir, "review_lines", parsers.parse_reviews, output
    )


def _parse_and_write(
    spark: SparkSession,
    data_dir: str,
    table: str,
    parse: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    return write_parsed(parse(read_table(spark, data_dir, table)), output).drop(
        "raw_line"
    )


def audit_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate keys, invalid stars and orphaned IDs in each stored table."""
    return audit.audit_tables(
        {name: read_table(spark, data_dir, name) for name in audit.AUDITED_TABLES}
    )


def approx_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users, businesses and pairs for capacity planning."""
    table_names = ("ratings", "rating_requests")
    return audit.estimate_matrix_size(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
