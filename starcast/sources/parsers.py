"""Parsers for the five raw input files.

Each takes ``(seq, raw_line)`` and returns every line with a ``status`` and typed columns. The typed
columns are populated if the status is ``ok``; otherwise the status is the rejection reason and
``raw_line`` is kept for inspection.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import json_fields
from starcast.functions.attributes import business_feature_columns
from starcast.functions.numbers import parse_decimal
from starcast.schema import (
    BUSINESS_FIELDS,
    FLAG_ATTRIBUTES,
    PRICE_ATTRIBUTE,
    REVIEW_FIELDS,
    USER_FIELDS,
)

STATUS_OK = "ok"


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows with their ``seq``."""
    return parsed.filter(F.col("status") == STATUS_OK).drop("status", "raw_line")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason in ``status``."""
    return parsed.filter(F.col("status") != STATUS_OK).select(
        "seq", "status", "raw_line"
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse unquoted ``user,business,stars`` CSV lines.

    Rejection reasons: ``header``, ``missing_id``, ``bad_stars``.
    """
    return _parse_pairs(lines, stars_required=True)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse unquoted ``user,business[,stars]`` CSV lines.

    Rejection reasons: ``header``, ``missing_id``.
    """
    return _parse_pairs(lines, stars_required=False)


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse user JSON into the ``u_`` features.

    Rejection reasons: ``malformed``, ``missing_id``, ``bad_field``.
    """
    return _parse_user_numeric_fields(lines, USER_FIELDS, "u_")


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Parse review JSON into the ``r_`` features.

    Rejection reasons: ``malformed``, ``missing_id``, ``bad_field``.
    """
    return _parse_user_numeric_fields(lines, REVIEW_FIELDS, "r_")


def parse_businesses(lines: DataFrame) -> DataFrame:
    """Parse business JSON into the ``b_`` features.

    Rejection reasons: ``malformed``, ``missing_id``.
    """
    records = _parse_json_records(lines, "business_id", BUSINESS_FIELDS)
    keys = [PRICE_ATTRIBUTE, *FLAG_ATTRIBUTES]
    nested = json_fields.nested_object(F.col("raw_line"), "attributes", keys)
    attrs = (
        json_fields.json_string_or_integer(F.col(f"nested.{key}")).alias(key)
        for key in keys
    )
    typed = records.withColumn("nested", nested).withColumns(
        {
            **{
                key: json_fields.json_number(F.col(f"record.{key}"))
                for key in BUSINESS_FIELDS
            },
            "attributes": F.struct(*attrs),
        }
    )
    columns = {"business_id": F.col("business_id"), **business_feature_columns()}
    return _with_status(typed, _json_rejection_reason("business_id"), columns)


def _parse_pairs(lines: DataFrame, stars_required: bool) -> DataFrame:
    fields = F.split(F.btrim("raw_line", F.lit(" \t\r\n")), ",", 4)
    typed = lines.withColumn("fields", fields).withColumns(
        {
            "user_id": F.nullif(F.get("fields", 0), F.lit("")),
            "business_id": F.nullif(F.get("fields", 1), F.lit("")),
            "stars": parse_decimal(F.get("fields", 2)),
        }
    )
    rejection_reason = F.when(_is_header(lines), "header").when(
        F.isnull("user_id") | F.isnull("business_id"), "missing_id"
    )
    if stars_required:
        rejection_reason = rejection_reason.when(F.isnull("stars"), "bad_stars")
    columns = {name: F.col(name) for name in ("user_id", "business_id", "stars")}
    return _with_status(typed, rejection_reason, columns)


def _is_header(lines: DataFrame) -> Column:
    """Check whether a line equals the first line. Always false for streams, which have none."""
    if lines.isStreaming:
        return F.lit(False)
    return (
        F.col("raw_line") == lines.orderBy("seq").limit(1).select("raw_line").scalar()
    )


def _parse_user_numeric_fields(
    lines: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Parse JSON records with a ``user_id``; each of ``keys`` must be a number or explicit null."""
    values = [F.col(f"record.{key}") for key in keys]
    has_bad_field = F.exists(
        F.array(*values),
        lambda value: json_fields.json_number(value).isNull()
        & ~F.is_variant_null(value),
    )
    columns = {
        "user_id": F.col("user_id"),
        **{prefix + key: value.try_cast("double") for key, value in zip(keys, values)},
    }
    rejection_reason = _json_rejection_reason("user_id").when(
        has_bad_field, "bad_field"
    )
    return _with_status(
        _parse_json_records(lines, "user_id", keys), rejection_reason, columns
    )


def _parse_json_records(
    lines: DataFrame, id_key: str, keys: Sequence[str]
) -> DataFrame:
    record = json_fields.sole_object(F.col("raw_line"), [id_key, *keys])
    records = lines.withColumn("record", record)
    return records.withColumn(
        id_key, json_fields.json_string(F.col(f"record.{id_key}"))
    )


def _json_rejection_reason(id_key: str) -> Column:
    return F.when(F.isnull("record"), "malformed").when(F.isnull(id_key), "missing_id")


def _with_status(
    df: DataFrame, rejection_reason: Column, columns: dict[str, Column]
) -> DataFrame:
    is_ok = F.col("status") == STATUS_OK
    result = F.struct(
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in columns.items()),
        F.when(~is_ok, F.col("raw_line")).alias("raw_line"),
    )
    # The inline generator blocks predicate pushdown, which would reparse the line for every field.
    return df.withColumn("status", rejection_reason.otherwise(STATUS_OK)).select(
        "seq", F.inline(F.array(result))
    )
