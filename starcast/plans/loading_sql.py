"""DuckDB reference queries for the loading jobs."""

from collections.abc import Sequence

from starcast.schema import (
    BUSINESS_FIELDS,
    FLAG_ATTRIBUTES,
    PRICE_ATTRIBUTE,
    REVIEW_FIELDS,
    USER_FIELDS,
)

_NUMBER_TYPES = "'BIGINT', 'UBIGINT', 'DOUBLE'"


def _parse_csv_sql(table: str, stars_required: bool) -> str:
    return rf"""
WITH cut AS (
    SELECT seq, raw_line = first(raw_line) OVER (ORDER BY seq) AS is_header,
           string_split(trim(raw_line, ' ' || chr(9) || chr(10) || chr(13)), ',') AS f
    FROM {table}
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(f[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS x
    FROM cut
), judged AS (
    SELECT *, CASE WHEN is_header THEN 'header'
                   WHEN coalesce(f[1], '') = '' OR coalesce(f[2], '') = '' THEN 'missing_id'
                   WHEN x IS NULL AND {stars_required} THEN 'bad_stars' ELSE 'ok' END AS status
    FROM typed
)
SELECT seq, status, if(status = 'ok', f[1], NULL) AS user_id,
       if(status = 'ok', f[2], NULL) AS business_id, if(status = 'ok', x, NULL) AS stars
FROM judged
"""


def _parse_json_sql(
    table: str, key: str, required_fields: Sequence[str], column_exprs: dict[str, str]
) -> str:
    fields_valid = " AND ".join(
        f"coalesce(json_type(j, '$.{name}') IN ({_NUMBER_TYPES}, 'NULL'), false)"
        for name in required_fields
    )
    columns = ", ".join(
        f"if(status = 'ok', {expr}, NULL)::DOUBLE AS {name}"
        for name, expr in column_exprs.items()
    )
    return f"""
WITH parsed AS (
    SELECT seq, if(json_valid(raw_line), raw_line, 'null')::JSON AS j FROM {table}
), judged AS (
    SELECT *, CASE WHEN json_type(j) != 'OBJECT' THEN 'malformed'
                   WHEN json_type(j, '$.{key}') IS DISTINCT FROM 'VARCHAR' THEN 'missing_id'
                   WHEN NOT ({fields_valid or "true"}) THEN 'bad_field' ELSE 'ok' END AS status
    FROM parsed
)
SELECT seq, status, if(status = 'ok', j ->> '$.{key}', NULL) AS {key}, {columns} FROM judged
"""


def _json_number_sql(key: str, default: str = "NULL") -> str:
    return f"if(json_type(j, '$.{key}') IN ({_NUMBER_TYPES}), (j ->> '$.{key}')::DOUBLE, {default})"


def price_range_sql(attribute_expr: str) -> str:
    """Return SQL that parses a string attribute as an integer price range, defaulting to 0."""
    is_integer = f"regexp_full_match({attribute_expr}, ' *[+-]?[0-9]+ *')"
    return f"coalesce(if({is_integer}, TRY_CAST({attribute_expr} AS INTEGER), NULL), 0)"


RATING_LINES = _parse_csv_sql("rating_lines", stars_required=True)
REQUEST_LINES = _parse_csv_sql("request_lines", stars_required=False)
USER_LINES = _parse_json_sql(
    "user_lines",
    "user_id",
    USER_FIELDS,
    {f"u_{key}": _json_number_sql(key) for key in USER_FIELDS},
)
REVIEW_LINES = _parse_json_sql(
    "review_lines",
    "user_id",
    REVIEW_FIELDS,
    {f"r_{key}": _json_number_sql(key) for key in REVIEW_FIELDS},
)
BUSINESS_LINES = _parse_json_sql(
    "business_lines",
    "business_id",
    (),
    {
        **{f"b_{key}": _json_number_sql(key, "0") for key in BUSINESS_FIELDS},
        "b_price_range": price_range_sql(f"(j ->> '$.attributes.{PRICE_ATTRIBUTE}')"),
        **{
            name: f"if((j ->> '$.attributes.{key}') = 'True', 1, 0)"
            for key, name in FLAG_ATTRIBUTES.items()
        },
    },
)


def _quality_checks_sql(
    table: str, keys: Sequence[str], value_col: str, id_cols: Sequence[str]
) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    unknown_user, unknown_business = (
        (
            f"{key} NOT IN (SELECT {key} FROM {dim_table} WHERE {key} IS NOT NULL) AND {key} IS NOT NULL"
            if key in id_cols
            else "false"
        )
        for key, dim_table in (
            ("user_id", "user_profiles"),
            ("business_id", "businesses"),
        )
    )
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows,
       count(*) FILTER (NOT ({keys_not_null})) AS n_null_key,
       count(*) FILTER ({keys_not_null})
           - count(DISTINCT [{", ".join(keys)}]) FILTER ({keys_not_null}) AS n_repeats,
       count(*) FILTER ({value_col} IS NULL OR NOT isfinite({value_col})) AS n_no_value,
       count(*) FILTER (isfinite({value_col}) AND {value_col} NOT BETWEEN 1 AND 5) AS n_off_scale,
       count(*) FILTER ({unknown_user}) AS n_unknown_user,
       count(*) FILTER ({unknown_business}) AS n_unknown_business
FROM {table}
"""


_ID_COLUMNS = ("user_id", "business_id")
INPUT_QUALITY_REPORT = "UNION ALL".join(
    (
        _quality_checks_sql("ratings", _ID_COLUMNS, "stars", _ID_COLUMNS),
        _quality_checks_sql("rating_requests", _ID_COLUMNS, "stars", _ID_COLUMNS),
        _quality_checks_sql(
            "past_scores", ("scorer", *_ID_COLUMNS), "prediction", _ID_COLUMNS
        ),
        _quality_checks_sql("user_profiles", ["user_id"], "average_stars", ["user_id"]),
        _quality_checks_sql("businesses", ["business_id"], "stars", ["business_id"]),
        _quality_checks_sql("reviews", ["review_id"], "stars", _ID_COLUMNS),
    )
)
