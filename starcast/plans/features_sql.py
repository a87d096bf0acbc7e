"""DuckDB reference queries for the feature jobs."""

from starcast.plans.loading_sql import (
    BUSINESS_LINES,
    RATING_LINES,
    REVIEW_LINES,
    USER_LINES,
    price_range_sql,
)
from starcast.plans.profiles_sql import (
    HAS_IDS,
    LABELLED_REQUESTS,
    REQUESTED_PAIRS,
    VALID_RATINGS,
)
from starcast.schema import (
    BUSINESS_FIELDS,
    FEATURES,
    FLAG_ATTRIBUTES,
    PRICE_ATTRIBUTE,
    REVIEW_FIELDS,
    USER_FIELDS,
)


def latest_rows_sql(source: str, key: str) -> str:
    """Return SQL that selects the row with the highest ``seq`` for each non-null key."""
    return f"""
SELECT * FROM {source} WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1
"""


USER_FEATURE_TABLE = f"""
SELECT user_id, {", ".join(f"{name}::DOUBLE AS u_{name}" for name in USER_FIELDS)}
FROM ({latest_rows_sql("user_profiles", "user_id")})
"""

REVIEW_FEATURE_TABLE = f"""
SELECT user_id, {", ".join(f"{name}::DOUBLE AS r_{name}" for name in REVIEW_FIELDS)}
FROM ({latest_rows_sql("reviews", "user_id")})
"""

_BUSINESS_COLUMNS = (
    *(
        f"if(isfinite({name}::DOUBLE), {name}, 0)::DOUBLE AS b_{name}"
        for name in BUSINESS_FIELDS
    ),
    price_range_sql(f"attributes['{PRICE_ATTRIBUTE}']") + "::DOUBLE AS b_price_range",
    *(
        f"if(attributes['{key}'] = 'True', 1, 0)::DOUBLE AS {name}"
        for key, name in FLAG_ATTRIBUTES.items()
    ),
)
BUSINESS_FEATURE_TABLE = f"""
SELECT business_id, {", ".join(_BUSINESS_COLUMNS)} FROM ({latest_rows_sql("businesses", "business_id")})
"""

_FEATURE_JOINS = f"""
LEFT JOIN ({USER_FEATURE_TABLE}) USING (user_id)
LEFT JOIN ({BUSINESS_FEATURE_TABLE}) USING (business_id)
LEFT JOIN ({REVIEW_FEATURE_TABLE}) USING (user_id)
"""

TRAINING_TABLE = f"""
SELECT seq, user_id, business_id, {", ".join(FEATURES)}, stars AS label
FROM ({VALID_RATINGS}) {_FEATURE_JOINS}
"""

_MEAN_COLUMNS = (
    f"coalesce(avg({name}) FILTER (isfinite({name})), 0) AS {name}" for name in FEATURES
)
_IMPUTED_COLUMNS = (
    f"if(isfinite(r.{name}), r.{name}, means.{name}) AS {name}" for name in FEATURES
)
IMPUTED_REQUEST_TABLE = f"""
WITH means AS (SELECT {", ".join(_MEAN_COLUMNS)} FROM ({TRAINING_TABLE}))
SELECT user_id, business_id, {", ".join(_IMPUTED_COLUMNS)}
FROM (SELECT * FROM ({REQUESTED_PAIRS}) {_FEATURE_JOINS}) r, means
"""

COVERAGE_GAPS = f"""
SELECT * FROM (
    SELECT p.*,
           EXISTS (FROM user_profiles s WHERE s.user_id = p.user_id) AS has_user,
           EXISTS (FROM businesses s WHERE s.business_id = p.business_id) AS has_business,
           EXISTS (FROM reviews s WHERE s.user_id = p.user_id) AS has_review
    FROM (SELECT 'ratings' AS source_table, user_id, business_id FROM ratings
          UNION SELECT 'rating_requests', user_id, business_id FROM rating_requests) p
    WHERE {HAS_IDS}
) WHERE NOT (has_user AND has_business AND has_review)
"""

LABEL_LEAKAGE = f"""
SELECT source_table, coalesce(p.business_id = r.business_id, false) AS same_business,
       count(*) AS n_rows, count(*) FILTER (p.stars = r.stars) AS n_equal
FROM (SELECT 'ratings' AS source_table, user_id, business_id, stars FROM ({VALID_RATINGS})
      UNION ALL SELECT 'rating_requests', user_id, business_id, stars FROM ({LABELLED_REQUESTS})) p
LEFT JOIN ({latest_rows_sql("reviews", "user_id")}) r USING (user_id)
GROUP BY 1, 2
"""

LEAK_FREE_REVIEWS = f"""
SELECT dataset, p.user_id, p.business_id,
       coalesce(l.business_id = p.business_id, false) AS is_leaked,
       r.seq AS review_seq, {", ".join(f"r.{name}::DOUBLE AS r_{name}" for name in REVIEW_FIELDS)}
FROM (SELECT 'train' AS dataset, user_id, business_id FROM ({VALID_RATINGS})
      UNION SELECT 'request', * FROM ({REQUESTED_PAIRS})) p
LEFT JOIN ({latest_rows_sql("reviews", "user_id")}) l ON l.user_id = p.user_id
LEFT JOIN reviews r ON r.user_id = p.user_id AND r.business_id IS DISTINCT FROM p.business_id
QUALIFY row_number() OVER (PARTITION BY dataset, p.user_id, p.business_id ORDER BY r.seq DESC) = 1
"""

PRIOR_MEANS = f"""
SELECT dataset, seq, user_id, business_id,
       count(stars) OVER u AS user_count, coalesce(avg(stars) OVER u, 3.5) AS user_mean,
       count(stars) OVER b AS business_count, coalesce(avg(stars) OVER b, 3.5) AS business_mean
FROM (SELECT 'train' AS dataset, seq, user_id, business_id, stars FROM ({VALID_RATINGS})
      UNION ALL SELECT 'request', -1, *, NULL FROM ({REQUESTED_PAIRS}))
WINDOW u AS (PARTITION BY user_id ORDER BY dataset DESC, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       b AS (PARTITION BY business_id ORDER BY dataset DESC, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def _latest_valid_rows_sql(parsed_sql: str, key: str) -> str:
    return latest_rows_sql(f"(FROM ({parsed_sql}) WHERE status = 'ok')", key)


_DELIVERED_TABLE = f"""
SELECT {", ".join(FEATURES)} FROM (FROM ({RATING_LINES}) WHERE status = 'ok')
LEFT JOIN ({_latest_valid_rows_sql(USER_LINES, "user_id")}) USING (user_id)
LEFT JOIN ({_latest_valid_rows_sql(BUSINESS_LINES, "business_id")}) USING (business_id)
LEFT JOIN ({_latest_valid_rows_sql(REVIEW_LINES, "user_id")}) USING (user_id)
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT is_new, unnest({list(FEATURES)}) AS feature, unnest([{", ".join(FEATURES)}]) AS x
    FROM (SELECT false AS is_new, {", ".join(FEATURES)} FROM ({TRAINING_TABLE})
          UNION ALL SELECT true, * FROM ({_DELIVERED_TABLE}))
), tallies AS (
    SELECT feature, if(isfinite(x), x, NULL) AS x, count(*) FILTER (NOT is_new) AS n_old,
           count(*) FILTER (is_new) AS n_new
    FROM cells GROUP BY 1, 2
), gaps AS (
    SELECT feature, abs(sum(n_old) OVER so_far / nullif(sum(n_old) OVER whole, 0)
                        - sum(n_new) OVER so_far / nullif(sum(n_new) OVER whole, 0)) AS gap
    FROM tallies WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY x)
)
SELECT feature,
       coalesce(sum(n_old) FILTER (x IS NOT NULL), 0)::BIGINT AS n_stored,
       coalesce(sum(n_old) FILTER (x IS NULL), 0)::BIGINT AS n_stored_missing,
       coalesce(sum(n_new) FILTER (x IS NOT NULL), 0)::BIGINT AS n_delivered,
       coalesce(sum(n_new) FILTER (x IS NULL), 0)::BIGINT AS n_delivered_missing,
       (SELECT max(gap) FROM gaps WHERE gaps.feature = listed.feature) AS max_gap
FROM (SELECT unnest({list(FEATURES)}) AS feature) listed LEFT JOIN tallies USING (feature)
GROUP BY feature
"""
