"""DuckDB reference queries for the profile jobs."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"
VALID_RATINGS = f"SELECT * FROM ratings WHERE {HAS_IDS} AND isfinite(stars)"
LABELLED_REQUESTS = f"SELECT * FROM rating_requests WHERE {HAS_IDS} AND isfinite(stars)"
REQUESTED_PAIRS = (
    f"SELECT DISTINCT user_id, business_id FROM rating_requests WHERE {HAS_IDS}"
)

LATEST_RATINGS = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS last_seq,
       count(*) AS n_ratings
FROM ({VALID_RATINGS}) GROUP BY user_id, business_id
"""


def _means_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS n_ratings, avg(stars) AS mean_stars FROM ({VALID_RATINGS}) GROUP BY {key}
"""


BUSINESS_MEANS = _means_sql("business_id")
USER_MEANS = _means_sql("user_id")

ENTITY_MEANS = f"""
SELECT 'user' AS kind, user_id AS entity_id, n_ratings, mean_stars FROM ({USER_MEANS})
UNION ALL SELECT 'business', * FROM ({BUSINESS_MEANS})
"""

MEANS_WITH_DEFAULT = f"""
SELECT kind, entity_id, coalesce(n_ratings, 0) AS n_ratings, coalesce(mean_stars, 3.5) AS mean_stars
FROM (SELECT 'user' AS kind, user_id AS entity_id FROM user_profiles
      UNION SELECT 'business', business_id FROM businesses)
LEFT JOIN ({ENTITY_MEANS}) USING (kind, entity_id)
WHERE entity_id IS NOT NULL
"""


def _rating_lists_sql(partition_key: str, other_key: str) -> str:
    return f"""
SELECT {partition_key}, row_number() OVER (PARTITION BY {partition_key} ORDER BY seq) AS entry_no, {other_key}, stars,
       count(*) OVER (PARTITION BY {partition_key}) AS n_entries
FROM ({VALID_RATINGS})
"""


BUSINESS_RATING_LISTS = _rating_lists_sql("business_id", "user_id")
USER_RATING_LISTS = _rating_lists_sql("user_id", "business_id")

REQUEST_CASES = f"""
WITH rated AS ({VALID_RATINGS}), asked AS (
    SELECT user_id, business_id, count(*) AS n_requests,
           user_id IN (SELECT user_id FROM rated) AS user_known,
           business_id IN (SELECT business_id FROM rated) AS business_known
    FROM rating_requests WHERE {HAS_IDS} GROUP BY user_id, business_id
)
SELECT user_id, business_id,
       if(user_known, if(business_known, 'both_known', 'new_business'),
                      if(business_known, 'new_user', 'both_new')) AS request_case,
       EXISTS (FROM rated r WHERE r.user_id = a.user_id AND r.business_id = a.business_id)
           AS already_rated,
       n_requests
FROM asked a
"""

ID_DICTIONARY = """
WITH mentions(kind, entity_id, is_rating) AS (
    SELECT 'user', user_id, true FROM ratings
    UNION SELECT 'business', business_id, true FROM ratings
    UNION SELECT 'user', user_id, false FROM rating_requests
    UNION SELECT 'business', business_id, false FROM rating_requests
)
SELECT kind, entity_id, row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1 AS idx,
       bool_or(is_rating) AS in_ratings, bool_or(NOT is_rating) AS in_requests
FROM mentions WHERE entity_id IS NOT NULL GROUP BY kind, entity_id
"""

ENCODED_RATINGS = f"""
WITH numbers AS ({ID_DICTIONARY})
SELECT seq, u.idx AS user_idx, b.idx AS business_idx, stars
FROM ({VALID_RATINGS})
JOIN numbers u ON u.kind = 'user' AND u.entity_id = user_id
JOIN numbers b ON b.kind = 'business' AND b.entity_id = business_id
"""
