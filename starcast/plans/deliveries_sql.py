"""DuckDB reference queries for the first run of each delivery job, using full recomputation."""

from starcast.plans import features_sql, loading_sql
from starcast.plans.collaborative_sql import PEARSON_PAIRS, pearson_pairs_sql
from starcast.plans.profiles_sql import ID_DICTIONARY, LATEST_RATINGS
from starcast.plans.similarity_sql import SIMILAR_PAIRS, similar_pairs


def _valid_rows_sql(parsed_sql: str) -> str:
    return f"(SELECT * EXCLUDE (status) FROM ({parsed_sql}) WHERE status = 'ok')"


def _latest_delivered_sql(parsed_sql: str, key: str) -> str:
    return f"SELECT * EXCLUDE (seq) FROM ({features_sql.latest_rows_sql(_valid_rows_sql(parsed_sql), key)})"


def _upsert_users_sql(parsed_sql: str, stored_sql: str, source_col: str) -> str:
    return f"""
WITH delivered AS ({_latest_delivered_sql(parsed_sql, "user_id")})
SELECT *, 'delivery' AS {source_col} FROM delivered
UNION ALL SELECT *, 'stored' FROM ({stored_sql}) ANTI JOIN delivered USING (user_id)
"""


_DELIVERED_RATINGS = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars
FROM {_valid_rows_sql(loading_sql.RATING_LINES)} GROUP BY user_id, business_id
"""

MERGED_RATINGS = f"""
SELECT user_id, business_id, coalesce(d.stars, s.stars) AS stars,
       CASE WHEN s.stars IS NULL THEN 'inserted' WHEN d.stars != s.stars THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({LATEST_RATINGS}) s FULL JOIN ({_DELIVERED_RATINGS}) d USING (user_id, business_id)
"""

MERGED_BUSINESSES = f"""
WITH kept AS ({features_sql.BUSINESS_FEATURE_TABLE}),
delivered AS ({_latest_delivered_sql(loading_sql.BUSINESS_LINES, "business_id")})
SELECT business_id,
       if(business_id IN (SELECT business_id FROM kept), 'replaced', 'inserted') AS outcome,
       * EXCLUDE (business_id)
FROM delivered
UNION ALL
SELECT business_id, 'kept', * EXCLUDE (business_id)
FROM kept ANTI JOIN delivered USING (business_id)
"""

MERGED_USERS = f"""
SELECT user_id, coalesce(profile_source, 'none') AS profile_source,
       coalesce(review_source, 'none') AS review_source,
       * EXCLUDE (user_id, profile_source, review_source)
FROM ({_upsert_users_sql(loading_sql.USER_LINES, features_sql.USER_FEATURE_TABLE, "profile_source")})
FULL JOIN ({_upsert_users_sql(loading_sql.REVIEW_LINES, features_sql.REVIEW_FEATURE_TABLE, "review_source")})
    USING (user_id)
"""

EXTENDED_DICTIONARY = f"""
WITH known AS ({ID_DICTIONARY}), pairs AS (
    FROM {_valid_rows_sql(loading_sql.RATING_LINES)} UNION ALL FROM {_valid_rows_sql(loading_sql.REQUEST_LINES)}
), fresh(kind, entity_id) AS (
    (SELECT 'user', user_id FROM pairs UNION SELECT 'business', business_id FROM pairs)
    EXCEPT SELECT kind, entity_id FROM known
)
SELECT kind, entity_id, false AS is_new, idx AS old_idx, idx FROM known
UNION ALL
SELECT kind, entity_id, true, NULL,
       (SELECT count(*) FROM known WHERE known.kind = fresh.kind)
           + row_number() OVER (PARTITION BY kind ORDER BY entity_id) - 1
FROM fresh
"""

CHANGED_CORRELATIONS = f"""
WITH touched AS (SELECT business_id FROM ({_DELIVERED_RATINGS}))
SELECT business_id_1, business_id_2, n.n_common, o.pearson AS old_pearson, n.pearson
FROM ({pearson_pairs_sql(MERGED_RATINGS)}) n
LEFT JOIN ({PEARSON_PAIRS}) o USING (business_id_1, business_id_2)
WHERE business_id_1 IN (FROM touched) OR business_id_2 IN (FROM touched)
"""

_ALL_RATED_PAIRS = f"""(
SELECT user_id, business_id FROM ratings
UNION ALL SELECT user_id, business_id FROM ({_DELIVERED_RATINGS})
)"""

CHANGED_SIMILAR_PAIRS = f"""
SELECT business_id_1, business_id_2, o.similarity AS old_similarity, n.similarity AS new_similarity,
       CASE WHEN o.similarity IS NULL THEN 'added' WHEN n.similarity IS NULL THEN 'removed'
            ELSE 'kept' END AS outcome
FROM ({SIMILAR_PAIRS}) o
FULL JOIN ({similar_pairs(_ALL_RATED_PAIRS)}) n USING (business_id_1, business_id_2)
"""
