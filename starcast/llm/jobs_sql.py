"""DuckDB SQL equivalents of three corpus jobs. The input tables must have unique ids."""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), filled AS (
    SELECT *, lead(bare) OVER w AS next_bare, lead(no) OVER w AS next_no
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines) WHERE bare != ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY no)
), gone AS (
    (SELECT doc_id, no FROM filled
     QUALIFY row_number() OVER (PARTITION BY bare ORDER BY doc_id, no) > 1)
    UNION SELECT doc_id, unnest(generate_series(no, next_no))
    FROM (FROM filled WHERE next_no IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY bare, next_bare ORDER BY doc_id, no) > 1)
), marked AS (
    SELECT lines.*, gone.no IS NOT NULL AS is_gone,
           lag(gone.no) OVER (PARTITION BY doc_id ORDER BY lines.no) IS NULL AS follows_kept
    FROM lines LEFT JOIN gone USING (doc_id, no)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY no) FILTER (NOT is_gone), left(text, 0)) AS text,
       count(no) AS n_lines, count(*) FILTER (is_gone) AS n_removed,
       count(*) FILTER (is_gone AND follows_kept) AS n_runs
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id, left(text, 0)
"""

_WORDS_SQL = r"""
regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
patterns AS (
    SELECT item_id, words[pos : pos + 9] AS pattern
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS pos FROM items)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, pos,
           list(word) OVER (PARTITION BY doc_id ORDER BY pos
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM docs)
), hits AS (
    SELECT doc_id, item_id, unnest(range(pos, pos + size)) AS hit
    FROM (FROM places, (SELECT DISTINCT len(pattern) AS size FROM patterns))
    JOIN patterns ON ahead[1 : size] = pattern AND size = len(pattern)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

BEST_MATCHES = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN]+')) AS term FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM words GROUP BY doc_id, term
), corpus AS (
    SELECT count(*) AS n_docs, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents
), scored AS (
    SELECT q.doc_id AS query_id, d.doc_id,
           sum(ceil(2 ** 32 * ln(1 + (n_docs - d.df + 0.5) / (d.df + 0.5)) * 2.2 * d.tf
                    / (d.tf + 1.2 * (0.25 + 0.75 * d.length / mean_length)))) / 2 ** 32 AS score
    FROM postings q JOIN postings d USING (term), corpus WHERE q.doc_id % 50 = 0 GROUP BY 1, 2
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INTEGER AS rank_no,
       doc_id, score
FROM scored QUALIFY rank_no <= 10
"""
