"""Reference DuckDB SQL for the queries with fully specified results. Not designed to scale."""

_WORDS = r"""
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest([
            coalesce(array_to_string(words[i:i + 4], ' '), '')
            FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
        FROM ({_WORDS}))
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8e0
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.doc_id, links.other FROM reachable AS r JOIN links ON links.doc_id = r.other
)
SELECT doc_id, class_id, n_links, count(*) OVER (PARTITION BY class_id) AS class_size
FROM (SELECT doc_id, min(other) AS class_id FROM reachable GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

REPEAT_REMOVALS = f"""
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 19], ' ')
                   FOR i IN generate_series(1, len(words) - 19)]) AS passage
    FROM ({_WORDS})
), judged AS (
    SELECT *, passage IS NOT NULL
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM placed
), covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

DUPLICATE_REMOVALS = """
WITH placed AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 199] AS string
    FROM (
        SELECT doc_id, encode(text) AS bytes, unnest(generate_series(1, strlen(text))) AS place
        FROM documents)
), judged AS (
    SELECT doc_id, place, byte,
           octet_length(string) = 200 AND count(*) OVER (PARTITION BY string) > 1 AS is_duplicate
    FROM placed
), covered AS (
    SELECT *,
           bool_or(is_duplicate) OVER (in_text ROWS 199 PRECEDING) AS removed,
           bool_or(is_duplicate) OVER (in_text ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING)
               AS follows_removed
    FROM judged
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
