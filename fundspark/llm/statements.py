"""DuckDB reference SQL for five corpus queries, used to compute expected results in tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(w) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2)
    JOIN sizes x ON x.doc_id = one
    JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10
                  AS dropped
    FROM lines
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
           count(*) OVER (PARTITION BY source) AS host_size
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
           unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, len(w) - 1)]) AS words
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
         range(3) steps(step)
    GROUP BY doc_id
),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                 '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT doc_id, source, host_size, unnest(string_split(body, chr(10))) AS line FROM texts)
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, words) AS found_in,
           found_in > 20 OR found_in >= 5 AND 2 * found_in > host_size AS removed
    FROM lines
    WHERE len(words) > 0
),
per_text AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS repeated, count(*) FILTER (removed) AS lost,
           sum(len(words)) FILTER (removed)::BIGINT AS lost_words
    FROM judged
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g'))
               AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeated, 0) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           coalesce(lost, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN per_text USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND n_words - n_removed_words >= 15
           AND 100 * (n_words - n_removed_words) >= 30 * n_words AS kept,
       n_removed_lines, n_removed_words
FROM measured
"""

EMBEDDING_CLUSTERS = r"""
WITH RECURSIVE kept AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM kept
),
centroids(turn, cluster, centroid) AS (
    SELECT 0, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, point
    FROM points
    QUALIFY cluster < 16
    UNION ALL
    SELECT turn + 1, cluster, list(coalesce(mean, old) ORDER BY place)
    FROM (
        SELECT turn, cluster, place, centroid[place] AS old,
               floor(sum(point[place]) FILTER (wins) / count(*) FILTER (wins))::BIGINT AS mean
        FROM (
            SELECT *, 1 = row_number() OVER (
                PARTITION BY vec_id
                ORDER BY list_sum([(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)]), cluster
            ) AS wins
            FROM centroids, points
        ), range(1, 65) places(place)
        WHERE turn < 3
        GROUP BY turn, cluster, place, old
    )
    GROUP BY turn, cluster
),
assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)])::BIGINT AS distance
    FROM centroids, points
    WHERE turn = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""

ARCHIVED_PAGES = r"""
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + (('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) % 32]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = first, 'response', 'revisit') AS record_type,
       nullif(first, page_id) AS refers_to
FROM payloads
"""
