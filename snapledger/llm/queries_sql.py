"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SUBSTRING_DEDUP = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER following AS passage FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER following = 13
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

LINE_DEDUP = """
WITH texts AS (SELECT doc_id, text, string_split(nullif(text, ''), chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))) OVER following AS content
    FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(content) = 3 AND content <> ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
),
covered AS (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, n_lines - coalesce(n, 0) AS n_removed,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM texts LEFT JOIN kept USING (doc_id)
"""

JACCARD_JOIN = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER following AS shingle FROM placed
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER following = 5 OR place = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
),
reach AS (SELECT doc_id, doc_id AS one FROM texts UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, n AS n_shingles, (SELECT min(one) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

EMBEDDING_SEARCH = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

FILL_IN_MIDDLE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           sha256('7:' || doc_id) AS lots
    FROM documents
),
drawn AS (SELECT *, [('0x' || substr(lots, 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h FROM texts),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           coalesce(array_to_string(lines[1 : low], ''), '') AS head,
           coalesce(array_to_string(lines[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(lines[high + 1 : n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""


def _assignment_cte(step: int) -> str:
    return f"""
members_{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
    FROM components JOIN centroids_{step} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),
centroids_{step + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce(mean, centre) AS centre FROM centroids_{step} LEFT JOIN (
        SELECT cluster, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM members_{step} JOIN components USING (vec_id) GROUP BY ALL
    ) USING (cluster, place)
),"""


CENTROID_CLUSTERING = f"""
WITH kept AS (FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept
),
starts AS (
    SELECT vec_id, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster
    FROM kept QUALIFY cluster < 40
),
centroids_0 AS (SELECT cluster, place, x AS centre FROM starts JOIN components USING (vec_id)),
{"".join(map(_assignment_cte, range(6)))}
digests AS (SELECT cluster, sha256(string_agg(centre, ',' ORDER BY place)) AS digest FROM centroids_5 GROUP BY cluster)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, digest AS centroid_sha256
FROM members_5 JOIN digests USING (cluster)
"""
