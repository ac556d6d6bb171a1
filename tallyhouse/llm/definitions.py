"""Reference SQL (DuckDB dialect) for the corpus reports that have an exact definition.

The queries read a ``documents`` view and are not built to scale. Tests use them to verify the jobs.
"""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reachable (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""

PASSAGE_REMOVALS = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        unnest([array_to_string(words[i:i + 49], ' ') FOR i IN range(1, len(words) - 48)]) AS phrase
    FROM worded
), judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM placed
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
