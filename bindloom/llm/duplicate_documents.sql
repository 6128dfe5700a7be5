-- Classes of near copies by their definition: every pair that shares a word pair is measured.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, CASE
        WHEN len(words) < 2 THEN words
        ELSE list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)])
    END AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
        AND 100 * least(one.size, other.size) >= 80 * greatest(one.size, other.size)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reachable (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id) WHERE origin < partner
),
components AS (SELECT doc_id, min(origin) AS component_id FROM reachable GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
