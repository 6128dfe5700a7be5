-- Classes of near-duplicate vectors by their definition: every pair of one length is measured.
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector, len(embedding) AS length
    FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
        AND len([value FOR value IN embedding IF value <> 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other USING (length)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.95
),
reachable (vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (vec_id) WHERE origin < partner
),
components AS (SELECT vec_id, min(origin) AS component_id FROM reachable GROUP BY vec_id)
SELECT vec_id, count(partner) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links USING (vec_id)
GROUP BY vec_id, component_id
