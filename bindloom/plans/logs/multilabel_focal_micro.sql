-- Each batch's weighted mean of all its focal terms.
WITH entries AS (
    SELECT
        sample_id,
        batch_id,
        generate_subscripts(binds, 1) AS place,
        unnest(binds) AS label,
        unnest(probs)::DOUBLE AS prob
    FROM label_scores
),
cells AS (
    SELECT
        *,
        1 / sqrt(count(*) OVER (PARTITION BY batch_id, label)) AS weight,
        least(greatest(prob, 1e-7), 1 - 1e-7) AS clipped,
        if(label = 1, clipped, 1 - clipped) AS pt,
        -pow(1 - pt, 2) * ln(pt) AS term
    FROM entries
    WHERE label IN (0, 1)
    QUALIFY prob BETWEEN 0 AND 1
)
SELECT batch_id, count(term) AS n_cells, sum(weight * term) / sum(weight) AS loss
FROM label_scores LEFT JOIN cells USING (sample_id, batch_id)
GROUP BY batch_id
