-- Each batch's mean over samples of their weighted focal terms.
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
        sum(1 - label) OVER (PARTITION BY batch_id, place) AS f0,
        sum(label) OVER (PARTITION BY batch_id, place) AS f1,
        (f0 + f1) / ((sqrt(f0) + sqrt(f1)) * sqrt(if(label = 1, f1, f0))) AS weight,
        least(greatest(prob, 1e-7), 1 - 1e-7) AS clipped,
        if(label = 1, clipped, 1 - clipped) AS pt,
        -pow(1 - pt, 2) * ln(pt) AS term
    FROM entries
    WHERE label IN (0, 1)
    QUALIFY prob BETWEEN 0 AND 1
),
samples AS (
    SELECT sample_id, sum(weight * term) / sum(weight) AS loss FROM cells GROUP BY sample_id
)
SELECT batch_id, count(loss) AS n_samples, avg(loss) AS loss
FROM label_scores LEFT JOIN samples USING (sample_id)
GROUP BY batch_id
