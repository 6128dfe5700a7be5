-- Each batch's weighted focal loss over its hidden tokens.
WITH positions AS (
    SELECT
        sample_id,
        batch_id,
        (generate_subscripts(targets, 1) - 1)::INT AS place,
        unnest(targets) AS target_id,
        unnest(probs)::DOUBLE[] AS chances
    FROM token_scores
),
hidden AS (
    SELECT
        *,
        least(greatest(chances[target_id + 1], 1e-7), 1 - 1e-7) AS target_prob,
        -pow(1 - target_prob, 2) * ln(target_prob) AS focal_term
    FROM positions
    WHERE target_id BETWEEN 0 AND 43
        AND len(chances) = 44
        AND len([p FOR p IN chances IF NOT isnan(p)]) = 44
),
counts AS (
    SELECT batch_id, token_id, count(*) AS n
    FROM (SELECT batch_id, unnest(token_ids) AS token_id FROM token_scores)
    GROUP BY ALL
),
weights AS (
    SELECT
        batch_id,
        token_id,
        coalesce(n, 0) AS freq,
        if(n IS NULL OR token_id < 2, 0, 1 / sqrt(n)) AS weight
    FROM (SELECT DISTINCT batch_id, unnest(range(44))::INT AS token_id FROM token_scores)
    LEFT JOIN counts USING (batch_id, token_id)
)
SELECT
    weights.batch_id,
    count(focal_term) AS n_hidden,
    sum(weight * focal_term) / nullif(sum(weight) FILTER (focal_term IS NOT NULL), 0) AS loss
FROM weights LEFT JOIN hidden ON hidden.batch_id = weights.batch_id AND target_id = token_id
GROUP BY weights.batch_id
