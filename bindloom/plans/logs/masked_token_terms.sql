-- Every hidden token with the best guess and its focal term.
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
)
SELECT
    sample_id,
    place AS pos,
    target_id,
    [(token_id = target_id)::TINYINT FOR token_id IN range(44)] AS one_hot,
    (list_position(chances, list_max(chances)) - 1)::INT AS predicted_id,
    target_prob,
    focal_term
FROM hidden
