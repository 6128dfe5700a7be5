-- Each batch's token frequencies and inverse-root weights.
WITH counts AS (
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
SELECT * FROM weights
