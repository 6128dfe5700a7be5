-- One-against-rest AUROC of every token id.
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
    SELECT *
    FROM positions
    WHERE target_id BETWEEN 0 AND 43
        AND len(chances) = 44
        AND len([p FOR p IN chances IF NOT isnan(p)]) = 44
),
cells AS (
    SELECT token_id, (token_id = target_id)::INT AS label, chances[token_id + 1] AS prob
    FROM hidden, range(44) AS ids (token_id)
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM cells
    WINDOW by_score AS (PARTITION BY token_id ORDER BY prob)
),
ranking AS (
    SELECT
        token_id,
        count(*) AS n,
        count(*) FILTER (label = 1) AS pos,
        (sum(label * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc
    FROM ranked
    GROUP BY token_id
)
SELECT
    token_id::INT AS token_id,
    coalesce(pos, 0) AS n_targets,
    auroc,
    avg(auroc) OVER () AS macro_auroc
FROM range(44) AS ids (token_id) LEFT JOIN ranking USING (token_id)
