-- AUROC and focal loss of each fingerprint bit in each run.
WITH entries AS (
    SELECT
        * EXCLUDE (targets, probs),
        (generate_subscripts(targets, 1) - 1)::INT AS place,
        unnest(targets) AS label,
        unnest(probs)::DOUBLE AS prob
    FROM epoch_outputs
    WHERE phase = 'fps'
),
cells AS (
    SELECT * FROM entries WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1
),
losses AS (
    SELECT
        *,
        if(label = 1, prob, 1 - prob) AS pt,
        least(100, -ln(greatest(pt, 1e-300))) AS plain,
        0.25 * pow(1 - pt, 2) * plain AS focal
    FROM cells
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM cells
    WINDOW by_score AS (PARTITION BY run_id, place ORDER BY prob)
),
ranking AS (
    SELECT
        run_id, place,
        count(*) AS n,
        count(*) FILTER (label = 1) AS pos,
        (sum(label * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc
    FROM ranked
    GROUP BY run_id, place
)
SELECT run_id, place AS bit_no, n AS n_cells, pos AS n_set, auroc, focal_loss
FROM ranking
JOIN (SELECT run_id, place, avg(focal) AS focal_loss FROM losses GROUP BY ALL) USING (run_id, place)
