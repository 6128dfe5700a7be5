-- AUROC over all cells of each run, phase and epoch.
WITH entries AS (
    SELECT
        * EXCLUDE (targets, probs),
        (generate_subscripts(targets, 1) - 1)::INT AS place,
        unnest(targets) AS label,
        unnest(probs)::DOUBLE AS prob
    FROM epoch_outputs
),
cells AS (
    SELECT * FROM entries WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM cells
    WINDOW by_score AS (PARTITION BY run_id, phase, epoch_no ORDER BY prob)
),
ranking AS (
    SELECT
        run_id, phase, epoch_no,
        count(*) AS n,
        count(*) FILTER (label = 1) AS pos,
        (sum(label * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc
    FROM ranked
    GROUP BY run_id, phase, epoch_no
)
SELECT run_id, phase, epoch_no, n AS n_cells, pos AS n_positive, auroc
FROM ranking
