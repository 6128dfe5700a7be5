-- AUROC per label and pooled, over every usable cell.
WITH entries AS (
    SELECT
        * EXCLUDE (binds, probs),
        (generate_subscripts(binds, 1) - 1)::INT AS place,
        unnest(binds) AS label,
        unnest(probs)::DOUBLE AS prob
    FROM label_scores
),
cells AS (
    SELECT * FROM entries WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1
),
grouped AS (
    SELECT unnest([place, -1]) AS label_no, label, prob FROM cells
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM grouped
    WINDOW by_score AS (PARTITION BY label_no ORDER BY prob)
),
ranking AS (
    SELECT
        label_no,
        count(*) AS n,
        count(*) FILTER (label = 1) AS pos,
        (sum(label * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc
    FROM ranked
    GROUP BY label_no
)
SELECT label_no, coalesce(n, 0) AS n_cells, coalesce(pos, 0) AS n_positive, auroc
FROM unnest([0, 1, 2, -1]) AS label_nos (label_no) LEFT JOIN ranking USING (label_no)
