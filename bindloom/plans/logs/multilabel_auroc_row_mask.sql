-- AUROC per label over the samples with three usable cells.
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
complete AS (
    SELECT * FROM cells QUALIFY count(*) OVER (PARTITION BY sample_id) = 3
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM complete
    WINDOW by_score AS (PARTITION BY place ORDER BY prob)
),
ranking AS (
    SELECT
        place,
        count(*) AS n,
        count(*) FILTER (label = 1) AS pos,
        (sum(label * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc
    FROM ranked
    GROUP BY place
)
SELECT
    label_no,
    coalesce(n, 0) AS n_samples,
    coalesce(pos, 0) AS n_positive,
    auroc,
    avg(auroc) OVER () AS macro_auroc
FROM unnest([0, 1, 2]) AS label_nos (label_no) LEFT JOIN ranking ON place = label_no
