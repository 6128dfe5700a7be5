-- The metric record. AUROC comes from the rank sum of the binders.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
grouped AS (
    SELECT protein_name, binds, prob FROM scored WHERE protein_name IS NOT NULL
    UNION ALL
    SELECT NULL, binds, prob FROM scored
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        avg(binds) OVER (PARTITION BY protein_name ORDER BY prob DESC) AS prec
    FROM grouped
    WINDOW by_score AS (PARTITION BY protein_name ORDER BY prob)
),
ranking AS (
    SELECT
        protein_name,
        count(*) AS n,
        count(*) FILTER (binds = 1) AS pos,
        (sum(binds * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc,
        coalesce(avg(prec) FILTER (binds = 1), 0) AS auprc
    FROM ranked
    GROUP BY protein_name
),
calls AS (
    SELECT
        protein_name AS protein,
        count(*) FILTER (binds = 0 AND prob <= 0.5) AS tn,
        count(*) FILTER (binds = 0 AND prob > 0.5) AS fp,
        count(*) FILTER (binds = 1 AND prob <= 0.5) AS fn,
        count(*) FILTER (binds = 1 AND prob > 0.5) AS tp
    FROM grouped
    GROUP BY protein_name
),
metrics AS (
    SELECT
        protein,
        auroc AS "AUROC",
        auprc AS "AUPRC",
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS "F1",
        coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(
            (tp * tn - fp * fn)
            / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0),
            0
        ) AS "MCC",
        n::DOUBLE AS sample_size,
        pos / n AS positive_ratio,
        1 - pos / n AS negative_ratio
    FROM ranking JOIN calls ON protein IS NOT DISTINCT FROM protein_name
)
SELECT concat_ws('_', '__TEST', name, protein) AS metric, metric_value
FROM metrics UNPIVOT INCLUDE NULLS (metric_value FOR name IN (COLUMNS(* EXCLUDE protein)))
