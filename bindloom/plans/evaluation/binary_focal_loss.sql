-- Mean log loss and focal loss, per protein and overall.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
grouped AS (
    SELECT protein_name, binds, prob FROM scored WHERE protein_name IS NOT NULL
    UNION ALL
    SELECT NULL, binds, prob FROM scored
),
losses AS (
    SELECT
        *,
        if(binds = 1, prob, 1 - prob) AS pt,
        least(100, -ln(greatest(pt, 1e-300))) AS plain,
        0.25 * pow(1 - pt, 2) * plain AS focal
    FROM grouped
)
SELECT protein_name, count(*) AS sample_size, avg(plain) AS log_loss, avg(focal) AS focal_loss
FROM losses
GROUP BY protein_name
