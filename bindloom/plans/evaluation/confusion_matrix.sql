-- Right and wrong calls above 0.5, per protein and overall.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
grouped AS (
    SELECT protein_name, binds, prob FROM scored WHERE protein_name IS NOT NULL
    UNION ALL
    SELECT NULL, binds, prob FROM scored
)
SELECT
    protein_name,
    count(*) FILTER (binds = 0 AND prob <= 0.5) AS tn,
    count(*) FILTER (binds = 0 AND prob > 0.5) AS fp,
    count(*) FILTER (binds = 1 AND prob <= 0.5) AS fn,
    count(*) FILTER (binds = 1 AND prob > 0.5) AS tp
FROM grouped
GROUP BY protein_name
