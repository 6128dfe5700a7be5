-- Measurements and the share of binders, per protein and overall.
WITH measurements AS (
    SELECT * FROM assay_results
    WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IN (0, 1)
)
SELECT
    protein_name,
    count(*) AS sample_size,
    count(*) FILTER (binds = 1) AS n_binders,
    avg(binds) AS positive_ratio,
    1 - avg(binds) AS negative_ratio
FROM measurements
GROUP BY ROLLUP (protein_name)
HAVING count(*) > 0
