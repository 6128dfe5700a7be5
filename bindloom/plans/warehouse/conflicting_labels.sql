-- Pairs that were measured both as binder and as non-binder.
WITH measurements AS (
    SELECT * FROM assay_results
    WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IN (0, 1)
)
SELECT
    molecule_smiles,
    protein_name,
    count(*) FILTER (binds = 1) AS n_binder,
    count(*) FILTER (binds = 0) AS n_non_binder,
    count(DISTINCT experimental_batch) AS n_batches,
    min(time_ingested) AS first_ingested,
    max(time_ingested) AS last_ingested
FROM measurements
GROUP BY molecule_smiles, protein_name
HAVING count(DISTINCT binds) = 2
