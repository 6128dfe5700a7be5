-- What each experimental batch added.
WITH rows_with_debut AS (
    SELECT
        *,
        min(experimental_batch) OVER (PARTITION BY molecule_smiles) AS debut,
        molecule_smiles IS NULL OR protein_name IS NULL OR binds IS NULL AS dropped
    FROM assay_results
)
SELECT
    experimental_batch,
    count(DISTINCT time_ingested) AS n_loads,
    min(time_ingested) AS first_ingested,
    max(time_ingested) AS last_ingested,
    count(*) AS n_rows,
    count(*) FILTER (dropped) AS n_dropped,
    count(DISTINCT molecule_smiles) AS n_molecules,
    count(DISTINCT molecule_smiles) FILTER (debut = experimental_batch) AS n_new_molecules,
    avg(binds) FILTER (NOT dropped AND binds IN (0, 1)) AS positive_ratio
FROM rows_with_debut
GROUP BY experimental_batch
