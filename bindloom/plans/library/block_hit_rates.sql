-- Each block's share of binders against that of its protein.
WITH labelled AS (
    SELECT
        *,
        [buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles] AS blocks,
        avg(binds) OVER (PARTITION BY protein_name) AS base_rate
    FROM library_train
    WHERE protein_name IS NOT NULL AND binds IN (0, 1)
)
SELECT
    block_smiles,
    protein_name,
    count(*) AS sample_size,
    count(*) FILTER (binds = 1) AS n_binders,
    avg(binds) AS positive_ratio,
    avg(binds) / nullif(base_rate, 0) AS lift
FROM (SELECT *, unnest(list_distinct(blocks)) AS block_smiles FROM labelled)
GROUP BY block_smiles, protein_name, base_rate
