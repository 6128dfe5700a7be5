-- The cells that do not hold exactly one labelled row.
WITH cells AS (
    SELECT
        buildingblock1_smiles AS block1,
        buildingblock2_smiles AS block2,
        buildingblock3_smiles AS block3,
        molecule_smiles AS smiles,
        target,
        count(*) FILTER (protein_name = target) AS n_rows,
        count(DISTINCT binds) FILTER (protein_name = target AND binds IN (0, 1)) AS n_labels
    FROM library_train, unnest(['BRD4', 'HSA', 'sEH']) AS targets (target)
    WHERE molecule_smiles IS NOT NULL
    GROUP BY ALL
)
SELECT
    block1,
    block2,
    block3,
    smiles,
    target AS protein_name,
    CASE
        WHEN n_rows = 0 THEN 'absent'
        WHEN n_labels = 2 THEN 'conflict'
        WHEN n_rows > 1 THEN 'repeated'
        ELSE 'unlabelled'
    END AS problem,
    n_rows
FROM cells
WHERE n_rows <> 1 OR n_labels <> 1
