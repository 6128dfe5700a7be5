-- One row per training molecule. A mean of 0.5 marks labels that disagree.
WITH means AS (
    SELECT
        buildingblock1_smiles AS block1,
        buildingblock2_smiles AS block2,
        buildingblock3_smiles AS block3,
        molecule_smiles AS smiles,
        avg(DISTINCT binds) FILTER (protein_name = 'BRD4' AND binds IN (0, 1)) AS brd4,
        avg(DISTINCT binds) FILTER (protein_name = 'HSA' AND binds IN (0, 1)) AS hsa,
        avg(DISTINCT binds) FILTER (protein_name = 'sEH' AND binds IN (0, 1)) AS seh
    FROM library_train
    WHERE molecule_smiles IS NOT NULL
    GROUP BY ALL
)
SELECT
    block1,
    block2,
    block3,
    smiles,
    nullif(brd4, 0.5)::TINYINT AS brd4,
    nullif(hsa, 0.5)::TINYINT AS hsa,
    nullif(seh, 0.5)::TINYINT AS seh
FROM means
