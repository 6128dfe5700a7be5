-- Molecules by origin and label vector.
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
),
labelled AS (
    SELECT
        'train' AS origin,
        smiles,
        [coalesce(nullif(mean, 0.5), 2)::TINYINT FOR mean IN [brd4, hsa, seh]] AS binds
    FROM means
    UNION ALL
    SELECT 'test', molecule_smiles, [2, 2, 2]::TINYINT[]
    FROM library_test
    WHERE molecule_smiles IS NOT NULL
    GROUP BY buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles, molecule_smiles
    UNION ALL
    SELECT 'extra', new_structure, [2, 2, coalesce((read_count > 0)::INT, 2)]::TINYINT[]
    FROM extra_reads
    WHERE new_structure IS NOT NULL
)
SELECT
    origin,
    binds[1] AS brd4,
    binds[2] AS hsa,
    binds[3] AS seh,
    count(*) AS n_rows,
    count(DISTINCT smiles) AS n_molecules,
    count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share
FROM labelled
GROUP BY origin, binds
