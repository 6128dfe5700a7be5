-- One row per test molecule with each protein's first row id.
SELECT
    buildingblock1_smiles AS block1,
    buildingblock2_smiles AS block2,
    buildingblock3_smiles AS block3,
    molecule_smiles AS smiles,
    min(id) FILTER (protein_name = 'BRD4') AS brd4_id,
    min(id) FILTER (protein_name = 'HSA') AS hsa_id,
    min(id) FILTER (protein_name = 'sEH') AS seh_id,
    count(*) AS n_rows
FROM library_test
WHERE molecule_smiles IS NOT NULL
GROUP BY ALL
