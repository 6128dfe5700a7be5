-- The labelled molecules, encoded with a vocabulary of their own tokens.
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
),
tokenized AS (
    SELECT *, regexp_extract_all(
        coalesce(smiles, ''),
        '\[[^\]]+\]|Br?|Cl?|%[0-9]{2}|[NOSPFIbcnosp0-9().=#+\\/:~@?>*$-]'
    ) AS tokens
    FROM labelled
),
entries AS (
    SELECT token, (2 + row_number() OVER (ORDER BY token))::INT AS token_id
    FROM (SELECT DISTINCT unnest(tokens) AS token FROM tokenized)
),
vocabulary AS (
    SELECT map(list(token), list(token_id)) AS ids
    FROM (SELECT token, max(token_id) AS token_id FROM entries GROUP BY token)
)
SELECT
    origin,
    smiles,
    binds,
    list_resize([coalesce(ids[token], 2) FOR token IN tokens], 128, 0) AS token_ids
FROM tokenized, vocabulary
