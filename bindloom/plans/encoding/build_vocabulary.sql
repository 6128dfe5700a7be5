-- The distinct tokens of all sources in code-point order.
WITH molecules AS (
    SELECT 'train' AS origin, molecule_smiles AS smiles FROM library_train
    UNION ALL
    SELECT 'test', molecule_smiles FROM library_test
    UNION ALL
    SELECT 'extra', new_structure FROM extra_reads
),
tokenized AS (
    SELECT *, regexp_extract_all(
        coalesce(smiles, ''),
        '\[[^\]]+\]|Br?|Cl?|%[0-9]{2}|[NOSPFIbcnosp0-9().=#+\\/:~@?>*$-]'
    ) AS tokens
    FROM molecules
)
SELECT token, row_number() OVER (ORDER BY token) AS line_no
FROM (SELECT DISTINCT unnest(tokens) AS token FROM tokenized)
