-- Each token's id in the stored vocabulary and its uses per source.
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
),
entries AS (
    SELECT * FROM (VALUES ('[PAD]', 0), ('[MASK]', 1), ('[UNK]', 2)) AS special (token, token_id)
    UNION ALL
    SELECT
        regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
        (2 + row_number() OVER (ORDER BY line_no))::INT
    FROM vocab_lines
)
SELECT
    token,
    max(token_id) AS token_id,
    count(*) FILTER (origin = 'train') AS n_train,
    count(*) FILTER (origin = 'test') AS n_test,
    count(*) FILTER (origin = 'extra') AS n_extra
FROM (SELECT origin, unnest(tokens) AS token FROM tokenized UNION ALL BY NAME SELECT * FROM entries)
GROUP BY token
