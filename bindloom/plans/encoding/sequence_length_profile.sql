-- Molecule lengths in tokens per source.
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
SELECT
    origin,
    count(*) AS n_rows,
    avg(n) AS mean_length,
    list_sort(list(n))[(count(*) + 1) // 2] AS median_length,
    list_sort(list(n))[(99 * count(*) + 99) // 100] AS p99_length,
    max(n) AS max_length,
    count(*) FILTER (n > 128) AS n_truncated,
    sum(greatest(n - 128, 0))::BIGINT AS tokens_cut,
    1 - avg(least(n, 128)) / 128 AS padding_share
FROM (SELECT origin, len(tokens)::INT AS n FROM tokenized WHERE smiles IS NOT NULL)
GROUP BY origin
