-- The tokens of every training molecule.
WITH tokenized AS (
    SELECT *, regexp_extract_all(
        coalesce(molecule_smiles, ''),
        '\[[^\]]+\]|Br?|Cl?|%[0-9]{2}|[NOSPFIbcnosp0-9().=#+\\/:~@?>*$-]'
    ) AS tokens
    FROM (SELECT DISTINCT molecule_smiles FROM library_train WHERE molecule_smiles IS NOT NULL)
)
SELECT
    molecule_smiles,
    tokens,
    len(tokens)::INT AS n_tokens,
    len(list_distinct(tokens))::INT AS n_distinct,
    (len(molecule_smiles) - coalesce(list_sum([len(t) FOR t IN tokens]), 0))::INT AS n_skipped
FROM tokenized
