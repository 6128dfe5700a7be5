-- The complete rows, when marker words mean missing.
WITH markers AS (
    SELECT [
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ] AS missing
)
SELECT molecule_smiles, protein_name, binds
FROM assay_results, markers
WHERE NOT list_contains(missing, molecule_smiles)
    AND NOT list_contains(missing, protein_name)
    AND binds IS NOT NULL
