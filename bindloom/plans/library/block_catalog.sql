-- Every building block and its use in both libraries.
WITH uses AS (
    SELECT
        is_train,
        id,
        molecule_smiles,
        unnest([buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles]) AS block,
        unnest([1, 2, 3]) AS slot
    FROM (
        SELECT *, true AS is_train FROM library_train
        UNION ALL BY NAME
        SELECT *, false AS is_train FROM library_test
    )
)
SELECT
    block AS block_smiles,
    list_sort(list(DISTINCT slot)) AS slots,
    count(DISTINCT id) FILTER (is_train) AS n_train_rows,
    count(DISTINCT id) FILTER (NOT is_train) AS n_test_rows,
    count(DISTINCT molecule_smiles) FILTER (is_train) AS n_train_molecules
FROM uses
WHERE block IS NOT NULL
GROUP BY block
