-- The block columns of each test row whose block training never used.
WITH seen AS (
    SELECT coalesce(list(DISTINCT block), []) AS known
    FROM (
        SELECT unnest([buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles])
        FROM library_train
    ) AS uses (block)
),
novelty AS (
    SELECT
        id,
        molecule_smiles,
        [buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles] AS blocks,
        [slot FOR slot IN [1, 2, 3] IF NOT list_contains(known, blocks[slot])] AS unseen_slots
    FROM library_test, seen
)
SELECT id, unseen_slots, len(unseen_slots)::INT AS n_unseen
FROM novelty
