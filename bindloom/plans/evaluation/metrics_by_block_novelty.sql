-- AUROC and average precision by protein and number of unseen blocks.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
seen AS (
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
),
first_rows AS (
    SELECT molecule_smiles, arg_min(len(unseen_slots), id)::INT AS n_unseen
    FROM novelty
    GROUP BY molecule_smiles
),
tested AS (
    SELECT * FROM scored JOIN first_rows USING (molecule_smiles) WHERE protein_name IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        avg(binds) OVER (PARTITION BY protein_name, n_unseen ORDER BY prob DESC) AS prec
    FROM tested
    WINDOW by_score AS (PARTITION BY protein_name, n_unseen ORDER BY prob)
),
ranking AS (
    SELECT
        protein_name, n_unseen,
        count(*) AS n,
        count(*) FILTER (binds = 1) AS pos,
        (sum(binds * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc,
        coalesce(avg(prec) FILTER (binds = 1), 0) AS auprc
    FROM ranked
    GROUP BY protein_name, n_unseen
)
SELECT protein_name, n_unseen, n AS sample_size, pos AS n_binders, auroc, auprc
FROM ranking
