-- AUROC and average precision per building block and protein.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
first_rows AS (
    SELECT
        molecule_smiles,
        [buildingblock1_smiles, buildingblock2_smiles, buildingblock3_smiles] AS blocks
    FROM (
        SELECT *, 0 AS source FROM library_test
        UNION ALL BY NAME
        SELECT *, 1 AS source FROM library_train
    )
    QUALIFY row_number() OVER (PARTITION BY molecule_smiles ORDER BY source, id) = 1
),
uses AS (
    SELECT unnest(list_distinct(blocks)) AS block_smiles, protein_name, binds, prob
    FROM scored JOIN first_rows USING (molecule_smiles)
    WHERE protein_name IS NOT NULL
),
ranked AS (
    SELECT
        *,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        avg(binds) OVER (PARTITION BY block_smiles, protein_name ORDER BY prob DESC) AS prec
    FROM uses
    WINDOW by_score AS (PARTITION BY block_smiles, protein_name ORDER BY prob)
),
ranking AS (
    SELECT
        block_smiles, protein_name,
        count(*) AS n,
        count(*) FILTER (binds = 1) AS pos,
        (sum(binds * mid_rank) - pos * (pos + 1) / 2) / nullif(pos * (n - pos), 0) AS auroc,
        coalesce(avg(prec) FILTER (binds = 1), 0) AS auprc
    FROM ranked
    GROUP BY block_smiles, protein_name
)
SELECT block_smiles, protein_name, n AS sample_size, pos AS n_binders, auroc, auprc
FROM ranking
