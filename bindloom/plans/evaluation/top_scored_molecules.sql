-- The 100 best-scored molecules of each protein.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
molecules AS (
    SELECT protein_name, molecule_smiles, max(prob) AS prob, max(binds) AS binds
    FROM scored
    WHERE protein_name IS NOT NULL AND molecule_smiles IS NOT NULL
    GROUP BY protein_name, molecule_smiles
)
SELECT
    protein_name,
    (row_number() OVER best_first)::INT AS rank_no,
    molecule_smiles,
    prob,
    binds,
    (sum(binds) OVER best_first)::BIGINT AS hits
FROM molecules
WINDOW best_first AS (PARTITION BY protein_name ORDER BY prob DESC, molecule_smiles)
QUALIFY rank_no <= 100
