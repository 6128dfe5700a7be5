-- The library's labels after the newest measurements are laid over them.
WITH measurements AS (
    SELECT * FROM assay_results
    WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IN (0, 1)
),
stored AS (
    SELECT molecule_smiles, protein_name, binds::INT AS old_label
    FROM library_train
    WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY molecule_smiles, protein_name ORDER BY id DESC) = 1
),
newest AS (
    SELECT molecule_smiles, protein_name, binds AS new_label
    FROM measurements
    QUALIFY row_number() OVER (
        PARTITION BY molecule_smiles, protein_name ORDER BY time_ingested DESC, binds DESC
    ) = 1
)
SELECT
    molecule_smiles,
    protein_name,
    coalesce(new_label, old_label) AS binds,
    CASE
        WHEN old_label IS NULL THEN 'inserted'
        WHEN new_label IS NULL THEN 'kept'
        WHEN new_label = old_label THEN 'confirmed'
        ELSE 'updated'
    END AS outcome
FROM stored FULL JOIN newest USING (molecule_smiles, protein_name)
