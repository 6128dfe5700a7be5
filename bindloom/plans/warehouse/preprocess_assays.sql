-- The complete rows of molecule, protein and label.
SELECT molecule_smiles, protein_name, binds
FROM assay_results
WHERE molecule_smiles IS NOT NULL AND protein_name IS NOT NULL AND binds IS NOT NULL
