-- An export holds every row of the table, unchanged.
SELECT molecule_smiles, protein_name, binds, experimental_batch, time_ingested
FROM assay_results
