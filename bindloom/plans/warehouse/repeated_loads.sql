-- Loads whose sorted rows equal those of an earlier load of the same batch.
WITH loads AS (
    SELECT
        experimental_batch,
        time_ingested,
        list_sort(list({'m': molecule_smiles, 'p': protein_name, 'b': binds})) AS content
    FROM assay_results
    GROUP BY experimental_batch, time_ingested
)
SELECT
    experimental_batch,
    time_ingested,
    min(time_ingested) OVER (PARTITION BY experimental_batch, content) AS first_ingested,
    len(content) AS n_rows
FROM loads
QUALIFY first_ingested < time_ingested
