-- Each protein's precision and recall at every score.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
curves AS (
    SELECT DISTINCT
        protein_name,
        dense_rank() OVER down AS point_no,
        prob AS threshold,
        (sum(binds) OVER down)::BIGINT AS tp,
        (sum(1 - binds) OVER down)::BIGINT AS fp,
        sum(binds) OVER (PARTITION BY protein_name) AS n_binders
    FROM scored
    WHERE protein_name IS NOT NULL
    WINDOW down AS (PARTITION BY protein_name ORDER BY prob DESC)
)
SELECT
    * EXCLUDE n_binders,
    tp / (tp + fp) AS prec,
    coalesce(tp / nullif(n_binders, 0), 0) AS recall
FROM curves
