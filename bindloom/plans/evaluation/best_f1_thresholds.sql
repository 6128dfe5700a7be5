-- Each protein's highest threshold with the best F1.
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
    protein_name,
    threshold,
    f1,
    tp / (tp + fp) AS prec,
    tp / n_binders AS recall,
    coalesce(
        arg_min(f1, threshold) FILTER (threshold > 0.5) OVER (PARTITION BY protein_name), 0
    ) AS default_f1
FROM (SELECT *, 2 * tp / (tp + fp + n_binders) AS f1 FROM curves WHERE n_binders > 0)
QUALIFY row_number() OVER (PARTITION BY protein_name ORDER BY f1 DESC, threshold DESC) = 1
