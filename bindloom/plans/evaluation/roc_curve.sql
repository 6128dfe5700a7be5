-- The overall ROC curve without the points on even steps.
WITH scored AS (
    SELECT * FROM pair_scores WHERE binds IN (0, 1) AND prob BETWEEN 0 AND 1 AND NOT isnan(prob)
),
steps AS (
    SELECT prob, sum(binds) AS pos, sum(1 - binds) AS neg FROM scored GROUP BY prob
    UNION ALL
    SELECT DISTINCT 'infinity'::DOUBLE, 0, 0 FROM scored
),
points AS (
    SELECT
        prob AS threshold,
        sum(neg) OVER down / nullif(sum(neg) OVER (), 0) AS fpr,
        sum(pos) OVER down / nullif(sum(pos) OVER (), 0) AS tpr
    FROM steps
    WINDOW down AS (ORDER BY prob DESC)
    QUALIFY row_number() OVER down <= 2
        OR lead(pos) OVER down IS DISTINCT FROM pos
        OR lead(neg) OVER down IS DISTINCT FROM neg
)
SELECT row_number() OVER (ORDER BY threshold DESC) - 1 AS point_no, *
FROM points
